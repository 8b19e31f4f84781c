"""DuckDB SQL stating what some queries return, over the tables registered as views under their names.

Each statement is written independently of the Spark plans, as a second statement of the same rules; the
tests run both and compare.
"""

# Signed daily totals per policy, product and contribution type.
POLICY_DAILY_FLOWS = """
SELECT effective_date, policy_id, product_id, contribution_type,
       CAST(SUM(gross_amount) AS DECIMAL(28,2)) AS gross_amount_sum, COUNT(*) AS row_count
FROM holder_transactions
GROUP BY effective_date, policy_id, product_id, contribution_type
"""

# Transaction rows occurring more than once, with their number of copies.
DUPLICATE_FACT_ROWS = """
SELECT policy_id, product_id, fund_id, unit_holder_id, price_date, policy_transaction_number,
       transaction_reference_number, gross_amount, net_amount, transaction_sub_type_code, ref_type,
       transaction_type_code, group_name, COUNT(*) AS copies
FROM fund_transactions
GROUP BY ALL
HAVING COUNT(*) >= 2
"""

# Switch in-legs paired with out-legs of the same policy transaction and cancelling net amount.
SWITCH_LEG_PAIRS = """
WITH legs AS (
    SELECT * FROM fund_transactions
    WHERE transaction_sub_type_code = '40A' AND group_name = 'Switches'
), ins AS (
    SELECT DISTINCT * FROM legs WHERE net_amount > 0
), outs AS (
    SELECT DISTINCT policy_id, policy_transaction_number, price_date, gross_amount, net_amount
    FROM legs WHERE net_amount < 0
)
SELECT i.policy_id, i.policy_transaction_number, i.fund_id AS in_fund_id, i.price_date AS in_price_date,
       i.gross_amount AS in_gross_amount, o.price_date AS out_price_date, o.gross_amount AS out_gross_amount,
       i.net_amount
FROM ins i JOIN outs o
  ON i.policy_id = o.policy_id AND i.policy_transaction_number = o.policy_transaction_number
 AND i.net_amount = -o.net_amount
"""

# Gate summary of every staged batch.
STAGING_BATCH_GATE = """
SELECT batch_id,
       COUNT(*) FILTER (WHERE is_valid = false) AS invalid_rows,
       COUNT(*) FILTER (WHERE is_valid IS NULL) AS unflagged_rows,
       COUNT(*) FILTER (WHERE is_valid = true) AS valid_rows,
       COUNT(DISTINCT fund_id) FILTER (WHERE is_valid = true) AS valid_keys,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE is_valid = false) = 0 THEN 1 ELSE 2 END AS SMALLINT) AS status_atomic,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE is_valid = false) = 0 THEN 1 ELSE 3 END AS SMALLINT) AS status_partial
FROM fund_staging
GROUP BY batch_id
"""

# Warehouse ids paired with mart ids of the same entity and exactly equal code.
MART_KEY_MAP = """
SELECT w.entity, w.id AS warehouse_id, w.code, m.id AS mart_id
FROM entity_registry w
LEFT JOIN entity_registry m
  ON m.source = 'mart' AND m.entity = w.entity AND m.code = w.code
WHERE w.source = 'warehouse'
  AND w.entity IN ('policy', 'product', 'fund', 'unit_holder', 'broker', 'user')
"""

# Distinct active and dead-lettered messages per queue, and all deliveries.
QUEUE_DEPTH_SNAPSHOT = """
SELECT queue,
       COUNT(DISTINCT message_id) FILTER (WHERE state = 'active') AS active_messages,
       COUNT(DISTINCT message_id) FILTER (WHERE state = 'deadlettered') AS dead_lettered,
       COUNT(*) AS deliveries
FROM queue_messages
GROUP BY queue
"""

# Each policy's earliest withdrawal day in the nine months to 2024-06-30 (smallest product on ties).
FIRST_WITHDRAWAL = """
WITH daily AS (
    SELECT policy_id, product_id, effective_date, CAST(SUM(gross_amount) AS DECIMAL(28,2)) AS amount
    FROM holder_transactions
    WHERE contribution_type = 'W'
      AND effective_date BETWEEN CAST(DATE '2024-06-30' - INTERVAL 9 MONTH AS DATE) + 1 AND DATE '2024-06-30'
    GROUP BY policy_id, product_id, effective_date
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY policy_id ORDER BY effective_date, product_id) AS rn FROM daily
)
SELECT policy_id, product_id, effective_date AS withdrawal_date, amount FROM ranked WHERE rn = 1
"""

# Per policy, twelve-month inflows to 2024-06-30 and the house and third-party shares.
POLICY_INFLOW_MIX = """
WITH kept AS (
    SELECT * FROM holder_transactions
    WHERE effective_date BETWEEN CAST(DATE '2024-06-30' - INTERVAL 12 MONTH AS DATE) + 1 AND DATE '2024-06-30'
      AND transaction_type IS NOT NULL AND transaction_type <> 'X'
), sums AS (
    SELECT policy_id,
           CAST(COALESCE(SUM(gross_amount) FILTER (WHERE transaction_type IN ('LS', 'DO')), 0) AS DECIMAL(28,2))
               AS total_inflows,
           CAST(COALESCE(SUM(gross_amount) FILTER (WHERE transaction_type IN ('LS', 'DO') AND manco_type = 'MM'), 0)
               AS DECIMAL(28,2)) AS mm_flows,
           CAST(COALESCE(SUM(gross_amount) FILTER (WHERE transaction_type IN ('LS', 'DO') AND manco_type = 'TP'), 0)
               AS DECIMAL(28,2)) AS tp_flows
    FROM kept GROUP BY policy_id
)
SELECT policy_id, total_inflows, mm_flows, tp_flows,
       CASE WHEN total_inflows <> 0 THEN CAST(mm_flows AS DOUBLE) / CAST(total_inflows AS DOUBLE) END AS mm_share,
       CASE WHEN total_inflows <> 0 THEN CAST(tp_flows AS DOUBLE) / CAST(total_inflows AS DOUBLE) END AS tp_share
FROM sums
"""

# Portfolio code of every policy version.
POLICY_PORTFOLIO_CODES = """
SELECT id AS version_id, policy_id, wrap_fund_name,
       CASE WHEN strpos(wrap_fund_name, '(') > 0 AND strpos(wrap_fund_name, ')') > strpos(wrap_fund_name, '(')
            THEN trim(substring(wrap_fund_name, strpos(wrap_fund_name, '(') + 1,
                                strpos(wrap_fund_name, ')') - strpos(wrap_fund_name, '(') - 1), ' ')
       END AS portfolio_code
FROM policy_versions
"""

# Every transaction with each fund version valid on its price date, classified against the house manager.
TRANSACTION_FUND_ATTRIBUTES = """
SELECT t.policy_id, t.fund_id, t.price_date, t.policy_transaction_number, t.transaction_reference_number,
       t.net_amount, v.id AS fund_version_id, v.asset_manager_number,
       CASE WHEN v.asset_manager_number = 'AM01' THEN 'MM' ELSE 'TP' END AS manager_split
FROM fund_transactions t
LEFT JOIN fund_versions v
  ON v.fund_id = t.fund_id AND t.price_date BETWEEN v.start_date AND v.end_date
"""

# The valid staged row with the highest staging id per batch and fund.
STAGING_WINNERS = """
WITH valid AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id, fund_id ORDER BY id DESC) AS rn,
           COUNT(*) OVER (PARTITION BY batch_id, fund_id) AS rows_for_key
    FROM fund_staging WHERE is_valid = true
)
SELECT batch_id, fund_id, id AS staging_id, effective_date, hash_key, asset_manager_number, rows_for_key
FROM valid WHERE rn = 1
"""

# Subjects of custom-event triggers: prefix then suffix, a missing part counting as empty.
TRIGGER_SUBJECT_CATALOG = """
SELECT DISTINCT coalesce(subject_begins_with, '') || coalesce(subject_ends_with, '') AS subject
FROM event_routes
WHERE kind = 'trigger' AND trigger_type = 'CustomEventsTrigger'
"""

# Dated broker assignments with the consultant, its channel on the first day and the channel before.
BROKER_CHANNEL_HISTORY = """
WITH linked AS (
    SELECT DISTINCT b.policy_id, b.broker_id, c.consultant_id, b.start_date, b.end_date, v.channel
    FROM policy_brokers b
    JOIN consultant_brokers c
      ON c.broker_id = b.broker_id AND c.back_relation ILIKE '%Broker Consultant%'
     AND b.start_date BETWEEN c.start_date AND c.end_date
    LEFT JOIN entity_registry v
      ON v.source = 'warehouse' AND v.entity = 'consultant' AND v.parent_id = c.consultant_id
     AND b.start_date BETWEEN v.start_date AND v.end_date
    WHERE b.policy_id IN (SELECT id FROM entity_registry WHERE source = 'warehouse' AND entity = 'policy')
      AND b.broker_id IN (SELECT id FROM entity_registry WHERE source = 'warehouse' AND entity = 'broker')
)
SELECT *, LAG(channel) OVER (
    PARTITION BY policy_id ORDER BY start_date, consultant_id, channel NULLS FIRST, broker_id, end_date
) AS previous_channel
FROM linked
"""

# Policies moved out of the direct channel in the three months to 2024-06-30.
CHANNEL_TRANSFERS = f"""
SELECT policy_id, broker_id, consultant_id, start_date AS transfer_date, channel, previous_channel
FROM ({BROKER_CHANNEL_HISTORY})
WHERE previous_channel = 'DIRECT' AND channel <> 'DIRECT'
  AND start_date BETWEEN CAST(DATE '2024-06-30' - INTERVAL 3 MONTH AS DATE) + 1 AND DATE '2024-06-30'
"""

# Absolute flows of each moved policy in the twelve months to 2024-06-30, before and after the move.
FLOWS_AROUND_TRANSFER = f"""
SELECT h.unit_holder_id, u.id AS unit_holder_version_id, h.product_id, t.policy_id, p.id AS policy_version_id,
       t.broker_id, t.consultant_id, t.channel, t.previous_channel, p.policy_creation_date, t.transfer_date,
       COALESCE(SUM(ABS(h.gross_amount)) FILTER (WHERE h.effective_date < t.transfer_date), 0)::DECIMAL(28,2) AS flows_prior,
       COALESCE(SUM(ABS(h.gross_amount)) FILTER (WHERE h.effective_date >= t.transfer_date), 0)::DECIMAL(28,2) AS flows_post
FROM ({CHANNEL_TRANSFERS}) t
JOIN holder_transactions h
  ON h.policy_id = t.policy_id AND h.contribution_type IN ('C', 'W')
 AND h.effective_date BETWEEN CAST(DATE '2024-06-30' - INTERVAL 12 MONTH AS DATE) + 1 AND DATE '2024-06-30'
JOIN policy_versions p
  ON p.policy_id = t.policy_id AND h.effective_date BETWEEN p.start_date AND p.end_date
 AND p.policy_creation_date > CAST(DATE '2024-06-30' - INTERVAL 6 MONTH AS DATE)
LEFT JOIN entity_registry u
  ON u.source = 'warehouse' AND u.entity = 'unit_holder_version' AND u.parent_id = h.unit_holder_id
 AND h.effective_date BETWEEN u.start_date AND u.end_date
GROUP BY ALL
"""

# Flows before each move, allocated to house and third-party managers by the policy's inflows.
TRANSFER_FLOW_ALLOCATION = f"""
WITH joined AS (
    SELECT f.policy_id, f.product_id, f.unit_holder_id, f.policy_version_id, f.transfer_date, f.flows_prior, f.flows_post,
           w.withdrawal_date, COALESCE(w.amount, 0)::DECIMAL(28,2) AS withdrawal_amount,
           COALESCE(m.total_inflows, 0)::DECIMAL(28,2) AS total_inflows, COALESCE(m.mm_flows, 0)::DECIMAL(28,2) AS mm_flows,
           COALESCE(m.tp_flows, 0)::DECIMAL(28,2) AS tp_flows, COALESCE(m.mm_share, 0) AS mm_share, COALESCE(m.tp_share, 0) AS tp_share
    FROM ({FLOWS_AROUND_TRANSFER}) f
    LEFT JOIN ({FIRST_WITHDRAWAL}) w ON w.policy_id = f.policy_id AND w.product_id = f.product_id
    LEFT JOIN ({POLICY_INFLOW_MIX}) m ON m.policy_id = f.policy_id
)
SELECT policy_id, product_id, unit_holder_id, policy_version_id, transfer_date, flows_prior, flows_post, withdrawal_date,
       withdrawal_amount,
       NULLIF(withdrawal_amount, 0)::DOUBLE / NULLIF(flows_prior, 0)::DOUBLE AS proportion_prior,
       NULLIF(withdrawal_amount, 0)::DOUBLE / NULLIF(flows_post, 0)::DOUBLE AS proportion_post,
       total_inflows, mm_flows, tp_flows, mm_share, tp_share,
       mm_share * flows_prior::DOUBLE AS final_mm, tp_share * flows_prior::DOUBLE AS final_tp
FROM joined
WHERE mm_share * flows_prior::DOUBLE > 0 OR tp_share * flows_prior::DOUBLE > 0
"""

# Investment specialists of each consultant, dated by its relations with known brokers.
SPECIALIST_ASSIGNMENTS_BY_CONSULTANT = """
SELECT DISTINCT c.consultant_id, u.id AS specialist_id, l.channel AS specialist_channel, c.start_date, c.end_date
FROM entity_registry u
JOIN entity_registry l ON l.source = 'warehouse' AND l.entity = 'consultant_user' AND l.id = u.id
JOIN consultant_brokers c ON c.consultant_id = l.parent_id AND c.back_relation ILIKE '%Broker Consultant%'
JOIN entity_registry b ON b.source = 'warehouse' AND b.entity = 'broker' AND b.id = c.broker_id
WHERE u.source = 'warehouse' AND u.entity = 'user' AND u.role = 'Investment Specialist'
"""

# Transactions in the mart's keys; those without a mart policy, product or fund drop out.
TRANSACTIONS_IN_MART_KEYS = f"""
WITH keys AS (SELECT * FROM ({MART_KEY_MAP}) WHERE mart_id IS NOT NULL)
SELECT p.mart_id AS mart_policy_id, r.mart_id AS mart_product_id, f.mart_id AS mart_fund_id, u.mart_id AS mart_unit_holder_id,
       t.price_date, t.policy_transaction_number, t.transaction_reference_number, t.gross_amount, t.net_amount,
       t.transaction_sub_type_code
FROM fund_transactions t
JOIN keys p ON p.entity = 'policy' AND p.warehouse_id = t.policy_id
JOIN keys r ON r.entity = 'product' AND r.warehouse_id = t.product_id
JOIN keys f ON f.entity = 'fund' AND f.warehouse_id = t.fund_id
LEFT JOIN keys u ON u.entity = 'unit_holder' AND u.warehouse_id = t.unit_holder_id
"""

# Transactions whose fund or policy has no version, or that are priced before their policy began.
FACT_ORPHAN_AUDIT = """
WITH created AS (SELECT policy_id, MIN(policy_creation_date) AS first_day FROM policy_versions GROUP BY policy_id), found AS (
    SELECT 'fund_without_version' AS issue, fund_id AS id, price_date FROM fund_transactions t
    WHERE fund_id IS NOT NULL AND NOT EXISTS (FROM fund_versions v WHERE v.fund_id = t.fund_id)
    UNION ALL
    SELECT 'policy_without_version', policy_id, price_date FROM fund_transactions t
    WHERE policy_id IS NOT NULL AND NOT EXISTS (FROM policy_versions v WHERE v.policy_id = t.policy_id)
    UNION ALL
    SELECT 'priced_before_creation', policy_id, price_date FROM fund_transactions JOIN created USING (policy_id)
    WHERE price_date < first_day
)
SELECT issue, id, COUNT(*) AS rows, MIN(price_date) AS first_date, MAX(price_date) AS last_date FROM found GROUP BY issue, id
"""

# Distinct switch legs without an opposite leg of the same policy, transaction number and amount.
UNPAIRED_SWITCH_LEGS = """
WITH legs AS (
    SELECT DISTINCT * FROM fund_transactions
    WHERE transaction_sub_type_code = '40A' AND group_name = 'Switches' AND net_amount <> 0
)
SELECT policy_id, policy_transaction_number, fund_id, price_date, transaction_reference_number, net_amount,
       CASE WHEN net_amount > 0 THEN 'in' ELSE 'out' END AS side
FROM legs l
WHERE NOT EXISTS (
    FROM legs o WHERE o.policy_id = l.policy_id AND o.policy_transaction_number = l.policy_transaction_number
                  AND o.net_amount = -l.net_amount
)
"""

# The current state of every pipeline run.
RUN_STATUS = """
SELECT run_id, MAX(pipeline_name) AS pipeline_name,
       ARG_MAX_NULL(status, (time_generated, CASE status WHEN 'Failed' THEN 4 WHEN 'Succeeded' THEN 3 WHEN 'InProgress' THEN 2 ELSE 1 END)) AS status,
       MAX(time_generated) AS status_time,
       MIN(time_generated) FILTER (WHERE status = 'Queued') AS queued_at,
       MIN(time_generated) FILTER (WHERE status IN ('Succeeded', 'Failed')) AS finished_at
FROM monitor_logs WHERE log_type = 'SynapsePipelineRuns' GROUP BY run_id
"""

# Net money invested at every month end by broker and kind of manager, every transaction counted anew for each month.
BROKER_BOOK_MONTHLY = """
WITH span AS (
    SELECT CAST(MIN(price_date) AS TIMESTAMP) AS first, CAST(last_day(MAX(price_date)) AS TIMESTAMP) AS last FROM fund_transactions
), months AS (
    SELECT DISTINCT last_day(CAST(day AS DATE)) AS month_end
    FROM (SELECT unnest(generate_series(first, last, INTERVAL 1 DAY)) AS day FROM span) d
), held AS (
    SELECT month_end, policy_id, fund_id, SUM(COALESCE(net_amount, 0)) AS held
    FROM months JOIN fund_transactions ON price_date <= month_end
    GROUP BY month_end, policy_id, fund_id
), brokers AS (
    SELECT month_end, policy_id, broker_id,
           ROW_NUMBER() OVER (PARTITION BY month_end, policy_id ORDER BY start_date DESC, id DESC) AS place
    FROM months JOIN policy_brokers ON month_end BETWEEN start_date AND end_date
), managers AS (
    SELECT month_end, fund_id, asset_manager_number,
           ROW_NUMBER() OVER (PARTITION BY month_end, fund_id ORDER BY start_date DESC, id DESC) AS place
    FROM months JOIN fund_versions ON month_end BETWEEN start_date AND end_date
)
SELECT h.month_end, b.broker_id, CASE WHEN m.asset_manager_number = 'AM01' THEN 'MM' ELSE 'TP' END AS manager_split,
       CAST(SUM(h.held) AS DECIMAL(28,2)) AS net_invested, COUNT(DISTINCT h.policy_id) AS policies
FROM held h
LEFT JOIN brokers b ON b.month_end = h.month_end AND b.policy_id = h.policy_id AND b.place = 1
LEFT JOIN managers m ON m.month_end = h.month_end AND m.fund_id = h.fund_id AND m.place = 1
GROUP BY 1, 2, 3
"""

QUERIES: dict[str, str] = {
    "staging_winners": STAGING_WINNERS,
    "trigger_subject_catalog": TRIGGER_SUBJECT_CATALOG,
    "policy_daily_flows": POLICY_DAILY_FLOWS,
    "broker_book_monthly": BROKER_BOOK_MONTHLY,
    "duplicate_fact_rows": DUPLICATE_FACT_ROWS,
    "switch_leg_pairs": SWITCH_LEG_PAIRS,
    "staging_batch_gate": STAGING_BATCH_GATE,
    "mart_key_map": MART_KEY_MAP,
    "queue_depth_snapshot": QUEUE_DEPTH_SNAPSHOT,
    "first_withdrawal": FIRST_WITHDRAWAL,
    "policy_inflow_mix": POLICY_INFLOW_MIX,
    "policy_portfolio_codes": POLICY_PORTFOLIO_CODES,
    "transaction_fund_attributes": TRANSACTION_FUND_ATTRIBUTES,
    "broker_channel_history": BROKER_CHANNEL_HISTORY,
    "channel_transfers": CHANNEL_TRANSFERS,
    "flows_around_transfer": FLOWS_AROUND_TRANSFER,
    "transfer_flow_allocation": TRANSFER_FLOW_ALLOCATION,
    "specialist_assignments_by_consultant": SPECIALIST_ASSIGNMENTS_BY_CONSULTANT,
    "transactions_in_mart_keys": TRANSACTIONS_IN_MART_KEYS,
    "fact_orphan_audit": FACT_ORPHAN_AUDIT,
    "unpaired_switch_legs": UNPAIRED_SWITCH_LEGS,
}
