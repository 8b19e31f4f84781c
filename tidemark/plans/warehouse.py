"""Warehouse reports over policies, funds, transactions and their dated dimensions.

Each function takes a session and the folder holding the tables and returns a lazy DataFrame. Joins of the
large fact tables to dimensions are equi-joins on the entity key with a date residual; per-key winners and
totals are aggregates that combine partially on the map side, so a policy holding a large share of the
transactions is summed in pieces rather than in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import as_date, in_month_of, valid_on
from tidemark.functions.text import portfolio_code
from tidemark.operators import flows, registry, relational, temporal
from tidemark.session import job_path
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

HOUSE_ASSET_MANAGER = "AM01"
HOUSE_MANAGER = "MGR-HOUSE"


# ---------------------------------------------------------------------------------------------------
# Dimension snapshots
# ---------------------------------------------------------------------------------------------------
def policy_portfolio_codes(spark: SparkSession, root: str) -> DataFrame:
    """Portfolio code of every policy version, taken from its wrap fund name."""
    pv = Tables(spark, root).policy_versions
    return pv.select(
        F.col("id").alias("version_id"), "policy_id", "wrap_fund_name",
        portfolio_code("wrap_fund_name").alias("portfolio_code"),
    )


def policy_version_snapshot(spark: SparkSession, root: str, as_of="2024-06-30") -> DataFrame:
    """Policy attributes valid on ``as_of`` with the derived portfolio code; overlaps give several rows."""
    pv = temporal.valid_as_of(Tables(spark, root).policy_versions, as_of)
    return pv.select(
        "policy_id", F.col("id").alias("version_id"), "wrap_fund_name",
        portfolio_code("wrap_fund_name").alias("portfolio_code"),
        "policy_creation_date", "start_date", "end_date",
    )


def fund_dimension_as_of(spark: SparkSession, root: str, as_of="2024-06-30") -> DataFrame:
    """The fund dimension valid on ``as_of``."""
    fv = temporal.valid_as_of(Tables(spark, root).fund_versions, as_of)
    return fv.select(
        "fund_id", F.col("id").alias("version_id"), "hash_key", "status", "asset_manager_number",
        "fund_category", "total_expense_ratio", "start_date", "end_date",
    )


def consultant_channel_as_of(spark: SparkSession, root: str, as_of="2024-06-30") -> DataFrame:
    """Channel of every consultant valid on ``as_of``."""
    channels = temporal.valid_as_of(Tables(spark, root).consultant_channels, as_of)
    return channels.select("consultant_id", "version_id", "channel")


# ---------------------------------------------------------------------------------------------------
# Point-in-time enrichment of transactions
# ---------------------------------------------------------------------------------------------------
def _fund_versions_renamed(t: Tables) -> DataFrame:
    return t.fund_versions.select(
        F.col("fund_id").alias("fv_fund_id"), F.col("id").alias("fund_version_id"),
        "asset_manager_number", F.col("start_date").alias("fv_start"), F.col("end_date").alias("fv_end"),
    )


def transactions_with_fund_version(t: Tables, house_asset_manager: str) -> DataFrame:
    """Every transaction with each fund version valid on its price date (NULLs when none), classified."""
    joined = temporal.point_in_time_join(
        t.fund_transactions, _fund_versions_renamed(t), {"fund_id": "fv_fund_id"}, "price_date",
        "fv_start", "fv_end", how="left",
    )
    return joined.withColumn("manager_split", flows.manager_split("asset_manager_number", house_asset_manager))


def transaction_fund_attributes(spark: SparkSession, root: str,
                                house_asset_manager: str = HOUSE_ASSET_MANAGER) -> DataFrame:
    """Every transaction with the fund version valid on its price date and its house/third-party split."""
    df = transactions_with_fund_version(Tables(spark, root), house_asset_manager)
    return df.select(
        "policy_id", "fund_id", "price_date", "policy_transaction_number", "transaction_reference_number",
        "net_amount", "fund_version_id", "asset_manager_number", "manager_split",
    )


def transaction_policy_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Every transaction with the policy version valid on its price date and that version's portfolio code."""
    t = Tables(spark, root)
    versions = t.policy_versions.select(
        F.col("policy_id").alias("pv_policy_id"), F.col("id").alias("policy_version_id"),
        portfolio_code("wrap_fund_name").alias("portfolio_code"),
        F.col("start_date").alias("pv_start"), F.col("end_date").alias("pv_end"),
    )
    joined = temporal.point_in_time_join(
        t.fund_transactions, versions, {"policy_id": "pv_policy_id"}, "price_date", "pv_start", "pv_end"
    )
    return joined.select(
        "policy_id", "policy_transaction_number", "transaction_reference_number", "fund_id", "price_date",
        "net_amount", "policy_version_id", "portfolio_code",
    )


# ---------------------------------------------------------------------------------------------------
# Flow aggregates
# ---------------------------------------------------------------------------------------------------
def manager_monthly_net_flows(spark: SparkSession, root: str,
                              house_asset_manager: str = HOUSE_ASSET_MANAGER) -> DataFrame:
    """Monthly net and gross unit flows, house-managed against third-party, by the fund version in force."""
    df = transactions_with_fund_version(Tables(spark, root), house_asset_manager)
    return df.groupBy(F.last_day("price_date").alias("month_end"), "manager_split").agg(
        F.sum("net_amount").alias("net_amount_sum"),
        F.sum("gross_amount").alias("gross_amount_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def broker_monthly_flows(spark: SparkSession, root: str) -> DataFrame:
    """Monthly holder flows per broker, by the policy's broker assignment valid on each effective date."""
    t = Tables(spark, root)
    brokers = t.policy_brokers.select(
        F.col("policy_id").alias("pb_policy_id"), "broker_id",
        F.col("start_date").alias("pb_start"), F.col("end_date").alias("pb_end"),
    )
    joined = temporal.point_in_time_join(
        t.holder_transactions, brokers, {"policy_id": "pb_policy_id"}, "effective_date", "pb_start", "pb_end"
    )
    return joined.groupBy(F.last_day("effective_date").alias("month_end"), "broker_id", "contribution_type").agg(
        F.sum("gross_amount").alias("gross_amount_sum"),
        F.sum(F.abs("gross_amount")).alias("abs_amount_sum"),
        F.count(F.lit(1)).alias("rows"),
    )


def policy_daily_flows(spark: SparkSession, root: str) -> DataFrame:
    """Signed daily totals per policy, product and contribution type."""
    ht = Tables(spark, root).holder_transactions
    return ht.groupBy("effective_date", "policy_id", "product_id", "contribution_type").agg(
        F.sum("gross_amount").alias("gross_amount_sum"), F.count(F.lit(1)).alias("row_count")
    )


def monthly_fund_flows(transactions: DataFrame, month_end) -> DataFrame:
    """One month of the fund flow aggregate per policy, product and fund."""
    month = transactions.where(in_month_of("price_date", month_end))
    zero = F.lit(0).cast("decimal(28,2)")
    return month.groupBy("policy_id", "product_id", "fund_id").agg(
        F.sum("gross_amount").alias("gross_amount_sum"),
        F.sum("net_amount").alias("net_amount_sum"),
        F.coalesce(F.sum(F.when(F.col("net_amount") > 0, F.col("net_amount"))), zero).alias("in_amount"),
        F.coalesce(F.sum(F.when(F.col("net_amount") < 0, F.col("net_amount"))), zero).alias("out_amount"),
        F.count(F.lit(1)).alias("transactions"),
    ).select(
        as_date(month_end).alias("month_end"), "policy_id", "product_id", "fund_id", "gross_amount_sum",
        "net_amount_sum", "in_amount", "out_amount", "transactions",
    )


# ---------------------------------------------------------------------------------------------------
# Fact quality
# ---------------------------------------------------------------------------------------------------
FACT_COLUMNS = (
    "policy_id", "product_id", "fund_id", "unit_holder_id", "price_date", "policy_transaction_number",
    "transaction_reference_number", "gross_amount", "net_amount", "transaction_sub_type_code", "ref_type",
    "transaction_type_code", "group_name",
)


def duplicate_fact_rows(spark: SparkSession, root: str) -> DataFrame:
    """Transaction rows occurring more than once with all columns equal (NULL equal to NULL)."""
    ft = Tables(spark, root).fund_transactions
    return (
        ft.groupBy(*FACT_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def fact_orphan_audit(spark: SparkSession, root: str) -> DataFrame:
    """Transactions whose fund or policy has no version, or priced before their policy's creation."""
    t = Tables(spark, root)
    ft = t.fund_transactions.select("policy_id", "fund_id", "price_date")

    def summarise(df: DataFrame, issue: str, key: str) -> DataFrame:
        return df.groupBy(F.col(key).alias("id")).agg(
            F.count(F.lit(1)).alias("rows"), F.min("price_date").alias("first_date"),
            F.max("price_date").alias("last_date"),
        ).select(F.lit(issue).alias("issue"), "id", "rows", "first_date", "last_date")

    fund_keys = t.fund_versions.select("fund_id").distinct()
    policy_keys = t.policy_versions.select("policy_id").distinct()
    created = t.policy_versions.groupBy(F.col("policy_id").alias("c_policy_id")).agg(
        F.min("policy_creation_date").alias("created")
    )
    early = ft.join(created, F.col("policy_id") == F.col("c_policy_id")).where(
        F.col("price_date") < F.col("created")
    )
    return (
        summarise(ft.join(fund_keys, "fund_id", "left_anti"), "fund_without_version", "fund_id")
        .unionByName(summarise(ft.join(policy_keys, "policy_id", "left_anti"), "policy_without_version", "policy_id"))
        .unionByName(summarise(early, "priced_before_creation", "policy_id"))
    )


def version_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Overlaps, gaps, one-day and inverted versions in the dated tables."""
    t = Tables(spark, root)
    cb = t.consultant_brokers.where(F.col("back_relation") == "Broker Consultant")
    return (
        temporal.version_audit(t.policy_versions, "policy_versions", "policy_id")
        .unionByName(temporal.version_audit(t.policy_brokers, "policy_brokers", "policy_id"))
        .unionByName(temporal.version_audit(t.fund_versions, "fund_versions", "fund_id"))
        .unionByName(temporal.version_audit(cb, "consultant_brokers", "broker_id"))
    )


# ---------------------------------------------------------------------------------------------------
# Rankings and sketches
# ---------------------------------------------------------------------------------------------------
def top_policies_by_activity(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` policies with the most transaction rows, with distinct transactions and net amount."""
    ft = Tables(spark, root).fund_transactions
    per_policy = ft.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("policy_transaction_number").alias("transactions"),
        F.sum("net_amount").alias("net_amount_sum"),
    )
    ranked = relational.top_k(per_policy, k, [F.col("rows").desc(), F.col("policy_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "policy_id", "rows", "transactions", "net_amount_sum")


def switch_in_legs(t: Tables) -> DataFrame:
    """Distinct switch in-legs (over all columns)."""
    return flows.in_legs(flows.switch_rows(t.fund_transactions)).distinct()


def top_switch_in_funds(spark: SparkSession, root: str, month_end="2024-06-30", k: int = 10) -> DataFrame:
    """The ``k`` funds receiving the most switched-in net money in the month of ``month_end``."""
    t = Tables(spark, root)
    legs = switch_in_legs(t).where(in_month_of("price_date", month_end))
    per_fund = legs.groupBy("fund_id").agg(
        F.sum("net_amount").alias("switch_in_net"), F.count(F.lit(1)).alias("legs")
    )
    ranked = relational.top_k(per_fund, k, [F.col("switch_in_net").desc(), F.col("fund_id").asc()])
    codes = t.warehouse("fund").groupBy(F.col("id").alias("code_fund_id")).agg(F.min("code").alias("fund_code"))
    return ranked.join(codes, F.col("fund_id") == F.col("code_fund_id"), "left").select(
        F.col("rank").cast("int"), "fund_id", "fund_code", "switch_in_net", "legs"
    )


def heavy_hitter_policies(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Policies holding at least ``share`` of all transaction rows, with their counts and share.

    Counts are exact: the per-policy count combines partially on the map side, and the total is one scalar.
    """
    ft = Tables(spark, root).fund_transactions.select("policy_id")
    total = ft.count()
    counts = ft.groupBy("policy_id").agg(F.count(F.lit(1)).alias("rows"))
    if total == 0:
        return counts.withColumn("share", F.lit(None).cast("double"))
    return counts.where(F.col("rows") >= F.lit(share * total)).select(
        "policy_id", "rows", (F.col("rows") / F.lit(float(total))).alias("share")
    )


# Sketch size for distinct counts: 2^14 registers, about 0.8% relative error, exact for small sets.
DISTINCT_SKETCH_LG_K = 14


def approx_policies_per_fund_month(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct policies transacting per fund and month, from mergeable HLL sketches."""
    ft = Tables(spark, root).fund_transactions
    return ft.groupBy(F.last_day("price_date").alias("month_end"), "fund_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("policy_id", DISTINCT_SKETCH_LG_K)).alias("policies")
    )


# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def transaction_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile of absolute net amounts per transaction sub type."""
    ft = Tables(spark, root).fund_transactions.where(F.col("net_amount").isNotNull())
    q = F.percentile_approx(F.abs("net_amount").cast("double"), [0.25, 0.5, 0.75, 0.99], QUANTILE_ACCURACY)
    agg = ft.groupBy("transaction_sub_type_code").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "transaction_sub_type_code", "rows",
        *[F.col("q")[i].alias(name) for i, name in enumerate(["q25", "q50", "q75", "q99"])],
    )


# ---------------------------------------------------------------------------------------------------
# Switch legs
# ---------------------------------------------------------------------------------------------------
def switch_leg_pairs(spark: SparkSession, root: str) -> DataFrame:
    """In-legs and out-legs of every switch paired by policy, transaction number and cancelling amount."""
    t = Tables(spark, root)
    switches = flows.switch_rows(t.fund_transactions)
    ins = flows.in_legs(switches).distinct().select(
        F.col("policy_id").alias("in_policy_id"), F.col("policy_transaction_number").alias("in_ptn"),
        F.col("fund_id").alias("in_fund_id"), F.col("price_date").alias("in_price_date"),
        F.col("gross_amount").alias("in_gross_amount"), F.col("net_amount").alias("in_net_amount"),
    )
    outs = flows.out_legs(switches).select(*flows.OUT_LEG_GRAIN).distinct().select(
        F.col("policy_id").alias("out_policy_id"), F.col("policy_transaction_number").alias("out_ptn"),
        F.col("price_date").alias("out_price_date"), F.col("gross_amount").alias("out_gross_amount"),
        F.col("net_amount").alias("out_net_amount"),
    )
    pairs = flows.pair_legs(ins, outs, "in_net_amount", "out_net_amount")
    return pairs.select(
        F.col("in_policy_id").alias("policy_id"), F.col("in_ptn").alias("policy_transaction_number"),
        "in_fund_id", "in_price_date", "in_gross_amount", "out_price_date", "out_gross_amount",
        F.col("in_net_amount").alias("net_amount"),
    )


def unpaired_switch_legs(spark: SparkSession, root: str) -> DataFrame:
    """Distinct switch legs with no opposite leg of the same policy, transaction number and amount."""
    t = Tables(spark, root)
    legs = flows.switch_rows(t.fund_transactions).where(
        F.col("net_amount").isNotNull() & (F.col("net_amount") != 0)
    ).distinct()
    legs = legs.withColumn("side", F.when(F.col("net_amount") > 0, F.lit("in")).otherwise(F.lit("out")))
    opposite = legs.select(
        F.col("policy_id").alias("o_policy_id"), F.col("policy_transaction_number").alias("o_ptn"),
        (-F.col("net_amount")).alias("o_net"),
    ).distinct()
    unpaired = legs.join(
        opposite,
        (F.col("policy_id") == F.col("o_policy_id")) & (F.col("policy_transaction_number") == F.col("o_ptn"))
        & (F.col("net_amount") == F.col("o_net")),
        "left_anti",
    )
    return unpaired.select(
        "policy_id", "policy_transaction_number", "fund_id", "price_date", "transaction_reference_number",
        "net_amount", "side",
    )


# ---------------------------------------------------------------------------------------------------
# Mart keys
# ---------------------------------------------------------------------------------------------------
def mart_key_map(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse ids with the mart ids sharing their natural key."""
    return registry.key_map(Tables(spark, root).entity_registry)


def mart_key_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per entity type, warehouse keys with and without a counterpart in the mart."""
    pairs = registry.key_map(Tables(spark, root).entity_registry)
    counts = pairs.groupBy(F.col("entity").alias("c_entity")).agg(
        F.countDistinct("warehouse_id").alias("warehouse_keys"),
        F.countDistinct(F.when(F.col("mart_id").isNotNull(), F.col("warehouse_id"))).alias("matched"),
    )
    entities = spark.createDataFrame([(e,) for e in registry.TRANSLATED_ENTITIES], "entity string")
    joined = entities.join(F.broadcast(counts), F.col("entity") == F.col("c_entity"), "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "entity",
        F.coalesce("warehouse_keys", zero).alias("warehouse_keys"),
        F.coalesce("matched", zero).alias("matched"),
        (F.coalesce("warehouse_keys", zero) - F.coalesce("matched", zero)).alias("missing"),
    )


def transactions_in_mart_keys(spark: SparkSession, root: str) -> DataFrame:
    """Transactions restated in mart keys; rows whose policy, product or fund is unknown there drop out."""
    t = Tables(spark, root)
    translated = registry.translate_keys(
        t.fund_transactions,
        t.entity_registry,
        [
            ("policy_id", "policy", "mart_policy_id", True),
            ("product_id", "product", "mart_product_id", True),
            ("fund_id", "fund", "mart_fund_id", True),
            ("unit_holder_id", "unit_holder", "mart_unit_holder_id", False),
        ],
    )
    return translated.select(
        "mart_policy_id", "mart_product_id", "mart_fund_id", "mart_unit_holder_id", "price_date",
        "policy_transaction_number", "transaction_reference_number", "gross_amount", "net_amount",
        "transaction_sub_type_code",
    )


# ---------------------------------------------------------------------------------------------------
# Portfolio moves
# ---------------------------------------------------------------------------------------------------
def portfolio_managers(t: Tables, house_manager: str) -> DataFrame:
    """Per portfolio code, whether some manager is the house, some is not (NULL counts), some is another."""
    rows = t.warehouse("portfolio").select("code", "manager_code")
    is_house = F.coalesce(F.col("manager_code") == house_manager, F.lit(False))
    return rows.groupBy("code").agg(
        F.bool_or(is_house).alias("has_house"),
        F.bool_or(~is_house).alias("has_not_house"),
        F.bool_or(F.col("manager_code").isNotNull() & ~is_house).alias("has_other"),
    )


def portfolio_history(t: Tables) -> DataFrame:
    """Policy versions lasting more than a day, with their and the preceding version's portfolio code."""
    versions = temporal.drop_short_versions(t.policy_versions).select(
        F.col("id").alias("version_id"), "policy_id", "start_date", "end_date",
        portfolio_code("wrap_fund_name").alias("portfolio_code"),
    )
    return temporal.previous_value(
        versions, ["policy_id"], ["start_date", "version_id"], "portfolio_code", "previous_portfolio_code"
    )


def _portfolio_moves(t: Tables, house_manager: str) -> DataFrame:
    managers = portfolio_managers(t, house_manager)
    own = managers.select(
        F.col("code").alias("own_code"), F.col("has_house").alias("own_house"), F.col("has_other").alias("own_other")
    )
    prev = managers.select(
        F.col("code").alias("prev_code"), F.col("has_house").alias("prev_house"),
        F.col("has_not_house").alias("prev_not_house"),
    )
    history = portfolio_history(t)
    return history.join(own, F.col("portfolio_code") == F.col("own_code"), "left").join(
        prev, F.col("previous_portfolio_code") == F.col("prev_code"), "left"
    )


MOVE_COLUMNS = ("version_id", "policy_id", "start_date", "end_date", "portfolio_code", "previous_portfolio_code")


def house_portfolio_entries(spark: SparkSession, root: str, house_manager: str = HOUSE_MANAGER) -> DataFrame:
    """Versions moving a policy into a house-managed portfolio from another manager, no mapping or nothing."""
    moves = _portfolio_moves(Tables(spark, root), house_manager)
    entered = F.coalesce(F.col("own_house"), F.lit(False)) & (
        F.col("previous_portfolio_code").isNull() | F.col("prev_code").isNull() | F.col("prev_not_house")
    )
    return moves.where(entered).select(*MOVE_COLUMNS)


def house_portfolio_exits(spark: SparkSession, root: str, house_manager: str = HOUSE_MANAGER) -> DataFrame:
    """Versions moving a policy out of a house-managed portfolio into another mapped portfolio."""
    moves = _portfolio_moves(Tables(spark, root), house_manager)
    left_house = F.coalesce(F.col("prev_house"), F.lit(False)) & F.coalesce(F.col("own_other"), F.lit(False))
    return moves.where(left_house).select(*MOVE_COLUMNS)


# ---------------------------------------------------------------------------------------------------
# Specialists and the monthly refresh job
# ---------------------------------------------------------------------------------------------------
SPECIALIST_ROLE = "Investment Specialist"
# Channel given to a specialist whose consultant link carries none.
DEFAULT_SPECIALIST_CHANNEL = "IS"


def specialist_assignments_by_broker(spark: SparkSession, root: str) -> DataFrame:
    """Dated investment-specialist assignments per broker, through the consultants' broker relations."""
    t = Tables(spark, root)
    users = t.warehouse("user").where(F.col("role") == SPECIALIST_ROLE).select(
        F.col("id").alias("specialist_id"), F.col("code").alias("specialist_name")
    )
    links = t.warehouse("consultant_user").select(
        F.col("id").alias("specialist_id"), F.col("parent_id").alias("consultant_id"),
        F.coalesce("channel", F.lit(DEFAULT_SPECIALIST_CHANNEL)).alias("specialist_channel"),
    )
    relations = t.consultant_brokers.where(F.lower("back_relation").contains("broker consultant")).select(
        "consultant_id", "broker_id", "start_date", "end_date"
    )
    return (
        users.join(links, "specialist_id").join(relations, "consultant_id")
        .select("broker_id", "specialist_id", "specialist_name", "specialist_channel", "start_date", "end_date")
        .distinct()
    )


MONTHLY_FLOW_SCHEMA = T.StructType([
    T.StructField("month_end", T.DateType()),
    T.StructField("policy_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("fund_id", T.LongType()),
    T.StructField("gross_amount_sum", T.DecimalType(28, 2)),
    T.StructField("net_amount_sum", T.DecimalType(28, 2)),
    T.StructField("in_amount", T.DecimalType(28, 2)),
    T.StructField("out_amount", T.DecimalType(28, 2)),
    T.StructField("transactions", T.LongType()),
])


def refresh_monthly_flows(spark: SparkSession, root: str, target: str, month_end="2024-06-30") -> str:
    """Recompute one month of the fund flow aggregate and replace that month in ``target`` atomically.

    A rerun, or a retry after a failed run, commits a new copy of the month; readers see only the latest.
    """
    day = dt.date.fromisoformat(month_end) if isinstance(month_end, str) else month_end
    rows = monthly_fund_flows(Tables(spark, root).fund_transactions, day)
    return sinks.publish(rows, target, ["month_end"], [{"month_end": day}])


def read_monthly_flows(spark: SparkSession, target: str) -> DataFrame:
    """The aggregate table as stored: every month at its latest refresh."""
    return sinks.read_published(spark, target, MONTHLY_FLOW_SCHEMA, ["month_end"])


def monthly_flow_refresh(spark: SparkSession, root: str, month_end="2024-06-30") -> DataFrame:
    """Refresh one month of the aggregate in the shared folder and return that month as stored."""
    target = job_path(spark, root, "monthly_fund_flows")
    refresh_monthly_flows(spark, root, target, month_end)
    return read_monthly_flows(spark, target).where(F.col("month_end") == as_date(month_end))


# ---------------------------------------------------------------------------------------------------
# Book of business
# ---------------------------------------------------------------------------------------------------
def valid_at_month_ends(versions: DataFrame, key: str, months: DataFrame, value: str) -> DataFrame:
    """(key, month_end, value) of the version valid at each month end; of several, the latest started, then the highest id.

    ``months`` (month_end) is one row for each month and small enough to broadcast.
    """
    valid = versions.join(months, valid_on(F.col("month_end"), F.col("start_date"), F.col("end_date")))
    return valid.groupBy(key, "month_end").agg(F.max_by(value, F.struct("start_date", "id")).alias(value))


def house_spans(funds: DataFrame, months: DataFrame) -> DataFrame:
    """Per fund, ``spans`` of month ends at which the house manages it: ``first``, and ``next``, the first one after the span.

    Funds that the house never manages have no row.
    """
    managed = valid_at_month_ends(funds, "fund_id", months, "asset_manager_number").where(F.col("asset_manager_number") == HOUSE_ASSET_MANAGER)
    # In consecutive months, the month less its place is the same.
    place = F.row_number().over(Window.partitionBy("fund_id").orderBy("month_end"))
    spans = managed.withColumn("place", place).groupBy("fund_id", F.last_day(F.add_months("month_end", -F.col("place"))).alias("run")).agg(
        F.min("month_end").alias("first"), F.last_day(F.add_months(F.max("month_end"), 1)).alias("next")
    )
    return spans.groupBy("fund_id").agg(F.collect_list(F.struct("first", "next")).alias("spans"))


def broker_book(transactions: DataFrame, brokers: DataFrame, funds: DataFrame) -> DataFrame:
    """Net money invested at every month end by broker and kind of manager, with the number of policies.

    A transaction changes the total of its policy from its month on, and the part managed by the house whenever its fund comes
    there or leaves. These changes are summed by policy and month before holdings are carried forward through later months,
    so only a policy's totals are repeated, not its transactions or funds.
    """
    span = transactions.agg(F.trunc(F.min("price_date"), "month").alias("first"), F.last_day(F.max("price_date")).alias("last")).where("first IS NOT NULL")
    # One row for each month of the calendar between two dates, so it can always be broadcast.
    months = F.broadcast(span.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(F.last_day("m").alias("month_end")))

    def change(month: Column, total: int, house: int) -> Column:
        """What a transaction adds to (1) or takes from (-1) all holdings and those managed by the house, from ``month`` on."""
        amounts = [(F.col("net") * F.lit(sign)).cast("decimal(18,2)") for sign in (total, house)]
        return F.struct(month.alias("month"), amounts[0].alias("net"), F.lit(total).alias("n"), amounts[1].alias("house_net"), F.lit(house).alias("house_n"))

    booked = transactions.where("price_date IS NOT NULL").select("policy_id", "fund_id", F.last_day("price_date").alias("month"), F.coalesce("net_amount", F.lit(0)).alias("net"))
    later = F.filter(F.coalesce("spans", F.array()), lambda s: s["next"] > F.col("month"))
    moves = F.flatten(F.transform(later, lambda s: F.array(change(F.greatest("month", s["first"]), 0, 1), change(s["next"], 0, -1))))
    changes = booked.join(house_spans(funds, months), "fund_id", "left").select("policy_id", F.inline(F.concat(F.array(change(F.col("month"), 1, 0)), moves)))
    sums = ["net", "n", "house_net", "house_n"]
    monthly = changes.groupBy("policy_id", "month").agg(*[F.sum(c).alias(c) for c in sums])
    in_order = Window.partitionBy("policy_id").orderBy("month")
    held = monthly.select("policy_id", "month", F.lead("month").over(in_order).alias("next"), *[F.sum(c).over(in_order).alias(c) for c in sums])
    # Holdings lie dealt and sorted by policy already, so a merge moves the brokers only.
    history = brokers.groupBy("policy_id").agg(F.collect_list(F.struct("start_date", "id", "end_date", "broker_id")).alias("history"))
    carried = held.join(history.hint("merge"), "policy_id", "left").join(
        months, (F.col("month") <= F.col("month_end")) & (F.col("next").isNull() | (F.col("month_end") < F.col("next")))
    )
    valid = F.filter("history", lambda b: valid_on(F.col("month_end"), b["start_date"], b["end_date"]))
    house = F.struct(F.lit(flows.HOUSE).alias("manager_split"), F.col("house_net").alias("held"), F.col("house_n").alias("rows"))
    others = F.struct(F.lit(flows.THIRD_PARTY).alias("manager_split"), (F.col("net") - F.col("house_net")).alias("held"), (F.col("n") - F.col("house_n")).alias("rows"))
    placed = carried.select("month_end", "policy_id", F.array_max(valid)["broker_id"].alias("broker_id"), F.inline(F.array(house, others))).where("rows > 0")
    return placed.groupBy("month_end", "broker_id", "manager_split").agg(
        F.sum("held").cast("decimal(28,2)").alias("net_invested"), F.count("policy_id").alias("policies")
    )


def broker_book_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Net money invested through each broker at every month end, split by house and third-party managers."""
    t = Tables(spark, root)
    return broker_book(t.fund_transactions, t.policy_brokers, t.fund_versions)
