"""Queries compared with independent DuckDB statements of the same rules, over whole tables."""

import collections
import decimal
import math

import duckdb
import pytest

from tidemark.plans import dimension, events, reintermediation, warehouse
from tidemark.plans import reference_sql
from tidemark.sources.tables import TABLE_NAMES

QUERIES = {
    "policy_daily_flows": warehouse.policy_daily_flows,
    "broker_book_monthly": warehouse.broker_book_monthly,
    "duplicate_fact_rows": warehouse.duplicate_fact_rows,
    "switch_leg_pairs": warehouse.switch_leg_pairs,
    "staging_batch_gate": dimension.staging_batch_gate,
    "mart_key_map": warehouse.mart_key_map,
    "queue_depth_snapshot": events.queue_depth_snapshot,
    "first_withdrawal": reintermediation.first_withdrawal_query,
    "policy_inflow_mix": reintermediation.policy_inflow_mix_query,
    "policy_portfolio_codes": warehouse.policy_portfolio_codes,
    "transaction_fund_attributes": warehouse.transaction_fund_attributes,
    "staging_winners": dimension.staging_winners,
    "trigger_subject_catalog": events.trigger_subject_catalog,
    "broker_channel_history": reintermediation.broker_channel_history_query,
    "channel_transfers": reintermediation.channel_transfers_query,
    "flows_around_transfer": reintermediation.flows_around_transfer_query,
    "transfer_flow_allocation": reintermediation.transfer_flow_allocation_query,
    "specialist_assignments_by_consultant": reintermediation.specialist_assignments_by_consultant,
    "transactions_in_mart_keys": warehouse.transactions_in_mart_keys,
    "fact_orphan_audit": warehouse.fact_orphan_audit,
    "unpaired_switch_legs": warehouse.unpaired_switch_legs,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal("0.01")))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _bag(rows):
    return collections.Counter(tuple(_norm(v) for v in r) for r in rows)


@pytest.fixture(scope="module")
def duck(data_dir):
    def connect(sf):
        con = duckdb.connect()
        for name in TABLE_NAMES:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{sf}/{name}.parquet')")
        return con
    return connect


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, duck, name, sf):
    df = QUERIES[name](spark, f"{data_dir}/{sf}")
    con = duck(sf)
    expected = con.execute(reference_sql.QUERIES[name]).fetchall()
    got = df.collect()
    assert len(got) == len(expected)
    assert _bag(got) == _bag(expected)


def test_registry_sql_covers_only_registered_names():
    assert set(reference_sql.QUERIES) <= set(QUERIES)
