"""The switch report over hand-worked policies, all made up for the test."""

import datetime as dt
from decimal import Decimal

import pytest

from tidemark.plans import switches

D = dt.date
EVER = (D(1753, 1, 1), D(9999, 12, 31))


@pytest.fixture()
def root(spark, data_dir, tmp_path):
    """Tables with the columns of the warehouse and only the rows that a case needs."""
    def write(name, rows):
        schema = spark.read.parquet(f"{data_dir}/odd/{name}.parquet").schema
        full = [tuple(row.get(f.name) for f in schema.fields) for row in rows]
        spark.createDataFrame(full, schema).write.parquet(f"{tmp_path}/{name}.parquet")

    def version(i, policy, name, start, end):
        return {"id": i, "policy_id": policy, "wrap_fund_name": name, "start_date": start, "end_date": end}

    def leg(policy, number, fund, amount, day=D(2024, 6, 20)):
        money = Decimal(amount)
        return {"policy_id": policy, "product_id": 1, "fund_id": fund, "unit_holder_id": 1, "price_date": day, "policy_transaction_number": number,
                "gross_amount": money, "net_amount": money, "transaction_sub_type_code": "40A", "group_name": "Switches"}

    june = (D(2024, 6, 10), EVER[1])
    write("policy_versions", [
        version(1, 1, "Other (TP1)", EVER[0], D(2024, 6, 8)),
        version(2, 1, "One day (HM1)", D(2024, 6, 9), D(2024, 6, 9)),
        version(3, 1, "House (HM1)", *june),
        version(4, 2, "House (HM1)", EVER[0], D(2024, 6, 9)),
        version(5, 2, "House too (HM2)", *june),
        version(6, 3, "House ( HM1 )", *june),
    ])
    write("fund_transactions", [
        leg(1, 1, 10, 100), leg(1, 1, 11, -100), leg(1, 1, 12, -100),
        leg(1, 2, 10, 60), leg(1, 2, 10, 40), leg(1, 2, 11, -100),
        leg(1, 3, 10, 70, D(2024, 7, 2)), leg(1, 3, 11, -70, D(2024, 6, 30)),
        leg(2, 4, 10, 50), leg(2, 4, 11, -50),
        leg(3, 5, 10, 30), leg(3, 5, 13, -30),
    ])
    write("policy_brokers", [{"id": p, "policy_id": p, "broker_id": 5, "start_date": EVER[0], "end_date": EVER[1]} for p in (1, 2, 3)])
    write("fund_versions", [{"id": 13, "batch_id": "b", "action": 1, "fund_id": 13, "asset_manager_number": "AM01", "start_date": EVER[0], "end_date": EVER[1]}])
    write("consultant_brokers", [])
    keys = [("policy", 1), ("policy", 2), ("policy", 3), ("product", 1), ("unit_holder", 1)] + [("fund", f) for f in range(10, 14)]
    registry = [{"source": s, "entity": e, "id": i + add, "code": f"{e}{i}"} for e, i in keys for s, add in (("warehouse", 0), ("mart", 1000))]
    registry += [{"source": "warehouse", "entity": "portfolio", "code": c, "manager_code": m} for c, m in (("HM1", "MGR-HOUSE"), ("HM2", "MGR-HOUSE"), ("TP1", "X"))]
    write("entity_registry", registry)
    return str(tmp_path)


def summary(df):
    return sorted((str(r.month_end), r.policy_id, r.policy_transaction_number, int(r.switch_in_net_amount), int(r.switch_net_amount), r.switch_out_manager_code) for r in df.collect())


JUNE = [("2024-06-30", 1001, 1, 100, 100, "X"), ("2024-06-30", 1003, 5, 30, 0, None)]
JULY = [("2024-07-31", 1001, 3, 70, 70, "X")]


def test_report_and_rerun(spark, root):
    for _ in range(2):
        assert summary(switches.portfolio_switch_report(spark, root, "2024-06-30")) == JUNE
    assert summary(switches.portfolio_switch_report(spark, root, "2023-01-31")) == []


def test_backfill_equals_single_months(spark, root):
    for _ in range(2):
        assert summary(switches.switch_report_backfill(spark, root)) == JUNE + JULY
    assert summary(switches.portfolio_switch_report(spark, root, "2024-07-31")) == JULY
