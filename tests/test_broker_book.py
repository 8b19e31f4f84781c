"""The book of business: funds that change managers, and what is moved between machines for it."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tidemark.plans import warehouse

DAY = dt.date


def book(spark):
    always = DAY(1753, 1, 1), DAY(9999, 12, 31)
    transactions = spark.createDataFrame(
        [(1, 7, DAY(2024, 1, 9), 10), (1, 7, DAY(2024, 4, 2), 5), (1, 8, DAY(2024, 2, 1), None), (2, 9, DAY(2024, 3, 31), -4)],
        "policy_id long, fund_id long, price_date date, net_amount int",
    ).withColumn("net_amount", F.col("net_amount").cast("decimal(18,2)"))
    brokers = spark.createDataFrame(
        [(1, 1, 50, always[0], DAY(2024, 3, 30)), (2, 1, 51, DAY(2024, 3, 1), always[1])],
        "id long, policy_id long, broker_id long, start_date date, end_date date",
    )
    managers = [("AM01", always[0], DAY(2024, 1, 31)), ("AM02", DAY(2024, 2, 1), DAY(2024, 2, 29)), ("AM01", DAY(2024, 3, 1), always[1])]
    funds = spark.createDataFrame([(i, 7, *m) for i, m in enumerate(managers)], "id long, fund_id long, asset_manager_number string, start_date date, end_date date")
    return warehouse.broker_book(transactions, brokers, funds)


def test_holdings_follow_funds_that_leave_the_house_and_return(spark):
    found = {(r.month_end.month, r.broker_id, r.manager_split): (float(r.net_invested), r.policies) for r in book(spark).collect()}
    assert found == {
        (1, 50, "MM"): (10, 1), (2, 50, "TP"): (10, 1), (3, 51, "MM"): (10, 1), (3, 51, "TP"): (0, 1), (3, None, "TP"): (-4, 1),
        (4, 51, "MM"): (15, 1), (4, 51, "TP"): (0, 1), (4, None, "TP"): (-4, 1),
    }


def test_no_holding_is_moved_between_machines_for_every_month(spark):
    dealt = re.findall(r"Exchange hashpartitioning\((.*)", book(spark)._jdf.queryExecution().executedPlan().toString())
    assert dealt and not [by for by in dealt if "policy_id" in by and "month_end" in by]
