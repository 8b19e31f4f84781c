"""The monthly switch report: money switched when a policy enters a house-managed portfolio.

In-legs of the month are paired with the out-legs that cancel them, for policies whose portfolio became house-managed
that month or the month before. The broker is the one at month end; specialist and fund manager are those of the
price date. One plan serves any number of months, because each in-leg names its own month.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, valid_on
from tidemark.functions.text import portfolio_code
from tidemark.operators import flows, registry, temporal
from tidemark.plans.warehouse import HOUSE_ASSET_MANAGER, HOUSE_MANAGER, SPECIALIST_ROLE, specialist_assignments_by_broker
from tidemark.session import job_path
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

MONTH_END = "2024-06-30"


def portfolio_entries(t: Tables, house_manager: str = HOUSE_MANAGER) -> DataFrame:
    """Policy versions in a house-managed portfolio whose preceding version was not in one, with names and managers.

    Versions of one day are left out first, so the preceding version skips over them.
    """
    versions = temporal.drop_short_versions(t.policy_versions).select("id", "policy_id", "start_date", "end_date", "wrap_fund_name")
    history = temporal.previous_value(versions, ["policy_id"], ["start_date", "id"], "wrap_fund_name", "previous_name")
    managers = t.warehouse("portfolio").select("code", "manager_code").distinct()
    own = managers.where(F.col("manager_code") == house_manager).select(F.col("code").alias("own_code"), F.col("manager_code").alias("own_manager"))
    before = managers.select(F.col("code").alias("before_code"), F.col("manager_code").alias("before_manager"))
    moved = history.join(own, portfolio_code("wrap_fund_name") == F.col("own_code")).join(
        before, portfolio_code("previous_name") == F.col("before_code"), "left"
    )
    return moved.where(~F.coalesce(F.col("before_manager") == house_manager, F.lit(False))).select(
        F.col("policy_id").alias("entered_policy_id"), "start_date", "end_date", "wrap_fund_name", "own_manager", "previous_name", "before_manager"
    ).distinct()


def switched_legs(t: Tables, entries: DataFrame, house_asset_manager: str) -> DataFrame:
    """Switch legs inside a version that entered a house portfolio, with the fund's manager on the price date."""
    legs = flows.switch_rows(t.fund_transactions).join(
        entries, (F.col("policy_id") == F.col("entered_policy_id")) & valid_on(F.col("price_date"), F.col("start_date"), F.col("end_date"))
    )
    funds = t.fund_versions.select(
        F.col("fund_id").alias("version_fund_id"), F.col("start_date").alias("fund_from"), F.col("end_date").alias("fund_to"), "asset_manager_number"
    )
    dated = temporal.point_in_time_join(legs, funds, {"fund_id": "version_fund_id"}, "price_date", "fund_from", "fund_to")
    return dated.withColumn("split", flows.manager_split("asset_manager_number", house_asset_manager))


def month_before(date: Column) -> Column:
    """The first day of the month before the one of ``date``."""
    return F.add_months(F.trunc(date, "month"), -1)


def switch_report(
    spark: SparkSession, root: str, first: Column, last: Column, house_manager: str = HOUSE_MANAGER, house_asset_manager: str = HOUSE_ASSET_MANAGER
) -> DataFrame:
    """Paired switch legs, in mart keys, of in-legs priced from ``first`` to ``last``, with the ``month_end`` of each."""
    t = Tables(spark, root)
    legs = switched_legs(t, portfolio_entries(t, house_manager), house_asset_manager)
    ins = flows.in_legs(legs).where(F.col("price_date").between(first, last)).withColumn("month_end", F.last_day("price_date"))
    ins = ins.where(F.col("start_date").between(month_before(F.col("month_end")), F.col("month_end")))
    brokers = t.policy_brokers.select(F.col("policy_id").alias("b_policy_id"), "broker_id", F.col("start_date").alias("b_from"), F.col("end_date").alias("b_to"))
    ins = ins.join(brokers, (F.col("policy_id") == F.col("b_policy_id")) & valid_on(F.col("month_end"), F.col("b_from"), F.col("b_to")))
    people = specialist_assignments_by_broker(spark, root).select(
        F.col("broker_id").alias("s_broker_id"), "specialist_id", "specialist_channel", F.col("start_date").alias("s_from"), F.col("end_date").alias("s_to")
    )
    ins = temporal.point_in_time_join(ins, people, {"broker_id": "s_broker_id"}, "price_date", "s_from", "s_to")
    ins = ins.select(
        "month_end", F.col("price_date"), F.col("policy_id").alias("in_policy_id"), "product_id", "fund_id", "unit_holder_id", "broker_id", "specialist_id",
        "specialist_channel", F.col("policy_transaction_number").alias("in_ptn"), "transaction_reference_number", F.col("start_date").alias("portfolio_switch_date"),
        F.col("wrap_fund_name").alias("switch_in_wrap_fund_name"), F.col("own_manager").alias("switch_in_manager_code"),
        F.col("gross_amount").alias("switch_in_gross_amount"), F.col("net_amount").alias("switch_in_net_amount"), F.col("split").alias("switch_in_split"),
    ).distinct()
    # Equal out-legs of two funds with one manager class count once.
    outs = flows.out_legs(legs).where(F.col("price_date").between(month_before(first), F.last_day(last))).select(
        F.col("price_date").alias("out_price_date"), F.col("policy_id").alias("out_policy_id"), F.col("policy_transaction_number").alias("out_ptn"),
        F.col("previous_name").alias("switch_out_wrap_fund_name"), F.col("before_manager").alias("switch_out_manager_code"),
        F.col("gross_amount").alias("switch_out_gross_amount"), F.col("net_amount").alias("switch_out_net_amount"), F.col("split").alias("switch_out_split"),
    ).distinct()
    paired = flows.pair_legs(ins, outs, "switch_in_net_amount", "switch_out_net_amount")
    paired = paired.where(F.col("out_price_date").between(month_before(F.col("month_end")), F.col("month_end")))

    other_role = (F.col("source") == "mart") & (F.col("entity") == "user") & ~F.coalesce(F.col("role") == SPECIALIST_ROLE, F.lit(False))
    keys = [
        ("in_policy_id", "policy", "mart_policy_id", True),
        ("product_id", "product", "mart_product_id", True),
        ("fund_id", "fund", "mart_fund_id", True),
        ("unit_holder_id", "unit_holder", "mart_unit_holder_id", True),
        ("broker_id", "broker", "mart_broker_id", False),
        ("specialist_id", "user", "mart_specialist_id", False),
    ]
    return registry.translate_keys(paired, t.entity_registry.where(~other_role), keys).select(
        "month_end", "price_date", *[F.col(name).alias(name.removeprefix("mart_")) for _, _, name, _ in keys], "specialist_channel",
        F.col("in_ptn").alias("policy_transaction_number"), "transaction_reference_number", "portfolio_switch_date",
        "switch_in_wrap_fund_name", "switch_in_manager_code", "switch_in_gross_amount", "switch_in_net_amount", "switch_in_split",
        "switch_out_wrap_fund_name", "switch_out_manager_code", "switch_out_gross_amount", "switch_out_net_amount", "switch_out_split",
        flows.third_party_amount("switch_out_split", "switch_out_gross_amount").alias("switch_gross_amount"),
        flows.third_party_amount("switch_out_split", "switch_out_net_amount").alias("switch_net_amount"),
    )


# Where staged rows of the report come from.
PROVIDER, DATA_SOURCE = "warehouse", "switch_report"


def _staged(spark: SparkSession, report: DataFrame, target: str, months: list[dt.date]) -> DataFrame:
    """Replace the months in the staging table and return their rows, stamped as valid and with where they come from.

    The batch id of a month is its last day.
    """
    stamps = {"provider": F.lit(PROVIDER), "data_source": F.lit(DATA_SOURCE), "is_valid": F.lit(True)}
    batches = report.withColumns({**stamps, "batch_id": F.col("month_end").cast("string")})
    sinks.publish(batches, target, ["batch_id"], [{"batch_id": str(m)} for m in months])
    return sinks.read_published(spark, target, batches.schema, ["batch_id"]).where(F.col("month_end").isin(months))


def portfolio_switch_report(spark: SparkSession, root: str, month_end: str = MONTH_END) -> DataFrame:
    """The report of one month, staged under its batch id; a rerun replaces the batch."""
    last = as_date(month_end)
    report = switch_report(spark, root, F.trunc(last, "month"), last)
    return _staged(spark, report, job_path(spark, root, "switch_report"), [dt.date.fromisoformat(month_end)])


def switch_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The report of every month from the first to the last transaction, computed in one plan and staged by month."""
    span = Tables(spark, root).fund_transactions.agg(F.min("price_date").alias("first"), F.last_day(F.max("price_date")).alias("last"))
    months = span.select(F.explode(F.sequence(F.trunc("first", "month"), "last", F.expr("INTERVAL 1 MONTH"))).alias("m")).select(F.last_day("m"))
    months = [row[0] for row in months.collect()]
    if not months:
        return portfolio_switch_report(spark, root).limit(0)
    report = switch_report(spark, root, F.trunc(F.lit(months[0]), "month"), F.lit(months[-1]))
    return _staged(spark, report, job_path(spark, root, "switch_report"), months)


# ---------------------------------------------------------------------------------------------------
# Money moved between funds
# ---------------------------------------------------------------------------------------------------
def fund_flows(transactions: DataFrame) -> DataFrame:
    """Monthly money that switches moved from fund to fund, also where their legs don't match one to one.

    A switch moves the smaller of what left and what entered its funds. Each fund that money left sends its share of
    that to each fund it entered, in proportion to what entered there. Legs are summed by fund before the two sides meet, so a switch
    of many legs gives no more rows than it has pairs of funds.
    """
    switch = ["policy_id", "policy_transaction_number"]
    legs = flows.switch_rows(transactions).distinct()
    left = flows.out_legs(legs).groupBy(*switch, F.col("fund_id").alias("from_fund_id")).agg((-F.sum("net_amount")).alias("left"))
    entered = flows.in_legs(legs).groupBy(*switch, F.col("fund_id").alias("to_fund_id"), F.last_day("price_date").alias("month_end")).agg(
        F.sum("net_amount").alias("entered")
    )
    totals = legs.groupBy(*switch).agg(
        F.sum(F.when(F.col("net_amount") < 0, -F.col("net_amount"))).alias("all_left"), F.sum(F.when(F.col("net_amount") > 0, F.col("net_amount"))).alias("all_entered")
    )
    share = F.col("left").cast("double") / F.col("all_left").cast("double") * F.col("entered").cast("double") / F.col("all_entered").cast("double")
    moved = left.join(entered, switch).join(totals, switch).withColumn("moved", F.least("all_left", "all_entered").cast("double") * share)
    return moved.groupBy("month_end", "from_fund_id", "to_fund_id").agg(F.sum("moved").alias("amount"), F.count(F.lit(1)).alias("switches"))


def switch_fund_flows(spark: SparkSession, root: str) -> DataFrame:
    """Money moved from fund to fund by all switches, for each month."""
    return fund_flows(Tables(spark, root).fund_transactions)
