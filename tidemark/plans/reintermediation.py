"""The reintermediation report: policies moved out of the direct channel, with the flows around the move.

For a month end the report finds broker assignments that moved a policy from the origin channel to another,
sums the policy's absolute flows in the twelve months before and after the move, attaches the first
withdrawal of the last nine months and the house/third-party mix of its inflows, allocates the prior flows
to the two manager types and names the investment specialists serving the consultant on the move date.

The side branches (withdrawals, inflow mix) are per-policy aggregates that combine partially on the map
side; the transfer cohort is small and joins the holder flows by policy, where adaptive execution splits a
policy holding a large share of the flows. Flows repeated for every report date, and policy versions, are far
larger in memory than in the files by which Spark judges what it can broadcast, so their joins ask for a merge.

The functions over ``Tables`` take any number of report dates and compute them in one plan: rows carry the report
date they belong to as ``month_end_date``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.dates import for_each_window, in_trailing_months, trailing_window_start, valid_on
from tidemark.functions.text import contains_ignore_case
from tidemark.operators import registry, relational, temporal
from tidemark.operators.flows import HOUSE, THIRD_PARTY
from tidemark.session import job_path
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

END_DATE = "2024-06-30"
ORIGIN_CHANNEL = "DIRECT"

# Relation label of a broker's servicing consultant, matched anywhere in the text and ignoring case.
CONSULTANT_RELATION = "Broker Consultant"
SPECIALIST_ROLE = "Investment Specialist"
# Months looked back from the month end by each part of the report.
TRANSFER_MONTHS = 3
CREATION_MONTHS = 6
WITHDRAWAL_MONTHS = 9
FLOW_MONTHS = 12

MONEY = "decimal(28,2)"
REPORT_DATE = "month_end_date"


# ---------------------------------------------------------------------------------------------------
# Relationships
# ---------------------------------------------------------------------------------------------------
def consultant_relations(t: Tables) -> DataFrame:
    """Consultant-to-broker relations labelled as the broker's consultant."""
    return t.consultant_brokers.where(contains_ignore_case("back_relation", CONSULTANT_RELATION))


def broker_channel_history(t: Tables) -> DataFrame:
    """Dated broker assignments with the servicing consultant, its channel then and the previous channel."""
    policies = t.warehouse("policy").select(F.col("id").alias("policy_id"))
    brokers = t.warehouse("broker").select(F.col("id").alias("broker_id"))
    assignments = (
        t.policy_brokers.select("policy_id", "broker_id", "start_date", "end_date")
        .join(policies, "policy_id", "left_semi")
        .join(brokers, "broker_id", "left_semi")
    )
    relations = consultant_relations(t).select(
        F.col("broker_id").alias("r_broker_id"), "consultant_id",
        F.col("start_date").alias("r_start"), F.col("end_date").alias("r_end"),
    )
    linked = assignments.join(
        relations,
        (F.col("broker_id") == F.col("r_broker_id")) & valid_on(F.col("start_date"), F.col("r_start"), F.col("r_end")),
    )
    channels = t.consultant_channels.select(
        F.col("consultant_id").alias("c_consultant_id"), "channel",
        F.col("start_date").alias("c_start"), F.col("end_date").alias("c_end"),
    )
    with_channel = linked.join(
        channels,
        (F.col("consultant_id") == F.col("c_consultant_id"))
        & valid_on(F.col("start_date"), F.col("c_start"), F.col("c_end")),
        "left",
    )
    distinct = with_channel.select(
        "policy_id", "broker_id", "consultant_id", "start_date", "end_date", "channel"
    ).distinct()
    order = [
        F.col("start_date"), F.col("consultant_id"), F.col("channel").asc_nulls_first(),
        F.col("broker_id"), F.col("end_date"),
    ]
    return temporal.previous_value(distinct, ["policy_id"], order, "channel", "previous_channel")


def channel_transfers(t: Tables, end_dates: Sequence, origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Assignments in the three months to each report date that moved a policy out of the origin channel."""
    moved = broker_channel_history(t).where(
        (F.col("previous_channel") == origin_channel)
        & F.col("channel").isNotNull()
        & (F.col("channel") != F.col("previous_channel"))
    )
    return for_each_window(moved, "start_date", end_dates, TRANSFER_MONTHS, REPORT_DATE).select(
        REPORT_DATE, "policy_id", "broker_id", "consultant_id", F.col("start_date").alias("transfer_date"), "channel",
        "previous_channel",
    )


def specialists_by_consultant(t: Tables) -> DataFrame:
    """Dated investment-specialist assignments per consultant, through relations with known brokers."""
    users = t.warehouse("user").where(F.col("role") == SPECIALIST_ROLE).select(F.col("id").alias("specialist_id"))
    links = t.warehouse("consultant_user").select(
        F.col("id").alias("specialist_id"), F.col("parent_id").alias("consultant_id"),
        F.col("channel").alias("specialist_channel"),
    )
    brokers = t.warehouse("broker").select(F.col("id").alias("broker_id"))
    relations = consultant_relations(t).join(brokers, "broker_id", "left_semi").select(
        "consultant_id", "start_date", "end_date"
    )
    return (
        links.join(users, "specialist_id", "left_semi")
        .join(relations, "consultant_id")
        .select("consultant_id", "specialist_id", "specialist_channel", "start_date", "end_date")
        .distinct()
    )


# ---------------------------------------------------------------------------------------------------
# Flows
# ---------------------------------------------------------------------------------------------------
def flows_around_transfer(t: Tables, end_dates: Sequence, origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Absolute contribution and withdrawal flows of each transferred policy, before and after the move."""
    transfers = channel_transfers(t, end_dates, origin_channel)
    holder = t.holder_transactions.where(F.col("contribution_type").isin("C", "W"))
    holder = for_each_window(holder, "effective_date", end_dates, FLOW_MONTHS, "h_report_date").select(
        "h_report_date",
        F.col("policy_id").alias("h_policy_id"), "unit_holder_id", "product_id", "effective_date", "gross_amount"
    )
    joined = transfers.join(
        holder.hint("merge"), (F.col("policy_id") == F.col("h_policy_id")) & (F.col(REPORT_DATE) == F.col("h_report_date"))
    )
    holder_versions = t.warehouse("unit_holder_version").select(
        F.col("parent_id").alias("uh_id"), F.col("id").alias("unit_holder_version_id"),
        F.col("start_date").alias("uh_start"), F.col("end_date").alias("uh_end"),
    )
    joined = temporal.point_in_time_join(
        joined, holder_versions, {"unit_holder_id": "uh_id"}, "effective_date", "uh_start", "uh_end", how="left"
    )
    policy_versions = t.policy_versions.select(
        F.col("policy_id").alias("pv_policy_id"), F.col("id").alias("policy_version_id"), "policy_creation_date",
        F.col("start_date").alias("pv_start"), F.col("end_date").alias("pv_end"),
    )
    joined = temporal.point_in_time_join(
        joined, policy_versions.hint("merge"), {"policy_id": "pv_policy_id"}, "effective_date", "pv_start", "pv_end", how="inner"
    ).where(F.col("policy_creation_date") >= trailing_window_start(F.col(REPORT_DATE), CREATION_MONTHS))
    before = F.col("effective_date") < F.col("transfer_date")
    amount = F.coalesce(F.abs("gross_amount"), F.lit(0))
    return joined.groupBy(
        REPORT_DATE, "unit_holder_id", "unit_holder_version_id", "product_id", "policy_id", "policy_version_id", "broker_id",
        "consultant_id", "channel", "previous_channel", "policy_creation_date", "transfer_date",
    ).agg(
        F.sum(F.when(before, amount).otherwise(F.lit(0))).alias("flows_prior"),
        F.sum(F.when(~before, amount).otherwise(F.lit(0))).alias("flows_post"),
    )


def first_withdrawal(t: Tables, end_dates: Sequence) -> DataFrame:
    """Each policy's earliest withdrawal day in the nine months to each report date: product and signed amount."""
    withdrawals = for_each_window(
        t.holder_transactions.where(F.col("contribution_type") == "W"), "effective_date", end_dates, WITHDRAWAL_MONTHS,
        REPORT_DATE,
    )
    daily = withdrawals.groupBy(REPORT_DATE, "policy_id", "product_id", "effective_date").agg(
        F.sum("gross_amount").alias("amount")
    )
    first = relational.first_per_key(daily, [REPORT_DATE, "policy_id"], ["effective_date", "product_id"])
    return first.select(REPORT_DATE, "policy_id", "product_id", F.col("effective_date").alias("withdrawal_date"), "amount")


def policy_inflow_mix(t: Tables, end_dates: Sequence) -> DataFrame:
    """Per policy, twelve-month lump-sum and debit-order inflows and the house and third-party shares."""
    rows = relational.filter_codes(
        for_each_window(t.holder_transactions, "effective_date", end_dates, FLOW_MONTHS, REPORT_DATE),
        exclude={"transaction_type": "X"},
    )
    inflow = F.col("transaction_type").isin("LS", "DO")
    zero = F.lit(0).cast(MONEY)

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("gross_amount"))), zero)

    sums = rows.groupBy(REPORT_DATE, "policy_id").agg(
        total(inflow).alias("total_inflows"),
        total(inflow & (F.col("manco_type") == HOUSE)).alias("mm_flows"),
        total(inflow & (F.col("manco_type") == THIRD_PARTY)).alias("tp_flows"),
    )
    denominator = F.col("total_inflows").cast("double")
    return sums.select(
        REPORT_DATE, "policy_id", "total_inflows", "mm_flows", "tp_flows",
        F.when(F.col("total_inflows") != 0, F.col("mm_flows").cast("double") / denominator).alias("mm_share"),
        F.when(F.col("total_inflows") != 0, F.col("tp_flows").cast("double") / denominator).alias("tp_share"),
    )


def _ratio(numerator: str, denominator: str):
    num, den = F.col(numerator), F.col(denominator)
    return F.when((num != 0) & (den != 0), num.cast("double") / den.cast("double"))


def transfer_flow_allocation(t: Tables, end_dates: Sequence, origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Prior flows of each transfer allocated by the policy's inflow mix, with withdrawal proportions."""
    flows = flows_around_transfer(t, end_dates, origin_channel)
    withdrawal = first_withdrawal(t, end_dates).select(
        F.col(REPORT_DATE).alias("w_report_date"), F.col("policy_id").alias("w_policy_id"), F.col("product_id").alias("w_product_id"), "withdrawal_date",
        F.col("amount").alias("w_amount"),
    )
    mix = policy_inflow_mix(t, end_dates).withColumnsRenamed({"policy_id": "m_policy_id", REPORT_DATE: "m_report_date"})
    joined = flows.join(
        withdrawal.hint("merge"),
        (F.col("policy_id") == F.col("w_policy_id"))
        & (F.col("product_id") == F.col("w_product_id"))
        & (F.col(REPORT_DATE) == F.col("w_report_date")),
        "left",
    ).join(mix.hint("merge"), (F.col("policy_id") == F.col("m_policy_id")) & (F.col(REPORT_DATE) == F.col("m_report_date")), "left")
    zero = F.lit(0).cast(MONEY)
    allocated = joined.select(
        REPORT_DATE, "policy_id", "product_id", "unit_holder_id", "policy_version_id", "transfer_date", "flows_prior",
        "flows_post", "withdrawal_date", "unit_holder_version_id", "broker_id", "consultant_id", "channel",
        "previous_channel", "policy_creation_date",
        F.coalesce("w_amount", zero).alias("withdrawal_amount"),
        _ratio("w_amount", "flows_prior").alias("proportion_prior"),
        _ratio("w_amount", "flows_post").alias("proportion_post"),
        F.coalesce("total_inflows", zero).alias("total_inflows"),
        F.coalesce("mm_flows", zero).alias("mm_flows"),
        F.coalesce("tp_flows", zero).alias("tp_flows"),
        F.coalesce("mm_share", F.lit(0.0)).alias("mm_share"),
        F.coalesce("tp_share", F.lit(0.0)).alias("tp_share"),
        F.coalesce(F.col("mm_share") * F.col("flows_prior").cast("double"), F.lit(0.0)).alias("final_mm"),
        F.coalesce(F.col("tp_share") * F.col("flows_prior").cast("double"), F.lit(0.0)).alias("final_tp"),
    )
    return allocated.where((F.col("final_mm") > 0) | (F.col("final_tp") > 0))


ALLOCATION_COLUMNS = (
    "policy_id", "product_id", "unit_holder_id", "policy_version_id", "transfer_date", "flows_prior",
    "flows_post", "withdrawal_date", "withdrawal_amount", "proportion_prior", "proportion_post", "total_inflows",
    "mm_flows", "tp_flows", "mm_share", "tp_share", "final_mm", "final_tp",
)


def transfer_specialists(t: Tables, end_dates: Sequence, origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Investment specialists serving each transfer's consultant on the transfer date."""
    transfers = channel_transfers(t, end_dates, origin_channel).select("policy_id", "transfer_date", "consultant_id")
    specialists = specialists_by_consultant(t).select(
        F.col("consultant_id").alias("s_consultant_id"), "specialist_id", "specialist_channel",
        F.col("start_date").alias("s_start"), F.col("end_date").alias("s_end"),
    )
    joined = transfers.join(
        specialists,
        (F.col("consultant_id") == F.col("s_consultant_id"))
        & valid_on(F.col("transfer_date"), F.col("s_start"), F.col("s_end")),
    )
    return joined.select("policy_id", "transfer_date", "consultant_id", "specialist_id", "specialist_channel").distinct()


# Columns of the report, in order.
REPORT_COLUMNS = (
    "month_end_date", "unit_holder_id", "unit_holder_attributes_id", "product_id", "policy_id",
    "policy_attributes_id", "broker_id", "broker_consultant_id", "channel", "previous_channel",
    "policy_creation_date", "transfer_date", "withdrawal_date", "flows_prior_transfer", "flows_post_transfer",
    "withdrawal_amount", "proportion_withdrawal_prior", "proportion_withdrawal_post", "total_inflows", "mm_flows",
    "tp_flows", "mm_flow_percentage", "tp_flow_percentage", "final_mm", "final_tp", "investment_specialist_id",
    "channel_split", "mart_policy_id", "mart_product_id", "mart_unit_holder_id",
)


def report(t: Tables, end_dates: Sequence, origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """The reintermediation report of each date, with specialists and the mart keys of policy, product, holder."""
    allocation = transfer_flow_allocation(t, end_dates, origin_channel)
    specialists = specialists_by_consultant(t).select(
        F.col("consultant_id").alias("s_consultant_id"), F.col("specialist_id").alias("investment_specialist_id"),
        F.col("specialist_channel").alias("channel_split"),
        F.col("start_date").alias("s_start"), F.col("end_date").alias("s_end"),
    )
    joined = allocation.join(
        specialists,
        (F.col("consultant_id") == F.col("s_consultant_id"))
        & valid_on(F.col("transfer_date"), F.col("s_start"), F.col("s_end")),
        "left",
    )
    shaped = joined.select(
        REPORT_DATE, "unit_holder_id",
        F.col("unit_holder_version_id").alias("unit_holder_attributes_id"), "product_id", "policy_id",
        F.col("policy_version_id").alias("policy_attributes_id"), "broker_id",
        F.col("consultant_id").alias("broker_consultant_id"), "channel", "previous_channel",
        "policy_creation_date", "transfer_date", "withdrawal_date",
        F.col("flows_prior").alias("flows_prior_transfer"), F.col("flows_post").alias("flows_post_transfer"),
        "withdrawal_amount", F.col("proportion_prior").alias("proportion_withdrawal_prior"),
        F.col("proportion_post").alias("proportion_withdrawal_post"), "total_inflows", "mm_flows", "tp_flows",
        F.col("mm_share").alias("mm_flow_percentage"), F.col("tp_share").alias("tp_flow_percentage"),
        "final_mm", "final_tp", "investment_specialist_id", "channel_split",
    ).distinct()
    translated = registry.translate_keys(
        shaped,
        t.entity_registry,
        [
            ("policy_id", "policy", "mart_policy_id", False),
            ("product_id", "product", "mart_product_id", False),
            ("unit_holder_id", "unit_holder", "mart_unit_holder_id", False),
        ],
    )
    return translated.select(*REPORT_COLUMNS)


# ---------------------------------------------------------------------------------------------------
# Query entry points: (spark, root) -> DataFrame
# ---------------------------------------------------------------------------------------------------
def broker_channel_history_query(spark: SparkSession, root: str) -> DataFrame:
    """Dated broker assignments with consultant, channel and previous channel."""
    return broker_channel_history(Tables(spark, root)).select(
        "policy_id", "broker_id", "consultant_id", "start_date", "end_date", "channel", "previous_channel"
    )


def channel_transfers_query(spark: SparkSession, root: str, end_date=END_DATE,
                            origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Policies moved out of the origin channel in the three months to ``end_date``."""
    return channel_transfers(Tables(spark, root), [end_date], origin_channel).drop(REPORT_DATE)


def flows_around_transfer_query(spark: SparkSession, root: str, end_date=END_DATE,
                                origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Flows of each transferred policy before and after the transfer date."""
    return flows_around_transfer(Tables(spark, root), [end_date], origin_channel).select(
        "unit_holder_id", "unit_holder_version_id", "product_id", "policy_id", "policy_version_id", "broker_id",
        "consultant_id", "channel", "previous_channel", "policy_creation_date", "transfer_date", "flows_prior",
        "flows_post",
    )


def first_withdrawal_query(spark: SparkSession, root: str, end_date=END_DATE) -> DataFrame:
    """Each policy's first withdrawal in the nine months to ``end_date``."""
    return first_withdrawal(Tables(spark, root), [end_date]).drop(REPORT_DATE)


def policy_inflow_mix_query(spark: SparkSession, root: str, end_date=END_DATE) -> DataFrame:
    """Per-policy inflows and house/third-party shares over twelve months."""
    return policy_inflow_mix(Tables(spark, root), [end_date]).drop(REPORT_DATE)


def specialist_assignments_by_consultant(spark: SparkSession, root: str) -> DataFrame:
    """Dated specialist assignments per consultant, limited to relations with known brokers."""
    return specialists_by_consultant(Tables(spark, root))


def transfer_specialists_query(spark: SparkSession, root: str, end_date=END_DATE,
                               origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Specialists serving each channel transfer on its transfer date."""
    return transfer_specialists(Tables(spark, root), [end_date], origin_channel)


def transfer_flow_allocation_query(spark: SparkSession, root: str, end_date=END_DATE,
                                   origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """Prior flows of each transfer allocated to house and third-party managers."""
    return transfer_flow_allocation(Tables(spark, root), [end_date], origin_channel).select(*ALLOCATION_COLUMNS)


def reintermediation_report(spark: SparkSession, root: str, end_date=END_DATE,
                            origin_channel: str = ORIGIN_CHANNEL) -> DataFrame:
    """The month-end reintermediation report."""
    return report(Tables(spark, root), [end_date], origin_channel)


# ---------------------------------------------------------------------------------------------------
# Monthly series and the SQL table function
# ---------------------------------------------------------------------------------------------------
def month_ends(first, last) -> list[dt.date]:
    """Month ends from the month of ``first`` through the month of ``last``."""
    first, last = (dt.date.fromisoformat(d) if isinstance(d, str) else d for d in (first, last))
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1)
    return [dt.date(m // 12, m % 12 + 1, 1) - dt.timedelta(days=1) for m in months]


def flow_months(t: Tables) -> list[dt.date]:
    """The month ends of all months from the first to the last holder transaction."""
    first, last = t.holder_transactions.agg(F.min("effective_date"), F.max("effective_date")).first()
    return month_ends(first, last) if first else []


def stored_reports(spark: SparkSession, root: str, end_dates: Sequence[dt.date]) -> DataFrame:
    """Compute the reports of all ``end_dates`` in one plan, replace their stored partitions and read all stored ones."""
    target = job_path(spark, root, "reintermediation_series")
    reports = report(Tables(spark, root), end_dates)
    sinks.publish(reports, target, [REPORT_DATE], [{REPORT_DATE: d} for d in end_dates])
    return sinks.read_published(spark, target, reports.schema, [REPORT_DATE]).select(*REPORT_COLUMNS)


def reintermediation_monthly_series(spark: SparkSession, root: str, first=None, last=None) -> DataFrame:
    """The report for every month end of a range, stored one partition per month; reruns replace months.

    Without a range, it covers every month that has holder transactions or lies between two that have.
    """
    months = month_ends(first, last) if first and last else flow_months(Tables(spark, root))
    return stored_reports(spark, root, months).where(F.col(REPORT_DATE).isin(months))


FUNCTION_NAME = "reintermediation_ids"


def reportable_days(t: Tables) -> DataFrame:
    """All days on which a report can have rows: from the first holder transaction to a flow window past the last."""
    span = t.holder_transactions.agg(F.min("effective_date").alias("first"), F.max("effective_date").alias("last")).first()
    if span["first"] is None:
        return t.spark.range(0).select(F.lit(None).cast("date").alias("day"))
    days = (span["last"] - span["first"]).days + 31 * FLOW_MONTHS
    return t.spark.range(days + 1).select(F.date_add(F.lit(span["first"]), F.col("id").cast("int")).alias("day"))


def register_report_function(spark: SparkSession, root: str, name: str = FUNCTION_NAME) -> str:
    """Make the report callable from SQL with its date as an argument, and return the function's name.

    Dashboards call ``SELECT * FROM reintermediation_ids(DATE'2024-06-30')``. The report is computed when the function is
    called, for the date it is given, from the tables as they are then. Behind it stands a view of the reports of every day;
    the argument is a filter that Spark moves down to the list of days, so no other day is computed.
    """
    t = Tables(spark, root)
    reports = report(t, reportable_days(t))
    view = f"{name}_by_day"
    reports.createOrReplaceTempView(view)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reports.schema.fields)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(month_end DATE) RETURNS TABLE ({fields}) "
        f"RETURN SELECT * FROM {view} WHERE month_end_date = month_end"
    )
    return name


def reintermediation_sql_function(spark: SparkSession, root: str, end_date=END_DATE) -> DataFrame:
    """Register the SQL table function and call it for ``end_date`` as a dashboard would."""
    name = register_report_function(spark, root)
    return spark.sql(f"SELECT * FROM {name}(DATE'{end_date}')")
