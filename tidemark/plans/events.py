"""Event routing and monitoring reports over queue messages and the monitoring logs.

Bodies and log parameters are parsed with Spark's JSON reader inside the scan's stage; filters on log type run
before any parsing, so only the rows a report needs are parsed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import as_timestamp, event_instant, seconds_between
from tidemark.operators import events as ev
from tidemark.operators import relational
from tidemark.session import job_path, new_run_id
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

AS_OF = "2024-06-16T00:00:00Z"
LOOKBACK = dt.timedelta(hours=24)
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _as_datetime(value) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------------------------------
# Queue messages
# ---------------------------------------------------------------------------------------------------
def queue_message_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every queue message with its event fields, after the quote repair where needed."""
    parsed = ev.parsed_messages(Tables(spark, root).queue_messages)
    return parsed.select(
        "message_id", "sequence_number", "delivery_count", "status", "event_type", "subject", "event_time",
        "blob_url",
    )


def dead_letter_report(spark: SparkSession, root: str) -> DataFrame:
    """Dead-lettered messages, one per queue and id (highest delivery count, then lowest sequence number)."""
    dead = Tables(spark, root).queue_messages.where(F.col("state") == "deadlettered")
    latest = relational.latest_per_key(
        dead.select("queue", "message_id", "enqueued_time", "delivery_count", "sequence_number",
                    "dead_letter_reason", "body"),
        ["queue", "message_id"],
        [F.col("delivery_count"), -F.col("sequence_number")],
    )
    parsed = latest.withColumn("_p", ev.parse_body(F.col("body")))
    return parsed.select(
        "queue", "message_id", "enqueued_time", "delivery_count", "dead_letter_reason",
        F.col("_p.event_type").alias("event_type"), F.col("_p.subject").alias("subject"),
    )


def queue_depth_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active and dead-lettered messages per queue, and all deliveries."""
    qm = Tables(spark, root).queue_messages
    return qm.groupBy("queue").agg(
        F.countDistinct(F.when(F.col("state") == "active", F.col("message_id"))).alias("active_messages"),
        F.countDistinct(F.when(F.col("state") == "deadlettered", F.col("message_id"))).alias("dead_lettered"),
        F.count(F.lit(1)).alias("deliveries"),
    )


# ---------------------------------------------------------------------------------------------------
# Triggers and traces
# ---------------------------------------------------------------------------------------------------
def trigger_subject_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Subjects that custom-event triggers listen to."""
    return ev.trigger_subjects(Tables(spark, root).event_routes)


def trigger_run_events(spark: SparkSession, root: str) -> DataFrame:
    """Custom-event trigger runs flattened into the event each received."""
    return ev.trigger_runs(Tables(spark, root).monitor_logs)


def published_trace_events(spark: SparkSession, root: str) -> DataFrame:
    """Events the router logged as published, read from each trace's printed event."""
    return ev.published_traces(Tables(spark, root).monitor_logs).drop("message")


def in_lookback(col: str, as_of, lookback: dt.timedelta = LOOKBACK):
    end = _as_datetime(as_of)
    return (F.col(col) >= as_timestamp(end - lookback)) & (F.col(col) <= as_timestamp(end))


def reconcile(traces: DataFrame, runs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each trace with every run of equal event time text and subject; a trace without one fails.

    Keys compare null-safely, so missing event times match each other as in a data-frame merge.
    """
    kept = traces.join(subjects, "subject", "left_semi")
    matched = relational.match_with_indicator(
        kept,
        runs.select(F.col("event_time").alias("r_event_time"), F.col("subject").alias("r_subject"), "trigger_time"),
        {"event_time": "r_event_time", "subject": "r_subject"},
        "passed",
    )
    return matched.select("event_time", "event_type", "subject", "trigger_time", "passed")


REPORT_SCHEMA = T.StructType([
    T.StructField("event_time", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("trigger_time", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("day", T.DateType()),
])


DAY = T.StructField("day", T.DateType())
UNREADABLE_SCHEMA = T.StructType([T.StructField("time_generated", T.TimestampType()), T.StructField("message", T.StringType()), DAY])
SUMMARY_SCHEMA = T.StructType([T.StructField("unreadable_traces", T.LongType()), DAY])


def write_reconciliation(t: Tables, target: str, as_of=AS_OF) -> None:
    """Write what belongs to the ``as_of`` day, replacing an earlier run of it, all committed at once.

    The report is CSV in order of event time. Unreadable traces are kept apart with their messages, and so is their number.
    """
    day, run_id, counted = _as_datetime(as_of).date(), new_run_id(), Observation()
    logs, on_day = t.monitor_logs.where(in_lookback("time_generated", as_of)), F.lit(_as_datetime(as_of).date())
    # Messages are parsed once; sorting and joining then read the parsed rows.
    traces, runs = ev.published_traces(logs).withColumn("day", on_day).persist(), ev.trigger_runs(logs).persist()
    try:
        report = reconcile(traces.where("readable"), runs, ev.trigger_subjects(t.event_routes)).withColumn("day", on_day)
        sinks.write_run(report, f"{target}/report", ["day"], run_id, fmt="csv", options=sinks.CSV, sort_by=["event_time"])
        unreadable = traces.where("NOT readable").select(*UNREADABLE_SCHEMA.names).observe(counted, F.count(F.lit(1)).alias("n"))
        sinks.write_run(unreadable, f"{target}/unreadable", ["day"], run_id)
    finally:
        traces.unpersist()
        runs.unpersist()
    summary = t.spark.createDataFrame([(counted.get["n"], day)], SUMMARY_SCHEMA)
    sinks.write_run(summary, f"{target}/summary", ["day"], run_id)
    sinks.commit(t.spark, target, [DAY], [{"day": day}], run_id)


def read_reconciliation(spark: SparkSession, target: str, as_of=AS_OF) -> DataFrame:
    """The stored report of the ``as_of`` day."""
    report = sinks.read_published(spark, f"{target}/report", REPORT_SCHEMA, ["day"], fmt="csv", options=sinks.CSV, committed_in=target)
    return report.where(F.col("day") == F.lit(_as_datetime(as_of).date())).drop("day")


def read_unreadable_traces(spark: SparkSession, target: str) -> DataFrame:
    """The traces of all stored days that could not be read: time_generated, message, day."""
    return sinks.read_published(spark, f"{target}/unreadable", UNREADABLE_SCHEMA, ["day"], committed_in=target)


def read_reconciliation_summary(spark: SparkSession, target: str) -> DataFrame:
    """The number of unreadable traces of each stored day."""
    return sinks.read_published(spark, f"{target}/summary", SUMMARY_SCHEMA, ["day"], committed_in=target)


def event_trigger_reconciliation(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Run the daily reconciliation job into the shared folder and return the published day's report."""
    target = job_path(spark, root, "event_trigger_report")
    write_reconciliation(Tables(spark, root), target, as_of)
    return read_reconciliation(spark, target, as_of)


# ---------------------------------------------------------------------------------------------------
# Latency
# ---------------------------------------------------------------------------------------------------
def end_to_end_latency(logs: DataFrame) -> DataFrame:
    runs = ev.trigger_runs(logs)
    ts = event_instant(F.col("event_time"))
    return runs.select(
        "time_generated", "trigger_name", "subject", "event_time", ts.alias("event_ts"),
        seconds_between(F.col("time_generated"), ts).alias("latency_seconds"),
    )


def event_end_to_end_latency(spark: SparkSession, root: str) -> DataFrame:
    """Delay from each event's own time to the trigger run it started."""
    return end_to_end_latency(Tables(spark, root).monitor_logs)


def trigger_latency_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile latency per subject, from mergeable quantile sketches."""
    latency = end_to_end_latency(Tables(spark, root).monitor_logs).where(F.col("latency_seconds").isNotNull())
    q = F.percentile_approx("latency_seconds", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = latency.groupBy("subject").agg(F.count(F.lit(1)).alias("runs"), q.alias("q"))
    return agg.select("subject", "runs", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))
