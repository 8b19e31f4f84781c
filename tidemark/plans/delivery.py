"""Whether routed events arrived: each queue message followed through publication to the trigger run it should start."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import events as ev
from tidemark.sources.tables import Tables
from tidemark.streaming import routing

EVENT = ("event_time", "subject")


def delivery_audit(routed: DataFrame, traces: DataFrame, runs: DataFrame, subjects: DataFrame) -> DataFrame:
    """Each routed event with the first trace and run of equal event time and subject, and what became of it.

    Traces and runs are reduced to one row per event before they are joined, so logs that repeat an event, however often,
    multiply nothing. Events without a time or subject match nothing.
    """
    published = traces.where("readable").groupBy(*EVENT).agg(F.min("time_generated").alias("published_at"))
    started = runs.groupBy(*EVENT).agg(F.min("time_generated").alias("started_at"), F.countDistinct("trigger_time").alias("runs"))
    listened = subjects.select("subject", F.lit(True).alias("has_trigger"))
    followed = routed.join(published, [*EVENT], "left").join(started, [*EVENT], "left").join(listened, "subject", "left")
    outcome = (
        F.when(F.col("started_at").isNotNull(), "started")
        .when(F.col("published_at").isNull(), "not_published")
        .when(F.col("has_trigger").isNull(), "no_trigger")
        .otherwise("not_started")
    )
    return followed.select(
        "queue", "message_id", "event_type", "subject", "event_time", "published_at", "started_at",
        F.coalesce("runs", F.lit(0)).alias("runs"), outcome.alias("outcome"),
    )


def queue_event_delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every routable queue message with the time it was published, the run it started and its outcome."""
    t = Tables(spark, root)
    routed = routing.route(routing.distinct_messages(t.queue_messages), t.event_routes).where("reason IS NULL")
    return delivery_audit(routed, ev.published_traces(t.monitor_logs), ev.trigger_runs(t.monitor_logs), ev.trigger_subjects(t.event_routes))
