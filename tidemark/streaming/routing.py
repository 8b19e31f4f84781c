"""Routing of queue messages to pipelines through an outbox.

Each distinct active message becomes the event to publish, or is rejected with a reason. A micro-batch is parsed once
and writes its events to the outbox and its rejected messages to a table of their own; one commit makes both visible. A stop
at any point leads to the same batch again, whose commit replaces the earlier attempt, so no event is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as js
from tidemark.operators.events import BLOB_CREATED, EVENT_FIELDS, QUEUE_TRIGGER, body_text, parse_body
from tidemark.session import job_path, new_run_id
from tidemark.sources import sinks
from tidemark.sources.tables import Tables, table_path
from tidemark.streaming import keyed

TOPIC = "pipeline-events"
PUBLISHED_QUEUE_TYPE = "pipeline_event_trigger"
PUBLISHED_BLOB_TYPE = "blob_event_trigger"
BLOB_EVENT_ID = "I01"
# The folder in a blob's subject begins after "/blobServices/default/containers/".
FOLDER_START = 34


def distinct_messages(messages: DataFrame) -> DataFrame:
    """Each active message once, however often it was delivered; in a stream, over all batches."""
    return messages.where("state = 'active'").select("queue", "message_id", "body").dropDuplicates()


def route(messages: DataFrame, routes: DataFrame, topic: str = TOPIC) -> DataFrame:
    """``messages`` (queue, message_id, body) with the event to publish, or with the ``reason`` why there is none."""
    known = routes.where("kind = 'route' AND subject != ''").groupBy("folder").agg(F.min("subject").alias("route_subject"))
    parsed = messages.withColumn("p", parse_body(F.col("body")))
    strict = body_text(F.col("body"))
    text = F.when(F.col("p.status") == "ok", strict).otherwise(js.repair_quotes(strict))
    folder = F.regexp_extract(F.substring("p.subject", FOLDER_START, 1 << 30), "(?s)^(.*/)", 1)
    routed = parsed.withColumns({"text": text, "message_folder": folder}).join(known, F.col("message_folder") == F.col("folder"), "left")

    is_blob = F.col("p.event_type") == BLOB_CREATED
    lacking = is_blob & (F.col("p.subject").isNull() | F.col("p.blob_url").isNull())
    reason = (
        F.when((F.col("p.status") == "malformed") | lacking, "malformed")
        .when(~F.coalesce(F.col("p.event_type").isin(BLOB_CREATED, QUEUE_TRIGGER), F.lit(False)), "unknown_type")
        .when(is_blob & F.col("route_subject").isNull(), "unmapped_folder")
    )
    blob_event = F.to_json(F.struct(
        F.lit(BLOB_EVENT_ID).alias("id"), F.lit(PUBLISHED_BLOB_TYPE).alias("eventType"), F.col("route_subject").alias("subject"),
        F.struct(F.substring_index("p.blob_url", "/", -1).alias("source_file_name")).alias("data"), F.lit(topic).alias("topic"),
        *[F.get_json_object("text", f"$.{name}").alias(name) for name in ("dataVersion", "metadataVersion")],
        F.col("p.event_time").alias("eventTime"),
    ))
    queue_event = js.change_top_level(F.col("text"), "eventType", QUEUE_TRIGGER, PUBLISHED_QUEUE_TYPE)
    routed = routed.withColumn("reason", reason).withColumn("event", F.when(F.col("reason").isNull(), F.when(is_blob, blob_event).otherwise(queue_event)))
    # A type written with escapes is not found in the text. Such a message is set apart, not published as it came.
    routed = routed.withColumn("reason", F.when(F.col("event") == F.col("text"), "malformed").otherwise(F.col("reason")))
    routed = routed.withColumn("e", js.parse_object(F.when(F.col("reason").isNull(), F.col("event")), EVENT_FIELDS))
    return routed.select(
        "queue", "message_id", "body", "reason", F.col("e.eventType").alias("event_type"), F.col("e.subject").alias("subject"),
        F.col("e.eventTime").alias("event_time"), F.get_json_object("e.data", "$.source_file_name").alias("source_file_name"),
        F.when(F.col("reason").isNull(), F.col("event")).alias("event"),
    )


BATCH = T.StructField("batch", T.LongType())
MESSAGE = T.StructType([T.StructField("queue", T.StringType()), T.StructField("message_id", T.StringType())])
OUTBOX = T.StructType([
    *MESSAGE, *[T.StructField(c, T.StringType()) for c in ("event_type", "subject", "event_time", "source_file_name", "event")], BATCH,
])
REJECTED = T.StructType([*MESSAGE, T.StructField("body", T.BinaryType()), T.StructField("reason", T.StringType()), BATCH])


def store_batch(routed: DataFrame, base: str, batch_id: int) -> None:
    """Store the events and the rejected messages of one micro-batch and commit both at once."""
    run_id = new_run_id()
    rows = routed.withColumn(BATCH.name, F.lit(batch_id).cast(BATCH.dataType)).persist()
    try:
        sinks.write_run(rows.where("reason IS NULL").select(*OUTBOX.names), f"{base}/outbox", [BATCH.name], run_id)
        sinks.write_run(rows.where("reason IS NOT NULL").select(*REJECTED.names), f"{base}/rejected", [BATCH.name], run_id)
        sinks.commit(rows.sparkSession, base, [BATCH], [{BATCH.name: batch_id}], run_id)
    finally:
        rows.unpersist()


def route_arrived(spark: SparkSession, root: str, base: str, topic: str = TOPIC) -> tuple[DataFrame, DataFrame]:
    """Route the messages that have arrived since the last run; returns the whole outbox and all rejected messages."""
    routes = Tables(spark, root).event_routes
    messages = distinct_messages(keyed.stream_table(spark, table_path(root, "queue_messages")))
    keyed.commit_batches(messages, lambda rows, batch_id: store_batch(route(rows, routes, topic), base, batch_id), f"{base}/checkpoint")
    outbox, rejected = (
        sinks.read_published(spark, f"{base}/{name}", schema, [BATCH.name], committed_in=base) for name, schema in (("outbox", OUTBOX), ("rejected", REJECTED))
    )
    return outbox, rejected


def event_routing_outbox(spark: SparkSession, root: str, topic: str = TOPIC) -> DataFrame:
    """Route everything that has arrived; returns the outbox together with the rejected messages."""
    outbox, rejected = route_arrived(spark, root, job_path(spark, root, "streams", "routed_events"), topic)
    columns = ["queue", "message_id", "reason", "event_type", "subject", "event_time", "source_file_name", "event"]
    return outbox.withColumn("reason", F.lit(None).cast("string")).select(*columns).unionByName(rejected, allowMissingColumns=True).select(*columns)
