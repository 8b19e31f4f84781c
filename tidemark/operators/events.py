"""Operators on queue messages and monitoring logs: body parsing, trace literals, trigger runs, routing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions import json as js
from tidemark.functions.text import starts_with_ignore_case

# Top-level fields read from an event; every field is read as text, whatever its JSON type.
EVENT_FIELDS = T.StructType([
    T.StructField("eventType", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("eventTime", T.StringType()),
    T.StructField("data", T.StringType()),
])

TRIGGER_PARAMETERS = T.StructType([
    T.StructField("TriggerTime", T.StringType()),
    T.StructField("EventPayload", T.StringType()),
])

# The router logs each published event with this prefix (matched ignoring case).
PUBLISH_PREFIX = "Triggering new event"
CUSTOM_EVENTS_TRIGGER = "CustomEventsTrigger"
TRIGGER_RUNS = "SynapseIntegrationTriggerRuns"
PIPELINE_RUNS = "SynapsePipelineRuns"
TRACES = "AppTraces"
NOTEBOOK_RUNS = "NotebookRunLog"

BLOB_CREATED = "Microsoft.Storage.BlobCreated"
QUEUE_TRIGGER = "pipeline_queue_trigger"


def body_text(body: Column) -> Column:
    """The text of a body; NULL if it is not valid UTF-8."""
    return F.try_validate_utf8(body.cast("string"))


def parse_body(body: Column) -> Column:
    """A struct of status and event fields from a binary UTF-8 JSON body.

    The body is read as strict JSON; if that fails it is read again after the quote repair. ``status`` is
    ``ok``, ``repaired`` or ``malformed`` (with NULL fields).
    """

    def event(status: str, fields: Column | None = None) -> Column:
        names = {"event_type": "eventType", "subject": "subject", "event_time": "eventTime"}
        values = {n: F.lit(None).cast("string") if fields is None else fields[f] for n, f in names.items()}
        values["blob_url"] = F.lit(None).cast("string") if fields is None else F.get_json_object(fields["data"], "$.blobUrl")
        return F.struct(F.lit(status).alias("status"), *[v.alias(n) for n, v in values.items()])

    def repaired(text: Column) -> Column:
        again = js.parse_object(js.repair_quotes(text), EVENT_FIELDS)
        return js.let(again, lambda f: F.when(js.is_readable(f), event("repaired", f)).otherwise(event("malformed")))

    def read(text: Column) -> Column:
        return js.let(js.parse_object(text, EVENT_FIELDS), lambda f: F.when(js.is_readable(f), event("ok", f)).otherwise(repaired(text)))

    return js.let(body_text(body), read)


def parsed_messages(messages: DataFrame) -> DataFrame:
    """Queue messages with their parsed body fields as top-level columns."""
    return messages.withColumn("_p", parse_body(F.col("body"))).select("*", "_p.*").drop("_p")


def trigger_subjects(routes: DataFrame) -> DataFrame:
    """Distinct subjects of custom-event triggers: prefix then suffix, a missing part counting as empty."""
    triggers = routes.where((F.col("kind") == "trigger") & (F.col("trigger_type") == CUSTOM_EVENTS_TRIGGER))
    subject = F.concat(F.coalesce("subject_begins_with", F.lit("")), F.coalesce("subject_ends_with", F.lit("")))
    return triggers.select(subject.alias("subject")).distinct()


def trigger_runs(logs: DataFrame) -> DataFrame:
    """Custom-event trigger runs with the event each received; unreadable JSON gives NULL fields."""
    runs = logs.where((F.col("log_type") == TRIGGER_RUNS) & (F.col("trigger_type") == CUSTOM_EVENTS_TRIGGER))
    params = js.parse_object(F.col("parameters"), TRIGGER_PARAMETERS)
    payload = js.parse_object(params["EventPayload"], EVENT_FIELDS)
    return runs.select(
        "time_generated", "trigger_name",
        params["TriggerTime"].alias("trigger_time"),
        payload["eventTime"].alias("event_time"),
        payload["eventType"].alias("event_type"),
        payload["subject"].alias("subject"),
    )


def published_traces(logs: DataFrame) -> DataFrame:
    """Router traces of published events, read from the Python literal printed after the prefix."""
    traces = logs.where((F.col("log_type") == TRACES) & starts_with_ignore_case("message", PUBLISH_PREFIX))
    literal = js.python_literal_as_json(js.from_first_brace(F.col("message")))
    # Each step is a projection of its own, so that no text is rewritten or parsed twice.
    event = traces.select("time_generated", "message", literal.alias("json")).withColumn("event", js.parse_object(F.col("json"), EVENT_FIELDS))
    return event.select(
        "time_generated",
        js.is_readable(F.col("event")).alias("readable"),
        F.col("event.eventTime").alias("event_time"),
        F.col("event.eventType").alias("event_type"),
        F.col("event.subject").alias("subject"),
        F.get_json_object("event.data", "$.source_file_name").alias("source_file_name"),
        "message",
    )
