"""Event and run-log queries against brute-force Python versions over whole tables, odd rows included."""

import ast
import datetime as dt
import json

import pandas as pd
import pytest

from pyspark.sql import functions as F

from tidemark.plans import events
from tidemark.sources.tables import Tables


def _status(body: bytes):
    text = body.decode("utf-8", errors="replace")
    for status, candidate in (("ok", text), ("repaired", text.replace("'", '"').replace('""""', '""'))):
        try:
            obj = json.loads(candidate)
            if isinstance(obj, dict):
                return status, obj.get("eventType")
        except ValueError:
            pass
    return "malformed", None


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_queue_message_parse_statuses(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    qm = pd.read_parquet(f"{root}/queue_messages.parquet")
    expected = sorted((m, s, str(e)) for m, (s, e) in zip(qm.message_id, map(_status, qm.body)))
    got = events.queue_message_parse(spark, root).select("message_id", "status", "event_type").collect()
    assert sorted((r[0], r[1], str(r[2])) for r in got) == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_published_traces_match_literal_eval(spark, data_dir, sf):
    root = f"{data_dir}/{sf}"
    logs = pd.read_parquet(f"{root}/monitor_logs.parquet")
    traces = logs[(logs.log_type == "AppTraces") & logs.message.str.lower().str.startswith("triggering new event")]
    expected = []
    for msg in traces.message:
        try:
            event = ast.literal_eval(msg[msg.index("{"):])
            data = event.get("data") if isinstance(event.get("data"), dict) else {}
            expected.append((True, event.get("eventTime"), event.get("subject"), data.get("source_file_name")))
        except (ValueError, SyntaxError):
            expected.append((False, None, None, None))
    got = events.published_trace_events(spark, root).select(
        "readable", "event_time", "subject", "source_file_name").collect()
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(map(key, got)) == sorted(map(key, expected))


def test_daily_report_is_sorted_and_keeps_unreadable_traces(spark, tmp_path):
    # Log rows made up for the test; one trace is cut off, and one event has a subject that CSV must quote.
    at = dt.datetime(2024, 6, 15, 12)
    odd = ' a, "b"\nc '
    logs, subjects = [], ["s", odd]
    for i in range(300):
        event = {"eventType": "t", "eventTime": None if i == 7 else f"{(i * 37) % 300:03}", "subject": subjects[i == 5]}
        logs.append((at, "AppTraces", f"Triggering new event: {event}", None, None))
        if i % 3 == 0:
            payload = json.dumps({"TriggerTime": f"run {i}", "EventPayload": json.dumps(event)})
            logs.append((at, "SynapseIntegrationTriggerRuns", None, "CustomEventsTrigger", payload))
    logs.append((at, "AppTraces", "Triggering new event: {'eventType': 'cut", None, None))
    spark.createDataFrame(logs, "time_generated timestamp, log_type string, message string, trigger_type string, parameters string").withColumn(
        "trigger_name", F.lit("x")).write.parquet(f"{tmp_path}/monitor_logs.parquet")
    routes = [("trigger", "CustomEventsTrigger", s, None) for s in subjects]
    spark.createDataFrame(routes, "kind string, trigger_type string, subject_begins_with string, subject_ends_with string").write.parquet(
        f"{tmp_path}/event_routes.parquet")
    target = f"{tmp_path}/report"
    for _ in range(2):
        events.write_reconciliation(Tables(spark, str(tmp_path)), target)
    report = events.read_reconciliation(spark, target).collect()
    assert len(report) == 300 and sum(r.passed for r in report) == 100
    assert {r.subject for r in report} == set(subjects) and sum(r.event_time is None for r in report) == 1
    for run in (tmp_path / "report" / "report" / "data").glob("day=*/*/"):
        lines = "".join(f.read_text().partition("\n")[2] for f in sorted(run.glob("*.csv"))).splitlines()
        times = [line[:3] for line in lines if line[:3].isdigit()]
        assert len(times) == 299 and times == sorted(times)
        assert all(f.read_text().startswith("event_time,event_type,subject,trigger_time,passed\n") for f in run.glob("*.csv"))
    assert [r.message for r in events.read_unreadable_traces(spark, target).collect()] == ["Triggering new event: {'eventType': 'cut"]
    assert [r.unreadable_traces for r in events.read_reconciliation_summary(spark, target).collect()] == [1]


def test_reconciliation_publishes_and_replaces_the_day(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    first = events.event_trigger_reconciliation(spark, root)
    n = first.count()
    again = events.event_trigger_reconciliation(spark, root)
    assert again.count() == n
    assert first.where("passed").count() > 0 and first.where("not passed").count() > 0
