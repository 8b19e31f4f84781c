"""Routing of made-up queue messages, and message bodies that are damaged on purpose."""

import ast
import json

import pytest
from pyspark.sql import functions as F

from tidemark.functions import dates
from tidemark.functions import json as js
from tidemark.operators.events import EVENT_FIELDS, parse_body, published_traces
from tidemark.sources import sinks
from tidemark.streaming import routing

FOLDER = "landing/blobs/in/"


def blob(subject="/blobServices/default/containers/" + FOLDER + "é a.csv", url="https://x/é a.csv", kind="Microsoft.Storage.BlobCreated"):
    return json.dumps({"eventType": kind, "subject": subject, "eventTime": "t", "dataVersion": "2", "metadataVersion": "1", "data": {"blobUrl": url}}, ensure_ascii=False)


def test_batch_and_stream_route_alike(spark, tmp_path):
    queue = '{"eventType": "pipeline_queue_trigger", "n": 1.5, "data": {"eventType": "pipeline_queue_trigger", "x": [1, null]}}'
    bodies = [blob(), blob().replace('"', "'"), blob(kind="Other"), blob(subject="/blobServices/default/containers/none/blobs/x/a"), blob(url=None), queue, queue + " junk", ""]
    raw = [b.encode() for b in bodies] + [b'{"eventType": "\xff"}']
    rows = [("q", str(i), "active", b) for i, b in enumerate(raw)] + [("q", "0", "active", raw[0]), ("q", "99", "deadlettered", raw[0])]
    messages = spark.createDataFrame(rows, "queue string, message_id string, state string, body binary")
    routes = spark.createDataFrame([("route", FOLDER, "b"), ("route", FOLDER, "a"), ("route", FOLDER, ""), ("trigger", "none/blobs/x/", "z")], "kind string, folder string, subject string")
    messages.write.parquet(f"{tmp_path}/queue_messages.parquet")
    routes.write.parquet(f"{tmp_path}/event_routes.parquet")
    for _ in range(2):
        found = routing.event_routing_outbox(spark, str(tmp_path)).collect()
        assert len(found) == len(raw)
    got = {int(r.message_id): r for r in found}
    assert [got[i].reason for i in range(9)] == [None, None, "unknown_type", "unmapped_folder", "malformed", None, "malformed", "malformed", "malformed"]
    assert json.loads(got[0].event) == {"id": "I01", "eventType": "blob_event_trigger", "subject": "a", "data": {"source_file_name": "é a.csv"}, "topic": routing.TOPIC, "dataVersion": "2", "metadataVersion": "1", "eventTime": "t"}
    assert json.loads(got[5].event) == json.loads(queue) | {"eventType": "pipeline_event_trigger"}
    batch = routing.route(routing.distinct_messages(messages), routes).select(*found[0].__fields__).collect()
    assert sorted(map(str, batch)) == sorted(map(str, found))


def test_only_the_type_of_an_event_changes(spark, tmp_path):
    bodies = [
        '{"n": 1, "n": 123456789012345678901234567890123456789012345, "eventType" : "pipeline_queue_trigger",  "data": {"a": 1, "a": 2.50}}',
        '{"data": [{"eventType": "pipeline_queue_trigger"}], "text": "{ \\"eventType\\": [\\\\", "eventType":"pipeline_queue_trigger"}',
        '{"eventType": "pipeline_queue_trigger", "eventType":\n"pipeline_queue_trigger", "x": {"y": {"eventType": "pipeline_queue_trigger"}}}',
    ]
    expected = [
        bodies[0].replace("queue_trigger", "event_trigger"),
        bodies[1][:60] + bodies[1][60:].replace("queue_trigger", "event_trigger"),
        bodies[2].replace("queue_trigger", "event_trigger", 2),
    ]
    escaped = '{"\\u0065ventType": "pipeline_queue_trigger"}'
    rows = spark.createDataFrame([("q", str(i), b.encode()) for i, b in enumerate([*bodies, escaped])], "queue string, message_id string, body binary")
    routes = spark.createDataFrame([], "kind string, folder string, subject string")
    found = sorted(routing.route(rows, routes).collect(), key=lambda r: r.message_id)
    assert [r.event for r in found] == [*expected, None]
    assert [r.event_type for r in found] == [routing.PUBLISHED_QUEUE_TYPE] * 3 + [None]
    assert [r.reason for r in found] == [None, None, None, "malformed"]


def test_a_stop_between_the_writes_neither_loses_nor_repeats_a_message(spark, tmp_path, monkeypatch):
    def arrive(name, numbers):
        rows = [("q", str(i), "active", b'{"eventType": "pipeline_queue_trigger"}' if i % 3 else b"{") for i in numbers]
        spark.createDataFrame(rows, "queue string, message_id string, state string, body binary").write.parquet(f"{tmp_path}/queue_messages.parquet/{name}")

    (tmp_path / "queue_messages.parquet").mkdir()
    spark.createDataFrame([], "kind string, folder string, subject string").write.parquet(f"{tmp_path}/event_routes.parquet")
    spark.conf.set("spark.sql.files.ignoreMissingFiles", "false")
    schema = "queue string, message_id string, state string, body binary"
    stream = lambda: spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{tmp_path}/queue_messages.parquet")
    monkeypatch.setattr(routing.keyed, "stream_table", lambda *_: stream())
    write_run, commit = sinks.write_run, sinks.commit

    def stop_at(name, real):
        def run(df, target, *rest):
            if target.endswith(name):
                raise RuntimeError("stopped for the test")
            return real(df, target, *rest)

        return run

    base = f"{tmp_path}/jobs"
    arrive("a", range(10))
    for attribute, broken in (("write_run", stop_at("rejected", write_run)), ("commit", stop_at("jobs", commit))):
        monkeypatch.setattr(sinks, attribute, broken)
        with pytest.raises(Exception, match="stopped for the test"):
            routing.route_arrived(spark, str(tmp_path), base)
        monkeypatch.setattr(sinks, "write_run", write_run)
        monkeypatch.setattr(sinks, "commit", commit)
    outbox, rejected = routing.route_arrived(spark, str(tmp_path), base)
    assert (outbox.count(), rejected.count()) == (6, 4)
    arrive("b", range(5, 15))
    outbox, rejected = routing.route_arrived(spark, str(tmp_path), base)
    assert sorted(int(r.message_id) for r in outbox.collect()) == [i for i in range(15) if i % 3]
    assert sorted(int(r.message_id) for r in rejected.collect()) == [0, 3, 6, 9, 12]


def test_printed_literals_read_as_python_reads_them(spark):
    # Event names made up for the test, with every kind of character that Python escapes.
    names = ["it's", 'a "b"', "it's \"both\"", "back\\slash\\", "\\'", "None", "True, 'x': False", "tab\t new\nline", "\x00\x7f\xa0", "é \u2028 \ud7ff", "\U0001f600 \U0010ffff", "\\U0001f600", "{[:,]}", ""]
    printed = [repr({"subject": n, "eventTime": None, "eventType": True, "data": {"source_file_name": n}}) for n in names]
    escaped = [ascii(ast.literal_eval(p)) for p in printed]
    broken = ["{'subject': 'a' 'eventType': 1}", "{'subject': 'a'} x", "{'subject': 'a}", "{'subject': a}", "{}}", "{'subject': 1'}"]
    long = "{'subject': 'end', 'data': [" + "None, 'it\\'s', " * 50_000 + "True]}"
    rows = spark.createDataFrame([(i, "AppTraces", "triggering NEW event: " + t, None) for i, t in enumerate([*printed, *escaped, *broken, long])],
                                 "time_generated int, log_type string, message string, parameters string")
    found = {r.time_generated: r for r in published_traces(rows).collect()}
    for i, name in enumerate(names * 2):
        row = found[i]
        assert (row.readable, row.subject, row.source_file_name, row.event_time, row.event_type) == (True, name, name, None, "true"), name
    assert [found[2 * len(names) + i].readable for i in range(len(broken))] == [False] * len(broken)
    assert found[len(rows.collect()) - 1].subject == "end"


def test_text_after_an_object_makes_it_unreadable(spark):
    bodies = ['{"eventType": "A"}', ' {"eventType": "A"} \n', '{"eventType": "A"}] junk', '{"eventType": "A"}} junk', '{"eventType": "A"}, {}', '{"eventType": "A"}, "x": 1',
              '{"eventType": "A"}], "x": [1', '[{"eventType": "A"}]', '{"eventType": "A"}, "ended": true}', "null", ""]
    rows = spark.createDataFrame([(b,) for b in bodies], "t string")
    found = [r[0] for r in rows.select(js.parse_object(F.col("t"), EVENT_FIELDS)["eventType"]).collect()]
    assert found == ["A", "A"] + [None] * 9


def test_damaged_input_gives_null_and_keeps_other_rows(spark):
    rows = spark.createDataFrame([(b'{"eventType": "A"} junk',), (b"\xff\xfe",), (b'{"eventType": "A"}',)], "body binary")
    assert [r[0] for r in rows.select(parse_body(F.col("body"))["status"]).collect()] == ["malformed", "malformed", "ok"]
    times = spark.createDataFrame([("2024-02-30T10:00:00Z",), ("2024-02-29T10:00:00.123Z",)], "t string")
    assert [r[0] is None for r in times.select(dates.event_instant("t")).collect()] == [True, False]
    literal = spark.createDataFrame([(r"{'subject': 'a\xa0b', 'eventType': 'c\\xa0'}",)], "t string")
    parsed = literal.select(js.parse_object(js.python_literal_as_json(F.col("t")), EVENT_FIELDS).alias("p")).first().p
    assert (parsed.subject, parsed.eventType) == ("a b", "c\\xa0")


def test_published_batches_keep_their_ids_and_may_be_empty(spark, tmp_path):
    rows = spark.createDataFrame([("00123", 1)], "batch string, n long")
    for name, part in (("full", rows), ("empty", rows.limit(0))):
        sinks.publish(part, f"{tmp_path}/{name}", ["batch"], [{"batch": "00123"}])
        assert sinks.read_published(spark, f"{tmp_path}/{name}", rows.schema, ["batch"]).collect() == part.collect()
