"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions import json as js
from tidemark.functions.dates import event_instant, trailing_window_start
from tidemark.functions.text import last_nonblank_line, portfolio_code
from tidemark.operators.events import parse_body


def test_portfolio_code(spark):
    names = [
        ("Balanced Growth Model ( HM03 )", "HM03"),
        ("(  )", ""),
        ("Unwrapped", None),
        ("Model )HM01(", None),
        ("A (B) (C)", "B"),
        ("Nested ((X) Y)", "(X"),
        ("Ünïcödé Fund (ÄB1)", "ÄB1"),
        (None, None),
        ("only ( open", None),
    ]
    df = spark.createDataFrame([(n,) for n, _ in names], "name string")
    got = [r[0] for r in df.select(portfolio_code("name")).collect()]
    assert got == [e for _, e in names]


def test_trailing_window_start(spark):
    row = spark.range(1).select(
        trailing_window_start("2024-04-30", 3).alias("a"),
        trailing_window_start("2024-06-30", 12).alias("b"),
        trailing_window_start("2024-05-31", 3).alias("c"),
    ).first()
    assert row["a"] == dt.date(2024, 1, 31)
    assert row["b"] == dt.date(2023, 7, 1)
    assert row["c"] == dt.date(2024, 3, 1)


def test_event_instant_formats(spark):
    texts = ["2024-06-01T03:19:30Z", "2024-06-01T04:52:27.394Z", "2024-06-01T06:35:25.0106590Z",
             "2024-06-01 03:19:30", "junk", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(event_instant("t")).collect()]
    utc = dt.timezone.utc
    assert got[0].replace(tzinfo=utc) == dt.datetime(2024, 6, 1, 3, 19, 30, tzinfo=utc)
    assert got[1].replace(tzinfo=utc) == dt.datetime(2024, 6, 1, 4, 52, 27, 394000, tzinfo=utc)
    assert got[2].replace(tzinfo=utc) == dt.datetime(2024, 6, 1, 6, 35, 25, 10659, tzinfo=utc)
    assert got[3:] == [None, None, None]


def test_python_literal_constants_only_outside_strings(spark):
    # Printed event literals made up for the test.
    lit = "{'a': None, 'b': 'None of True', 'c': True, 'd': \"o'neill False\", 'e': {'f': False}}"
    schema = "a string, b string, c string, d string, e string"
    from pyspark.sql.types import _parse_datatype_string

    df = spark.createDataFrame([(lit,)], "s string")
    parsed = js.parse_object(js.python_literal_as_json(F.col("s")), _parse_datatype_string(f"struct<{schema}>"))
    row = df.select(parsed.alias("p")).first()["p"]
    assert row is not None
    assert row["a"] is None and row["b"] == "None of True" and row["c"] == "true"
    assert row["d"] == "o'neill False" and row["e"] == '{"f":false}'


def test_body_repair_statuses(spark):
    # Queue bodies made up for the test: strict JSON, single quotes, doubled quotes, broken and empty.
    bodies = [
        b'{"eventType": "A", "subject": "s", "data": {"blobUrl": "u"}}',
        b"{'eventType': 'B', 'subject': 's2'}",
        b'{"eventType": "C", "dataVersion": """"}',
        b"{'eventType': 'D', 'note': None}",
        b"",
        b"not json",
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body binary")
    rows = df.select(parse_body(F.col("body")).alias("p")).select("p.*").collect()
    assert [r["status"] for r in rows] == ["ok", "repaired", "repaired", "malformed", "malformed", "malformed"]
    assert rows[0]["blob_url"] == "u" and rows[1]["event_type"] == "B" and rows[3]["event_type"] is None


def test_last_nonblank_line(spark):
    texts = ["Traceback\n  File x\nValueError: bad\n\n  ", "one line", "   \n  ", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(last_nonblank_line("t")).collect()] == ["ValueError: bad", "one line", None, None]
