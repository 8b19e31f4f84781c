"""Revisits against brute force over captures made up for the test."""

import datetime as dt
import random

import pytest

from tidemark.llm import revisits

SCHEMA = "record_id long, url string, captured_at timestamp, status int, headers array<struct<name: string, value: string>>, range string"


def when(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=n)


@pytest.mark.parametrize("partitions", [1, 7])
def test_matches_brute_force(spark, partitions):
    rng = random.Random(6)
    rows = []
    for i in range(900):
        url = "http://hot.org/" if i % 3 else f"http://u{rng.randrange(40)}.org/"
        tag = rng.choice([None, "1", "1", "2"])
        rows.append((i, url, when(rng.randrange(600)), rng.choice([200, 304, 304, 404]), [("ETag", tag)] if tag else None, "x"))
    rows += [(1000, None, when(5), 304, None, "x"), (1001, "http://hot.org/", None, 304, None, "x")]
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    got = {r.record_id: (r.outcome, r.refers_to) for r in revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", 8)
    for i, url, at, status, headers, _ in rows:
        if status != 304:
            assert i not in got
            continue
        fulls = [(r[2], r[0], r[4]) for r in rows if r[3] == 200 and url and at and r[1] == url and r[2] and r[2] < at]
        if not fulls:
            assert got[i] == ("no earlier response", None)
            continue
        _, record, theirs = max(fulls, key=lambda f: f[:2])
        changed = headers and theirs and headers[0][1] != theirs[0][1]
        assert got[i] == (("changed", None) if changed else ("resolved", record))


def test_urls_and_headers(spark):
    full = [("ETag", '"a"'), ("Content-Type", "text/html"), ("Date", "old")]
    rows = [(1, "HTTP://A.org:80?q=B#x", when(0), 200, full, ""), (2, "http://a.org/?q=B", when(1), 304, [("etag", 'W/"a"'), ("content-type", "none"), ("DATE", "new")], "")]
    row = revisits.resolve_revisits(spark.createDataFrame(rows, SCHEMA)).first()
    assert (row.outcome, row.refers_to, row.url) == ("resolved", 1, "http://a.org/?q=B")
    assert [tuple(h) for h in row.headers] == [("Content-Type", "text/html"), ("etag", 'W/"a"'), ("DATE", "new")]
    assert revisits.resolve_revisits(spark.createDataFrame([], SCHEMA)).count() == 0
