"""Resolution of not-modified captures: each is completed from the latest earlier full response of its URL.

A web archive stores a "304 Not Modified" answer without a body. The full response it confirms is found by an as-of
join on the canonical URL. Captures are dealt by ranges of URL and time, so a URL with very many captures is spread
over tasks; the last full response of each range is carried on to the later ranges of its URL. Bodies are never moved:
the result names the record that holds the body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

# Headers of a 304 response that replace those of the stored response.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")
CAPTURE_COLUMNS = ("record_id", "url", "captured_at", "status", "headers")


def canonical_url(url: Column) -> Column:
    """Scheme and host in lower case, no default port, no fragment, and ``/`` for an empty path; null stays null."""
    parts = [F.regexp_extract(url, r"(?s)^([A-Za-z][A-Za-z0-9+.-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?", i) for i in range(1, 5)]
    scheme, host = F.lower(parts[0]), F.lower(parts[1])
    port = F.when(scheme == "http", ":80").when(scheme == "https", ":443").otherwise(":")
    host = F.when(host.endswith(port), F.left(host, F.length(host) - F.length(port))).otherwise(host)
    path = F.when(parts[2] == "", "/").otherwise(parts[2])
    return F.when(scheme == "", F.regexp_replace(url, "(?s)#.*$", "")).otherwise(F.concat(scheme, F.lit("://"), host, path, parts[3]))


def header(headers: Column, name: str) -> Column:
    """The first value of a header, whatever the case of its name; null if it is missing."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def _tag(headers: Column) -> Column:
    return F.regexp_replace(header(headers, "etag"), "^W/", "")


def merged_headers(full: Column, revisit: Column, permitted=PERMITTED_HEADERS) -> Column:
    """The stored headers, those permitted replaced by what the revisit sends."""
    sent = F.filter(revisit, lambda h: F.lower(h["name"]).isin(*permitted))
    names = F.transform(sent, lambda h: F.lower(h["name"]))
    return F.concat(F.filter(full, lambda h: ~F.array_contains(names, F.lower(h["name"]))), sent)


def resolve_revisits(captures: DataFrame, permitted=PERMITTED_HEADERS) -> DataFrame:
    """One row for each capture with status 304.

    ``captures`` has record_id, url, captured_at, status and headers (an array of structs of name and value). The
    result has record_id, the canonical ``url``, captured_at, ``outcome``, ``refers_to`` (the record with the body) and
    the complete ``headers``. Outcomes: ``resolved``; ``no earlier response``, also for a null url or time; ``changed`` if
    the validators disagree. ETags are compared if both sides have one, or else the last-modified times; without
    either the revisit counts as valid. Only full responses (status 200) strictly earlier in time are considered; of
    several at one time the one with the largest record id. Null headers count as none.
    """
    no_headers = F.array().cast("array<struct<name: string, value: string>>")
    pairs = F.transform(F.coalesce("headers", no_headers), lambda h: F.struct(h["name"].cast("string").alias("name"), h["value"].cast("string").alias("value")))
    rows = captures.where("status IN (200, 304)").select(
        "record_id", canonical_url(F.col("url")).alias("url"), "captured_at", F.unix_micros(F.col("captured_at").cast("timestamp")).alias("at"), (F.col("status") == 200).alias("is_full"), pairs.alias("headers")
    )
    dealt = stored(rows.repartitionByRange(F.col("url"), F.col("at")).withColumn("range", F.spark_partition_id()), "ranged-captures")
    known = dealt.where("url IS NOT NULL AND at IS NOT NULL")
    full = F.when(F.col("is_full"), F.struct("at", "record_id", "headers"))
    carried = known.groupBy("url", "range").agg(F.max(full).alias("last_full"))
    earlier = Window.partitionBy("url").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = carried.select("url", "range", F.max("last_full").over(earlier).alias("carried"))
    within = Window.partitionBy("url", "range").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    nearest = known.withColumn("nearest", F.max(full).over(within)).where("NOT is_full")
    found = nearest.join(carried, ["url", "range"]).withColumn("full", F.coalesce("nearest", "carried"))

    theirs, own = F.col("full.headers"), F.col("headers")
    same = F.coalesce(_tag(theirs) == _tag(own), header(theirs, "last-modified") == header(own, "last-modified"), F.lit(True))
    outcome = F.when(F.col("full").isNull(), "no earlier response").when(same, "resolved").otherwise("changed")
    found = found.withColumn("outcome", outcome)
    resolved = F.col("outcome") == "resolved"
    unplaced = dealt.where("NOT is_full AND (url IS NULL OR at IS NULL)")
    return found.select(
        "record_id", "url", "captured_at", "outcome", F.when(resolved, F.col("full.record_id")).alias("refers_to"), F.when(resolved, merged_headers(theirs, own, permitted)).otherwise(own).alias("headers")
    ).unionByName(unplaced.select("record_id", "url", "captured_at", F.lit("no earlier response").alias("outcome"), F.lit(None).alias("refers_to"), "headers"))
