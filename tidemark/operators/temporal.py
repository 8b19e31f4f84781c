"""Operators on effective-dated rows: validity on a date, point-in-time joins, previous values, audits.

Dated rows cover ``[start_date, end_date]`` with both ends inclusive. A point-in-time join is an equi-join on
the entity key with the date test as a residual condition, so Spark plans it as a hash or sort-merge join on
the key (never a nested loop); adaptive execution splits partitions of a key that holds many facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import as_date, valid_on


def valid_as_of(df: DataFrame, as_of, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Rows valid on one date; overlapping versions all qualify."""
    return df.where(valid_on(as_date(as_of), F.col(start), F.col(end)))


def point_in_time_join(
    facts: DataFrame,
    versions: DataFrame,
    keys: Mapping[str, str],
    at: str,
    start: str,
    end: str,
    how: str = "left",
    bucket_days: int | None = None,
) -> DataFrame:
    """Attach to each fact every version of its key that is valid on the fact's date ``at``.

    ``keys`` maps fact columns to version columns; the version frame's columns must not clash with the
    facts'. Overlapping versions multiply facts; with ``how='left'`` a fact without a version is kept once
    with NULL version columns.

    With ``bucket_days``, time is cut into buckets of that many days, and facts meet only the versions of their key that are
    valid in their bucket. This suits keys with thousands of versions, and spreads the facts of a key that holds many. A version
    is repeated for each bucket it reaches into between the first and the last fact, whose dates are looked up first.
    """
    if bucket_days:
        return _bucketed_join(facts, versions, keys, at, start, end, how, bucket_days)
    condition = [F.col(f) == F.col(v) for f, v in keys.items()]
    condition.append(valid_on(F.col(at), F.col(start), F.col(end)))
    cond = condition[0]
    for c in condition[1:]:
        cond = cond & c
    return facts.join(versions, cond, how)


def _bucketed_join(
    facts: DataFrame, versions: DataFrame, keys: Mapping[str, str], at: str, start: str, end: str, how: str, days: int
) -> DataFrame:
    def bucket(date: Column) -> Column:
        return F.floor(F.unix_date(date) / F.lit(days))

    span = facts.agg(F.min(F.col(at).cast("date")), F.max(F.col(at).cast("date"))).first()
    first, last = (F.lit(d).cast("date") for d in span)
    reaching = versions.where((F.col(start) <= F.col(end)) & (F.col(start) <= last) & (F.col(end) >= first))
    reached = F.sequence(bucket(F.greatest(F.col(start), first)), bucket(F.least(F.col(end), last)))
    dealt = reaching.withColumn("_version_bucket", F.explode(reached))
    joined = point_in_time_join(
        facts.withColumn("_fact_bucket", bucket(F.col(at))), dealt, {**keys, "_fact_bucket": "_version_bucket"}, at, start, end, how
    )
    return joined.drop("_fact_bucket", "_version_bucket")


def previous_value(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column | str], col: str, name: str
) -> DataFrame:
    """Add ``name``, the value of ``col`` in the preceding row of the partition (NULL for the first)."""
    window = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn(name, F.lag(col).over(window))


def drop_short_versions(df: DataFrame, start: str = "start_date", end: str = "end_date") -> DataFrame:
    """Keep versions with ``start < end``; this also removes one-day versions."""
    return df.where(F.col(start) < F.col(end))


def version_audit(
    df: DataFrame, table_name: str, key: str, id_col: str = "id", start: str = "start_date", end: str = "end_date"
) -> DataFrame:
    """Overlaps and gaps between consecutive versions of a key, and one-day and inverted versions.

    Versions are ordered by start date, end date and id. Columns: table_name, key_id, version_id,
    next_version_id, issue, start_date, end_date.
    """
    base = df.select(
        F.col(key).alias("key_id"), F.col(id_col).alias("version_id"),
        F.col(start).alias("start_date"), F.col(end).alias("end_date"),
    )
    window = Window.partitionBy("key_id").orderBy("start_date", "end_date", "version_id")
    paired = (
        base.withColumn("next_version_id", F.lead("version_id").over(window))
        .withColumn("next_start", F.lead("start_date").over(window))
    )
    pair_issue = (
        F.when(F.col("next_start") <= F.col("end_date"), F.lit("overlap"))
        .when(F.col("next_start") > F.date_add(F.col("end_date"), 1), F.lit("gap"))
    )
    pairs = paired.where(F.col("next_version_id").isNotNull()).withColumn("issue", pair_issue).where(
        F.col("issue").isNotNull()
    )
    single_issue = F.when(F.col("start_date") == F.col("end_date"), F.lit("one_day")).when(
        F.col("start_date") > F.col("end_date"), F.lit("inverted")
    )
    singles = (
        base.withColumn("issue", single_issue)
        .where(F.col("issue").isNotNull())
        .withColumn("next_version_id", F.lit(None).cast("bigint"))
    )
    columns = ["key_id", "version_id", "next_version_id", "issue", "start_date", "end_date"]
    return (
        pairs.select(*columns)
        .unionByName(singles.select(*columns))
        .select(F.lit(table_name).alias("table_name"), *columns)
    )
