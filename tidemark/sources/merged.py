"""Stored tables with one row per key that new rows are merged into.

Rows lie in buckets by the hash of their key. A merge reads the buckets that new rows fall into, combines stored and new
rows of each key, and rewrites only buckets in which a row changed, through ``sinks``: a merge that fails leaves the table as it
was, and merging the same rows again writes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.sources import sinks

BUCKET = "bucket"


def _stored_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField(BUCKET, T.IntegerType())])


def read_merged(spark: SparkSession, target: str, schema: T.StructType) -> DataFrame:
    """The rows of the table, with its bucket column last; none before the first merge."""
    return sinks.read_published(spark, target, _stored_schema(schema), [BUCKET])


def merge(new: DataFrame, target: str, keys: Sequence[str], combine: Mapping[str, Column], buckets: int = 64) -> None:
    """Merge ``new``, at most one row per key, into the table at ``target``.

    ``combine`` gives, for each column besides the keys, the aggregate that makes one value of a stored and a new one. It
    must not depend on their order, and must give back a value combined with itself. Null keys are keys like any other.
    ``buckets`` is fixed by the first merge: about as many as the table will have files of a good size.
    """
    spark, states = new.sparkSession, list(combine)
    new = new.select(*keys, *states)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")
    arrived = new.withColumn(BUCKET, bucket).persist()
    try:
        touched = [r[0] for r in arrived.select(BUCKET).distinct().collect()]
        stored = read_merged(spark, target, new.schema).where(F.col(BUCKET).isin(touched))
        both = arrived.withColumn("was", F.lit(False)).unionByName(stored.withColumn("was", F.lit(True)))
        before = F.max(F.when(F.col("was"), F.struct(*states)))
        merged = both.groupBy(BUCKET, *keys).agg(before.alias("was"), *[value.alias(name) for name, value in combine.items()])
        merged = merged.withColumn("changed", ~F.col("was").eqNullSafe(F.struct(*states))).persist()
        changed = [r[0] for r in merged.where("changed").select(BUCKET).distinct().collect()]
        if changed:
            rows = merged.where(F.col(BUCKET).isin(changed)).select(*keys, *states, BUCKET)
            sinks.publish(rows.repartition(BUCKET), target, [BUCKET], [{BUCKET: b} for b in changed])
        merged.unpersist()
    finally:
        arrived.unpersist()
