"""The fund dimension load: staging reports, the batch load with its audit row, and batch replay.

A load returns the next snapshot of the dimension, written to a new folder below the shared working folder and read
back. A replay folds all batches into the versions of each fund in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import scd
from tidemark.session import job_path, new_run_id, work_path
from tidemark.sources import sinks
from tidemark.sources.tables import Tables

# Audit messages of the gate outcomes.
MESSAGE_LOADED = "Load passed"
MESSAGE_REJECTED = "IsAtomic is true and there are invalid records"
MESSAGE_PARTIAL = "Load passed but some invalid records"
# Longest message kept in the audit table.
MESSAGE_LIMIT = 1000

AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("data_source", T.StringType()),
    T.StructField("target", T.StringType()),
    T.StructField("status", T.ShortType()),
    T.StructField("added", T.IntegerType()),
    T.StructField("updated", T.IntegerType()),
    T.StructField("message", T.StringType()),
    T.StructField("archive_file_name", T.StringType()),
])


# ---------------------------------------------------------------------------------------------------
# Staging reports
# ---------------------------------------------------------------------------------------------------
def staging_batch_gate(spark: SparkSession, root: str) -> DataFrame:
    """Gate summary of every staged batch under atomic and partial loading."""
    return scd.batch_counts(Tables(spark, root).fund_staging)


def staging_winners(spark: SparkSession, root: str) -> DataFrame:
    """The staged row a load applies per batch and fund: the valid row with the highest staging id."""
    w = scd.winners(Tables(spark, root).fund_staging)
    return w.select(
        "batch_id", "fund_id", F.col("id").alias("staging_id"), "effective_date", "hash_key",
        "asset_manager_number", "rows_for_key",
    )


def staging_change_preview(spark: SparkSession, root: str) -> DataFrame:
    """Dry run of each batch alone against the stored dimension: insert, correct, split or nothing."""
    t = Tables(spark, root)
    return scd.change_preview(t.fund_versions, scd.winners(t.fund_staging))


def staging_quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows failing validation or lacking required values, with their reasons."""
    return scd.validation_reasons(Tables(spark, root).fund_staging)


# ---------------------------------------------------------------------------------------------------
# Loading
# ---------------------------------------------------------------------------------------------------
@dataclass
class LoadResult:
    dimension: DataFrame
    audit: DataFrame
    stage: DataFrame
    status: int


def load_batch(
    dimension: DataFrame,
    stage: DataFrame,
    batch_id: str,
    is_atomic: bool,
    file_name: str | None = None,
    provider: str | None = None,
    data_source: str | None = None,
    archive_file_name: str | None = None,
    target: str = "fund_versions",
) -> LoadResult:
    """Apply one staged batch: gate, winners, one-pass correct/split/insert, counts, audit row and purge.

    The audit row and the purge happen whatever the gate decides; a rejected batch leaves the dimension
    unchanged. The returned stage no longer holds the batch.
    """
    spark = dimension.sparkSession
    batch_rows = stage.where(F.col("batch_id") == batch_id)
    invalid = batch_rows.agg(F.count_if(F.col("is_valid") == F.lit(False)).alias("n")).first()["n"]
    if invalid and is_atomic:
        status, message = scd.STATUS_REJECTED, MESSAGE_REJECTED
        next_dimension, added, updated = dimension, 0, 0
    else:
        status = scd.STATUS_PARTIAL if invalid else scd.STATUS_LOADED
        message = MESSAGE_PARTIAL if invalid else MESSAGE_LOADED
        next_dimension = scd.apply_winners(dimension, scd.winners(batch_rows), batch_id)
        next_dimension = _materialise(next_dimension, "dimension", batch_id)
        counts = scd.load_counts(next_dimension, batch_id).first()
        added, updated = counts["added"], counts["updated"]
    audit = spark.createDataFrame(
        [(batch_id, file_name, provider, data_source, target, status, added, updated,
          message[:MESSAGE_LIMIT], archive_file_name)],
        AUDIT_SCHEMA,
    )
    return LoadResult(next_dimension, audit, scd.purge_batch(stage, batch_id), status)


def _materialise(df: DataFrame, kind: str, batch_id: str) -> DataFrame:
    """Write a step's result below the shared working folder and read it back, cutting the lineage."""
    spark = df.sparkSession
    path = work_path(spark, "fund_dimension", kind, f"{new_run_id()}-{batch_id}")
    df.write.parquet(path)
    return spark.read.parquet(path)


def batch_order(stage: DataFrame) -> list[str]:
    """Batch ids in ascending order of their smallest staging id (a short list, one entry per batch)."""
    rows = stage.groupBy("batch_id").agg(F.min("id").alias("first_id")).orderBy("first_id").collect()
    return [r["batch_id"] for r in rows]


def replay_batches(dimension: DataFrame, stage: DataFrame, is_atomic: bool) -> tuple[DataFrame, DataFrame]:
    """Apply every staged batch in staging order; returns the final dimension and one audit row per batch.

    The result for each fund, versions and counts together, is stored once, and both tables are read from it.
    """
    gate = scd.batch_counts(stage).join(stage.groupBy("batch_id").agg(F.min("id").alias("place")), "batch_id")
    status = F.col("status_atomic" if is_atomic else "status_partial")
    loaded = gate.where(status != scd.STATUS_REJECTED).select("batch_id", "place")
    replayed = _materialise(scd.replay(dimension, stage, loaded), "replay", "all")
    totals = replayed.select(F.inline("counts")).groupBy("batch_id").agg(F.sum("added").alias("added"), F.sum("updated").alias("updated"))
    message = F.when(status == scd.STATUS_REJECTED, MESSAGE_REJECTED).when(status == scd.STATUS_PARTIAL, MESSAGE_PARTIAL).otherwise(MESSAGE_LOADED)
    known = {"target": F.lit("fund_versions"), "status": status, "message": message}
    known |= {n: F.coalesce(n, F.lit(0)) for n in ("added", "updated")} | {"batch_id": F.col("batch_id")}
    audit = gate.join(totals, "batch_id", "left").select(
        *[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in AUDIT_SCHEMA]
    )
    return replayed.select(F.inline("versions")), audit


def replay_and_store(spark: SparkSession, root: str, is_atomic: bool) -> tuple[DataFrame, DataFrame]:
    """Replay all batches; store the audit rows and the emptied stage, each replacing an earlier replay's."""
    t, target = Tables(spark, root), job_path(spark, root, "fund_dimension_replay")
    dimension, audit = replay_batches(t.fund_versions, t.fund_staging, is_atomic)
    sinks.publish(audit, f"{target}/audit", [], [{}])
    sinks.publish(t.fund_staging.where(F.lit(False)), f"{target}/stage", [], [{}])
    return dimension, sinks.read_published(spark, f"{target}/audit", AUDIT_SCHEMA, [])


REPLAY_COLUMNS = (
    "fund_id", "batch_id", "action", "hash_key", "provider", "data_source", "asset_manager_number", "status",
    "start_date", "end_date",
)


def fund_dimension_batch_replay(spark: SparkSession, root: str, is_atomic: bool = False) -> DataFrame:
    """The fund dimension after applying every staged batch in staging order."""
    return replay_and_store(spark, root, is_atomic)[0].select(*REPLAY_COLUMNS)


def fund_dimension_load(spark: SparkSession, root: str, is_atomic: bool = False, batch_id: str | None = None) -> DataFrame:
    """The fund dimension after loading one staged batch, by default the first, with every dimension column."""
    t = Tables(spark, root)
    batch_id = batch_id or next(iter(batch_order(t.fund_staging)), None)
    if batch_id is None:
        return t.fund_versions
    return load_batch(t.fund_versions, t.fund_staging, batch_id, is_atomic).dimension


def fund_dimension_load_audit(spark: SparkSession, root: str, is_atomic: bool = False) -> DataFrame:
    """One audit row per staged batch of a replay: status, rows added and updated, message."""
    return replay_and_store(spark, root, is_atomic)[1]
