"""Publishing results so that reruns replace, failures leave nothing half-written, and nothing is deleted.

A published dataset is a folder with two parts:

* ``data/``: the rows, partitioned by the caller's columns and by ``publish_run``. Every run writes new files
  under its own run id; no file of an earlier run is touched.
* ``_commits/``: one row per replaced partition and run, appended after the run's data is complete.

Readers take, for every partition, the rows of its latest committed run. A rerun of a partition therefore
replaces it, an empty rerun empties it, and a run that fails before its commit is never seen. Tasks lost with
an executor are retried by Spark's output committer before the commit is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.session import new_run_id, work_path

RUN_ID = "publish_run"

# Files with a header line that give back every text as it was: quotes doubled, spaces and line ends kept.
CSV = {"header": "true", "escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new folder of the shared working folder and read it back, for results that are used several times."""
    path = work_path(df.sparkSession, "results", purpose, new_run_id())
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_run(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str],
    run_id: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    sort_by: Sequence[str] = (),
) -> None:
    """Write ``df`` as the files of one run, which no reader sees before ``commit``.

    With ``sort_by``, the rows of a partition are in that order across its files, read by name.
    """
    rows = df.withColumn(RUN_ID, F.lit(run_id))
    if sort_by:
        rows = rows.orderBy(*partition_by, RUN_ID, *sort_by)
    writer = rows.write.mode("append").partitionBy(*partition_by, RUN_ID)
    writer.format(fmt).options(**(options or {})).save(f"{target}/data")


def commit(spark: SparkSession, target: str, keys: Sequence[T.StructField], replaces: Sequence[Mapping[str, object]], run_id: str) -> None:
    """Make a run the current one of every unit in ``replaces``, all at once."""
    now = dt.datetime.now(dt.timezone.utc)
    schema = T.StructType([*keys, T.StructField(RUN_ID, T.StringType()), T.StructField("committed_at", T.TimestampType())])
    rows = [(*[unit[k.name] for k in keys], run_id, now) for unit in replaces]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{target}/_commits")


def publish(
    df: DataFrame,
    target: str,
    partition_by: Sequence[str],
    replaces: Sequence[Mapping[str, object]],
    replace_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    run_id: str | None = None,
    sort_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as a new run of ``target`` and commit it for the partitions listed in ``replaces``.

    ``partition_by`` lays out the files; ``replace_by`` (a prefix of it, by default all of it) is the unit a
    run replaces, and every mapping in ``replaces`` names one such unit, so partitions that come out empty
    are replaced too. Without partition columns, ``[{}]`` replaces the whole dataset. ``sort_by`` orders the stored
    rows of each partition. Returns the run id.
    """
    run_id = run_id or new_run_id()
    write_run(df, target, partition_by, run_id, fmt, options, sort_by)
    commit(df.sparkSession, target, [df.schema[c] for c in replace_by or partition_by], replaces, run_id)
    return run_id


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whichever file system it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def read_published(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    partition_by: Sequence[str],
    replace_by: Sequence[str] | None = None,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
    committed_in: str | None = None,
) -> DataFrame:
    """The current rows of a published dataset: per partition, those of its latest committed run. None before the first commit.

    ``schema`` lists the data columns and the partition columns with their types. Datasets that are committed together
    name the folder that holds their commits in ``committed_in``.
    """
    replace_by = list(replace_by or partition_by)
    if not _exists(spark, f"{committed_in or target}/_commits"):
        return spark.createDataFrame([], schema)
    keys = [schema[c] for c in replace_by]
    commits = spark.read.schema(T.StructType([*keys, T.StructField(RUN_ID, T.StringType()), T.StructField("committed_at", T.TimestampType())]))
    commits = commits.parquet(f"{committed_in or target}/_commits")
    latest = commits.groupBy(*replace_by).agg(F.max_by(RUN_ID, "committed_at").alias(RUN_ID))
    # With declared types, partition values keep their text (batch 00123), and a dataset without rows can be read.
    stored = T.StructType([*schema.fields, T.StructField(RUN_ID, T.StringType())])
    reader = spark.read.format(fmt).options(**(options or {})).option("basePath", f"{target}/data")
    data = reader.schema(stored).load(f"{target}/data")
    current = data.join(latest, [*replace_by, RUN_ID], "left_semi")
    return current.select(*[f.name for f in schema.fields])
