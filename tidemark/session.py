"""Session settings and the shared working folder.

Jobs that publish results or keep streaming progress write below the folder that the cluster names in
``spark.checkpoint.dir``. That folder is shared by every executor, so outputs and checkpoints survive the
loss of any executor. It is read from the session and never invented here.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings a job of this package expects: adaptive execution re-plans joins and partition counts from
# runtime sizes, splits skewed join partitions, and all times are read and written in UTC. Batches for Python
# stay small enough for rows with long texts. Streams keep their state on disk, not in the executors' memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; an error when the cluster names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, for published tables and streaming checkpoints."""
    return "/".join([checkpoint_root(spark), *[p.strip("/") for p in parts]])


def new_run_id() -> str:
    """A fresh identifier for one run of a job."""
    return uuid.uuid4().hex


def dataset_key(root: str) -> str:
    """A short stable name for a source folder, so outputs derived from different data sets never mix."""
    return hashlib.sha1(root.rstrip("/").encode("utf-8")).hexdigest()[:12]


def job_path(spark: SparkSession, root: str, *parts: str) -> str:
    """The working folder of a job over the tables below ``root``."""
    return work_path(spark, dataset_key(root), *parts)
