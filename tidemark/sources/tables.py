"""Scans of the warehouse, staging and log tables.

Every table is one Parquet dataset below a root folder. Scans are lazy, so Catalyst prunes columns and pushes
filters into each read; nothing here collects data.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_NAMES = (
    "fund_transactions",
    "holder_transactions",
    "policy_versions",
    "policy_brokers",
    "consultant_brokers",
    "entity_registry",
    "fund_versions",
    "fund_staging",
    "queue_messages",
    "monitor_logs",
    "event_routes",
    "api_payloads",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan the named table below ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy accessors for the tables of one data set."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.read(name)
        raise AttributeError(name)

    # -- registry views -------------------------------------------------------------------------
    def registry(self, source: str, entity: str) -> DataFrame:
        """Rows of ``entity_registry`` for one database and entity type."""
        reg = self.read("entity_registry")
        return reg.where((F.col("source") == source) & (F.col("entity") == entity))

    def warehouse(self, entity: str) -> DataFrame:
        return self.registry("warehouse", entity)

    def mart(self, entity: str) -> DataFrame:
        return self.registry("mart", entity)

    @cached_property
    def consultant_channels(self) -> DataFrame:
        """Dated channel versions of consultants: consultant_id, version_id, channel, start_date, end_date."""
        return self.warehouse("consultant").select(
            F.col("parent_id").alias("consultant_id"),
            F.col("id").alias("version_id"),
            "channel",
            "start_date",
            "end_date",
        )
