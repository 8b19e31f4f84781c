"""Key translation between the warehouse and the mart through natural keys.

Each database assigns its own ids; the same entity carries the same natural key (``code``) in both. Codes
compare exactly: case, inner and trailing spaces count, and a NULL code never matches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRANSLATED_ENTITIES = ("policy", "product", "fund", "unit_holder", "broker", "user")


def key_map(registry: DataFrame, entities: Sequence[str] = TRANSLATED_ENTITIES) -> DataFrame:
    """Pairs of warehouse and mart ids sharing an entity and an exactly equal code.

    One row per pair; a warehouse row without a match gives one row with a NULL ``mart_id``. Repeated
    registry rows repeat output rows. Columns: entity, warehouse_id, code, mart_id.
    """
    scoped = registry.where(F.col("entity").isin(*entities))
    warehouse = scoped.where(F.col("source") == "warehouse").select(
        "entity", F.col("id").alias("warehouse_id"), "code"
    )
    mart = scoped.where((F.col("source") == "mart") & F.col("code").isNotNull()).select(
        F.col("entity").alias("m_entity"), F.col("code").alias("m_code"), F.col("id").alias("mart_id")
    )
    joined = warehouse.join(
        mart, (F.col("entity") == F.col("m_entity")) & (F.col("code") == F.col("m_code")), "left"
    )
    return joined.select("entity", "warehouse_id", "code", "mart_id")


def entity_key_map(registry: DataFrame, entity: str, matched_only: bool = True) -> DataFrame:
    """warehouse_id to mart_id for one entity; pairs only, so several mart matches multiply rows."""
    pairs = key_map(registry, [entity]).select("warehouse_id", "mart_id")
    return pairs.where(F.col("mart_id").isNotNull()) if matched_only else pairs


def translate_keys(df: DataFrame, registry: DataFrame, specs: Sequence[tuple[str, str, str, bool]]) -> DataFrame:
    """Replace warehouse ids by mart ids.

    Each spec is ``(column, entity, output column, required)``. A required key without a mart id drops the
    row; an optional one gives NULL. Several mart ids for one key multiply the row.
    """
    for column, entity, output, required in specs:
        mapping = entity_key_map(registry, entity).withColumnRenamed("warehouse_id", f"_{output}_wid")
        mapping = mapping.withColumnRenamed("mart_id", output)
        df = df.join(mapping, F.col(column) == F.col(f"_{output}_wid"), "inner" if required else "left")
        df = df.drop(f"_{output}_wid")
    return df
