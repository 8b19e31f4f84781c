"""Relational operators: per-key winners, code filters, defaults, null-safe matching and top-k ranking.

Per-key winners are aggregates (``max_by``/``min_by`` over a struct), not windows: they combine partially on
the map side, so a key holding a large share of the rows never lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the highest ``order`` (a struct of the columns, compared in turn)."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*_cols(order))
    return df.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("_row")).select(*keys, "_row.*")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """One row per key: the row with the lowest ``order``."""
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*_cols(order))
    return df.groupBy(*keys).agg(F.min_by(F.struct(*payload), ordering).alias("_row")).select(*keys, "_row.*")


def filter_codes(df: DataFrame, include: Mapping[str, object] | None = None,
                 exclude: Mapping[str, object] | None = None) -> DataFrame:
    """Equality or ``IN`` on code columns; exclusions (``!=``) also drop NULL codes, as SQL does."""
    for col, value in (include or {}).items():
        df = df.where(F.col(col).isin(*value) if isinstance(value, (list, tuple, set)) else F.col(col) == value)
    for col, value in (exclude or {}).items():
        values = list(value) if isinstance(value, (list, tuple, set)) else [value]
        df = df.where(F.col(col).isNotNull() & ~F.col(col).isin(*values))
    return df


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: Mapping[str, str]) -> Column:
    cond = None
    for lc, rc in pairs.items():
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else cond & c
    return cond


def match_with_indicator(left: DataFrame, right: DataFrame, pairs: Mapping[str, str], flag: str) -> DataFrame:
    """Left join on null-safe equality with ``flag`` true for matched rows (NULL keys match each other)."""
    marked = right.withColumn("_matched", F.lit(True))
    joined = left.join(marked, null_safe_condition(left, marked, pairs), "left")
    return joined.withColumn(flag, F.coalesce(F.col("_matched"), F.lit(False))).drop("_matched")


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    The limit is a distributed top-k (each partition keeps its best ``k``), so only ``k`` rows per partition
    move; the rank is numbered over those ``k`` rows alone.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))
