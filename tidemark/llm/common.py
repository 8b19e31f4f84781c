"""Helpers shared by the corpus operators: words of a text, Arrow column functions, stored intermediate tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.session import new_run_id, work_path

# Bytes of letters and digits stay, A-Z become a-z, every other ASCII byte separates words. Bytes above 0x7F
# belong to longer characters and stay, so the table is exact on UTF-8 text.
_ALNUM = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)


def alnum_words(text: bytes) -> list[bytes]:
    """Lower-cased runs of letters, digits and non-ASCII characters."""
    return text.translate(_ALNUM).split()


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The corpus table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it, whatever its case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def per_text(fn: Callable[[bytes], object], returns: T.DataType) -> Callable[[Column], Column]:
    """A column function that applies ``fn`` to the UTF-8 bytes of each text; a null text counts as empty.

    It is marked as non-deterministic only so that Spark evaluates it once where its result is both filtered
    on and returned.
    """
    arrow_type = to_arrow_type(returns)

    def batch(texts: pa.Array) -> pa.Array:
        return pa.array([fn(t.as_py() or b"") for t in texts], type=arrow_type)

    applied = F.arrow_udf(batch, returns).asNondeterministic()
    return lambda text: applied(text.cast("binary"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so that it is computed once and has no lineage."""
    path = work_path(df.sparkSession, "corpus", f"{purpose}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, fn: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]], schema: str) -> DataFrame:
    """``mapInArrow`` under a shorter name."""
    return df.mapInArrow(fn, schema)
