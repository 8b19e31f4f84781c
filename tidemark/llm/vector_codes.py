"""Vector compression: each part of a vector becomes the number of its nearest entry in a learned codebook.

Vectors are turned into integers and cut into equal parts. Codebooks start from the vectors with the smallest ids and are refined
by rounds of assignment and averaging. Sums of integers don't depend on their order, so codes are the same however
the rows are dealt to tasks. Nearest entries are found with a GNAT over each codebook.

Only the codebooks pass through Spark's driver: parts x entries x part width numbers, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import gnat
from tidemark.llm.common import map_batches, stored, table
from tidemark.llm.vectors import is_finite, matrix, widest

SCALE = 256
# Scaled components are held to this size, so that squared distances fit into 64 bits.
LARGEST = 1 << 24
# Vectors searched at once: bounds the memory of a task.
BLOCK = 4096


def integer_parts(vectors: pa.Array, parts: int, width: int) -> np.ndarray:
    """Vectors as integers of shape (vector, part, position): floor(256 * x), at most ``LARGEST`` in size."""
    scaled = np.clip(np.floor(SCALE * matrix(vectors, parts * width)), -LARGEST, LARGEST)
    return scaled.astype(np.int64).reshape(len(vectors), parts, width)


def assign(rows: np.ndarray, trees: list[gnat.Node]) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry and the squared distance to it."""
    found = [gnat.search(tree, rows[:, part]) for part, tree in enumerate(trees)]
    return np.stack([f for f, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            yield batch.slice(start, BLOCK)


def refine(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Codebooks (part, entry, position) after one round: every entry becomes the floored mean of the parts assigned to it.

    Entries without parts stay. A task returns one row of sums for each entry that it used.
    """
    parts, entries, width = codebooks.shape

    def sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [gnat.build(book) for book in codebooks]
        total = np.zeros((parts * entries, width + 1), np.int64)
        for batch in _blocks(batches):
            rows = integer_parts(batch.column(0), parts, width)
            codes, _ = assign(rows, trees)
            cells = (codes + np.arange(parts) * entries).ravel()
            np.add.at(total, cells, np.concatenate([rows, np.ones_like(rows[:, :, :1])], axis=2).reshape(-1, width + 1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_pydict({"cell": pa.array(used), "sums": pa.array(total[used].tolist(), pa.list_(pa.int64()))})

    partial = map_batches(vectors, sums, "cell long, sums array<long>")
    totals = partial.groupBy("cell").agg(*[F.sum(F.col("sums")[i]).alias(f"s{i}") for i in range(width + 1)])
    refined = codebooks.reshape(-1, width).copy()
    for cell, *sums_, n in totals.collect():
        refined[cell] = [s // n for s in sums_]
    return refined.reshape(codebooks.shape)


def learn_codebooks(
    df: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, id_column: str = "vec_id", vector_column: str = "embedding"
) -> np.ndarray:
    """Codebooks of shape (part, entry, position) for the usable vectors of ``df``.

    They start from the vectors with the smallest ids (null ids last, equal ids in order of the vectors); with fewer
    vectors than ``entries``, the codebooks have as many entries as there are vectors.
    """
    usable = df.select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector")).where(is_finite(F.col("vector")))
    width = max(1, -(-widest(usable, "vector") // parts))
    first = usable.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    start = integer_parts(first.column(0).combine_chunks(), parts, width) if first.num_rows else np.zeros((0, parts, width), np.int64)
    codebooks = start.transpose(1, 0, 2)
    for _ in range(rounds if len(start) else 0):
        codebooks = refine(usable.select("vector"), codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def encode(df: DataFrame, codebooks: np.ndarray, vector_column: str = "embedding") -> DataFrame:
    """The rows of ``df`` with usable vectors: all columns but the vector, then ``code`` and ``error``.

    Columns that already have one of these names, in any case, are replaced.
    ``code`` has one byte for each part; ``error`` is the squared distance between the vector in integers and its entries.
    """
    parts, entries, width = codebooks.shape
    if entries > 256:
        raise ValueError("a code byte holds the number of one of at most 256 entries")
    kept = [c for c in df.columns if c.lower() not in (vector_column.lower(), "code", "error")]
    rows = df.where(is_finite(F.col(vector_column))).select(*[F.col(f"`{c}`") for c in kept], F.col(vector_column))
    schema = rows.drop(vector_column).withColumns({"code": F.lit(b""), "error": F.lit(0).cast("long")}).schema

    def codes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [gnat.build(book) for book in codebooks]
        for batch in _blocks(batches):
            found, squares = assign(integer_parts(batch.column(batch.num_columns - 1), parts, width), trees)
            code = pa.array([row.tobytes() for row in found.astype(np.uint8)], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], code, pa.array(squares.sum(axis=1))], [*kept, "code", "error"])

    return rows.mapInArrow(codes, schema)


def decode(code: bytes, codebooks: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    picked = [book[entry] for book, entry in zip(codebooks, code)]
    return (np.concatenate(picked) + 0.5) / SCALE


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """Codes of all usable ``embeddings``, their errors, and the errors summed over rows with equal labels."""
    vectors = table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codebooks = learn_codebooks(vectors)
    coded = stored(encode(vectors, codebooks), "vector-codes")
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebook_digest(codebooks)).alias("codebooks_sha256")
    )
