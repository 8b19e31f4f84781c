"""Bloom filters built by tasks and held as one bit array.

The array is cut into segments, and a key sets all its bits in one of them. Keys are dealt to tasks by segment, so
each task builds finished segments and only these, not the keys, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_BITS = 1 << 16
BITS_PER_KEY = 10
_MIX = np.uint64(0x9E3779B97F4A7C15)
_SALT = np.uint64(0xD6E8FEB86659FD93)
_GATHERED_ROWS = 1 << 20


def gathered(batches: Iterable[pa.RecordBatch], rows: int = _GATHERED_ROWS) -> Iterator[pa.Table]:
    """The same rows in pieces of about ``rows``: numpy works on few long arrays far faster than on many short ones."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= rows:
            yield pa.Table.from_batches(held)
            held, n = [], 0
    if n:
        yield pa.Table.from_batches(held)


def mixed(keys: np.ndarray, salt: int | np.ndarray = 0) -> np.ndarray:
    """Scramble 64-bit keys; another salt, one for all keys or one for each, gives an unrelated result."""
    x = (keys.view(np.uint64) ^ np.atleast_1d(salt).astype(np.uint64) * _SALT) * _MIX
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (x ^ x >> np.uint64(29)).view(np.int64)


class BloomFilter:
    """Membership of 64-bit keys: never wrong for a key put in, wrong for under one in a hundred others."""

    def __init__(self, n_keys: int, bits_per_key: int = BITS_PER_KEY):
        self.segments = max(1, -(-n_keys * bits_per_key // SEGMENT_BITS))
        self.probes = max(1, round(0.69 * bits_per_key))
        self.bits = np.zeros((self.segments, SEGMENT_BITS // 8), np.uint8)

    def positions(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """Bit positions within the keys' segments, one array for each probe."""
        x = mixed(keys, 1).view(np.uint64)
        first, step = x & np.uint64(SEGMENT_BITS - 1), x >> np.uint64(32) | np.uint64(1)
        for i in range(self.probes):
            yield ((first + np.uint64(i) * step) & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        x = mixed(keys, 1).view(np.uint64)
        at, step, segment, live = x, x >> np.uint64(32) | np.uint64(1), keys % self.segments, np.arange(len(keys))
        for _ in range(self.probes):
            bit = (at & np.uint64(SEGMENT_BITS - 1)).astype(np.int64)
            held = self.bits[segment, bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            at, step, segment, live = (at + step)[held], step[held], segment[held], live[held]
        found = np.zeros(len(keys), bool)
        found[live] = True
        return found


def size_in_bytes(n_keys: int, bits_per_key: int = BITS_PER_KEY) -> int:
    return n_keys * bits_per_key // 8


def build(keys: DataFrame, n_keys: int, bits_per_key: int = BITS_PER_KEY) -> BloomFilter:
    """A filter of the one column of well-mixed 64-bit ``keys``. The caller bounds ``n_keys``."""
    whole = BloomFilter(n_keys, bits_per_key)
    n_segments = whole.segments

    def segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        positions, own = BloomFilter(1, bits_per_key).positions, {}
        for piece in gathered(batches):
            values = piece.column(0).to_numpy()
            segment = values % n_segments
            order = np.argsort(segment, kind="stable")
            numbers, starts = np.unique(segment[order], return_index=True)
            for number, rows in zip(numbers.tolist(), np.split(order, starts[1:])):
                marks = np.zeros(SEGMENT_BITS, bool)
                for at in positions(values[rows]):
                    marks[at] = True
                bits = np.packbits(marks, bitorder="little")
                own[number] = own[number] | bits if number in own else bits
        for number, bits in own.items():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([number]), "bits": pa.array([bits.tobytes()])})

    dealt = keys.repartition(F.pmod(F.col(keys.columns[0]), F.lit(n_segments)))
    for number, bits in dealt.mapInArrow(segments, "segment long, bits binary").collect():
        whole.bits[number] = np.frombuffer(bytes(bits), np.uint8)
    return whole
