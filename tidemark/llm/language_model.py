"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

Words and word pairs of the training texts are counted, and each count is reduced to a level, its power of two. An
n-gram of level q is put into the filter q times, once for each level up to its own. A worker reads a level back by
probing 1, 2, .. until the filter says no. A level stands for the mean count of its n-grams, so the word
probabilities still sum to one.

The filter grows with the corpus and holds every n-gram. It is cut into parts of bounded size; a worker holds one part
at a time and looks up the n-grams that belong to it. Exact word counts, which the base score needs, don't depend on
it: the most frequent words are broadcast, up to a fixed number, and the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from xxhash import xxh64_intdigest

from tidemark.llm import bloom
from tidemark.llm.common import stored, table

# The most that a worker holds of the filter at a time.
MAX_FILTER_BYTES = 1 << 26
FREQUENT_WORDS = 1 << 20
PAIR_WEIGHT = 0.4
_COUNTED_TOKENS = 1 << 22
# N-grams are dealt to buckets by the first bits of their hashes, and each bucket has a bit array of its own.
_BUCKET_BITS = 12
# Words have even hashes and pairs odd ones, so both are counted under one key. No word holds white space, so this
# is never a word's hash.
_EVEN = np.int64(-2)
END = np.uint64(xxh64_intdigest(b"\n", 42)).astype(np.int64) & _EVEN

COUNTED = T.StructType([
    T.StructField("size", T.IntegerType()),
    T.StructField("gram", T.LongType()),
    T.StructField("level", T.IntegerType()),
    T.StructField("grams", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("bits", T.BinaryType()),
])
SCORED = T.StructType([
    T.StructField("n_tokens", T.LongType()),
    T.StructField("n_known", T.LongType()),
    T.StructField("log_counts", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("others", T.ArrayType(T.LongType())),
])


def tokens(texts: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, each text followed by its end; and the number of tokens of each."""
    parts = []
    for text in texts:
        words = text.lower().split()
        parts.append(np.append(np.fromiter(map(xxh64_intdigest, words, repeat(42)), np.uint64, len(words)).view(np.int64), END))
    return np.concatenate(parts) & _EVEN, np.array([len(p) for p in parts])


def pairs(words: np.ndarray) -> np.ndarray:
    """A hash of each token with the one before; the first of a text follows an end."""
    before = np.append(END, words[:-1])
    return bloom.mixed(bloom.mixed(before, 7) ^ words, 8) | 1


def count_grams(texts: DataFrame) -> DataFrame:
    """Counts of all words and pairs in the one column of texts, and the filter's bits.

    Rows of size 1 are words: (gram, level, grams = 1, n). Rows of size 2 sum up pairs of a level: (level, grams, n).
    Rows of size 0 are buckets of the filter: (gram = number of the bucket, bits).
    """

    def counts(held: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(tokens(t.as_py() or b"" for t in batch.column(0))[0])
                n += len(held[-1])
            if n >= _COUNTED_TOKENS:
                yield counts(held)
                yield counts([pairs(w) for w in held])
                held, n = [], 0
        if held:
            yield counts(held)
            yield counts([pairs(w) for w in held])

    arrow_schema = to_arrow_schema(COUNTED)

    def rows(size: int, **columns: object) -> pa.RecordBatch:
        n = len(next(iter(columns.values())))
        given = {"size": np.full(n, size)} | columns
        return pa.RecordBatch.from_arrays([pa.array(given[f.name]).cast(f.type) if f.name in given else pa.nulls(n, f.type) for f in arrow_schema], schema=arrow_schema)

    def summed(gram: np.ndarray, n: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(gram.view(np.uint64))
        starts = np.flatnonzero(np.append(True, np.diff(gram[order]) != 0))
        gram, n = gram[order][starts], np.add.reduceat(n[order], starts)
        level, word = np.frexp(n)[1].astype(np.int64), gram & 1 == 0
        yield rows(1, gram=gram[word], level=level[word], grams=np.ones(word.sum(), np.int64), n=n[word])
        found, at = np.unique(level[~word], return_inverse=True)
        yield rows(2, level=found, grams=np.bincount(at, minlength=len(found)), n=np.bincount(at, n[~word], len(found)).astype(np.int64))
        numbers, bits = GramFilter.build(gram, level)
        yield rows(0, gram=numbers, bits=bits)

    def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for piece in bloom.gathered(batches):
            gram, n = np.append(gram, piece.column(0).to_numpy()), np.append(n, piece.column(1).to_numpy())
            last = np.searchsorted(_buckets(gram), _buckets(gram[-1:])[0])
            if last:
                yield from summed(gram[:last], n[:last])
                gram, n = gram[last:], n[last:]
        if len(gram):
            yield from summed(gram, n)

    bucket = F.shiftrightunsigned("gram", 64 - _BUCKET_BITS)
    found = texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(run, "gram long, n long")
    return found.repartition(bucket).sortWithinPartitions(bucket).mapInArrow(whole_buckets, COUNTED)


def _buckets(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - _BUCKET_BITS)).astype(np.int64)


def _probes(grams: np.ndarray, level: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first position and the step of the probes for n-grams at a level, before they are fitted to a bucket."""
    x = bloom.mixed(bloom.mixed(grams, level), 1).view(np.uint64)
    return x >> np.uint64(1), x >> np.uint64(33) | np.uint64(1)


class GramFilter:
    """The bit arrays of consecutive buckets, each as long as its n-grams need."""

    PROBES = round(0.69 * bloom.BITS_PER_KEY)

    def __init__(self, first: int, bits: list[bytes]):
        sizes = np.array([len(b) for b in bits], np.int64) * 8
        self.first, self.sizes, self.starts = first, sizes.astype(np.uint64), np.cumsum(sizes) - sizes
        self.bits = np.frombuffer(b"".join(bits), np.uint8)

    @staticmethod
    def build(grams: np.ndarray, levels: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
        """Numbers and bits of the buckets of distinct ``grams``, which are in the order of their buckets."""
        numbers, firsts, at = np.unique(_buckets(grams), return_index=True, return_inverse=True)
        sizes = np.add.reduceat(levels, firsts) * bloom.BITS_PER_KEY // 8 + 8
        ends = np.cumsum(sizes)
        marks = np.zeros(ends[-1] * 8, bool)
        starts, n_bits = ((ends - sizes) * 8)[at], (sizes * 8)[at].astype(np.uint64)
        for level in range(1, levels.max() + 1):
            live = levels >= level
            position, step = _probes(grams[live], level)
            for i in range(GramFilter.PROBES):
                marks[starts[live] + ((position + np.uint64(i) * step) % n_bits[live]).astype(np.int64)] = True
        packed = np.packbits(marks, bitorder="little")
        return numbers, [packed[end - size : end].tobytes() for end, size in zip(ends, sizes)]

    def contains(self, grams: np.ndarray, level: int) -> np.ndarray:
        bucket, live = _buckets(grams) - self.first, np.arange(len(grams))
        (at, step), starts, sizes = _probes(grams, level), self.starts[bucket], self.sizes[bucket]
        for _ in range(self.PROBES):
            bit = starts + (at % sizes).astype(np.int64)
            held = self.bits[bit >> 3] >> (bit & 7).astype(np.uint8) & 1 == 1
            at, step, starts, sizes, live = (at + step)[held], step[held], starts[held], sizes[held], live[held]
        found = np.zeros(len(grams), bool)
        found[live] = True
        return found


class GramModel:
    """Smoothed probabilities: a fixed weight on the pair, the rest on the word with one added to its count."""

    def __init__(self, parts: list[tuple[int, Broadcast]], means: np.ndarray, n_tokens: int, n_words: int):
        self.parts, self.means, self.n_tokens, self.n_words = parts, means, n_tokens, n_words

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """Estimated counts of n-grams, read back level by level from one part of the filter after the other."""
        levels = np.zeros(len(grams), np.int64)
        owner = np.searchsorted([first for first, _ in self.parts], _buckets(grams), "right") - 1
        for number, (_, part) in enumerate(self.parts):
            live = np.flatnonzero(owner == number)
            for level in range(1, self.means.shape[1]):
                if not len(live):
                    break
                live = live[part.value.contains(grams[live], level)]
                levels[live] = level
            if len(self.parts) > 1:
                # A broadcast keeps its value once read; without it, the next use reads the worker's file again.
                vars(part).pop("_value", None)
        return self.means[grams & 1, levels]

    def log10(self, distinct: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The logarithm of the probability of each token ``distinct[places]`` after the one before."""
        grams, at = np.unique(pairs(distinct[places]), return_inverse=True)
        end, words, paired = np.split(self.counts(np.concatenate([[END], distinct, grams])), [1, 1 + len(distinct)])
        alone = words[places]
        before = np.append(end, alone[:-1])
        paired = np.minimum(paired[at] / np.maximum(before, 1), 1)
        return np.log10(PAIR_WEIGHT * paired + (1 - PAIR_WEIGHT) * (alone + 1) / (self.n_tokens + self.n_words + 1))


def filter_parts(counts: DataFrame, max_filter_bytes: int) -> list[tuple[int, Broadcast]]:
    """The filter in parts of at most ``max_filter_bytes``, or of one bucket, each with the number of its first bucket."""
    context = counts.sparkSession.sparkContext
    parts, first, held, n_bytes = [], 0, [], 0
    for number, bits in counts.where("size = 0").select("gram", "bits").orderBy("gram").toLocalIterator():
        if held and n_bytes + len(bits) > max_filter_bytes:
            parts.append((first, context.broadcast(GramFilter(first, held))))
            first, held, n_bytes = first + len(held), [], 0
        held += [bytes(8)] * (number - first - len(held)) + [bytes(bits)]
        n_bytes += len(bits)
    held += [bytes(8)] * ((1 << _BUCKET_BITS) - first - len(held))
    return [*parts, (first, context.broadcast(GramFilter(first, held)))]


def fit(counts: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES, frequent_words: int = FREQUENT_WORDS) -> tuple[GramModel, int]:
    """The model of stored counts, and the least count of a word that is among the frequent ones."""
    histogram = counts.where("size > 0").groupBy("size", "level").agg(F.sum("grams").alias("grams"), F.sum("n").alias("n")).collect()
    words = [r for r in histogram if r["size"] == 1]
    top = max([r.level for r in histogram], default=0)
    means = np.zeros((2, top + 1))
    for r in histogram:
        means[r["size"] - 1, r.level] = r.n / r.grams
    frequent = next(k for k in range(1, top + 2) if sum(r.grams for r in words if r.level >= k) <= frequent_words)
    return GramModel(filter_parts(counts, max_filter_bytes), means, sum(r.n for r in words), sum(r.grams for r in words)), 2 ** (frequent - 1)


def score_texts(docs: DataFrame, trains: Column, max_filter_bytes: int = MAX_FILTER_BYTES, frequent_words: int = FREQUENT_WORDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every row of ``docs`` with a model of the rows for which ``trains`` holds.

    Columns: doc_id, n_tokens, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (the
    sum of log10 of exact word probabilities with one added) and ``score`` (of the model). A null text is its end alone.
    """
    context = docs.sparkSession.sparkContext
    counted = stored(count_grams(docs.where(trains).select(text_column)), "gram-counts")
    model, least = fit(counted, max_filter_bytes, frequent_words)
    words = counted.where("size = 1")
    top = words.where(F.col("n") >= least).select("gram", "n").toArrow()
    order = np.argsort(top["gram"].to_numpy())
    shared = context.broadcast((top["gram"].to_numpy()[order], top["n"].to_numpy()[order]))
    arrow_type = to_arrow_type(SCORED)

    def score(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], arrow_type)
        grams, n = shared.value
        words, lengths = tokens(t.as_py() or b"" for t in texts)
        starts = np.cumsum(lengths) - lengths
        distinct, places = np.unique(words, return_inverse=True)
        at = np.minimum(np.searchsorted(grams, distinct), max(len(grams) - 1, 0))
        exact = np.where(grams[at] == distinct, n[at], 0) if len(grams) else np.zeros(len(distinct), np.int64)
        known, logs = (exact > 0)[places], np.log10(exact + 1)[places]
        others = np.append(0, np.cumsum(np.add.reduceat(~known, starts, dtype=np.int64))).astype(np.int32)
        columns = [lengths, np.add.reduceat(known, starts, dtype=np.int64), np.add.reduceat(logs, starts), np.add.reduceat(model.log10(distinct, places), starts)]
        lists = pa.ListArray.from_arrays(pa.array(others), pa.array(words[~known]))
        return pa.StructArray.from_arrays([*map(pa.array, columns), lists], fields=list(arrow_type))

    scored = docs.select(F.col(id_column).alias("doc_id"), F.arrow_udf(score, SCORED).asNondeterministic()(F.col(text_column).cast("binary")).alias("s"))
    scored = stored(scored.select("doc_id", F.monotonically_increasing_id().alias("row"), "s.*"), "scored-texts")
    # Words that are not among the frequent ones: their exact counts come by a join. None of them is a hot key.
    rest = scored.select("row", F.explode("others").alias("gram")).join(words.where(F.col("n") < least), "gram")
    rest = rest.groupBy("row").agg(F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    spread = float(np.log10(model.n_tokens + model.n_words + 1))
    return scored.join(rest, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0)) - spread * F.col("n_tokens")).alias("base_score"),
        "score",
    )


def document_scores(spark, root: str) -> DataFrame:
    """Scores of all documents; one in seven, drawn by its id, is held out of training."""
    docs = table(spark, root, "documents")
    drawn = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scores = score_texts(docs, ~drawn)
    return scores.select("doc_id", drawn.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
