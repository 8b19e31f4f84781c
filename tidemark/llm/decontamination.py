"""Removal of benchmark passages from training text, found through an FM-index of each training shard.

A shard is one Arrow batch of texts. The words of the benchmark get numbers; the shard's words that can be part
of a benchmark phrase (both words of some neighbouring pair occur so in a phrase) are indexed, the rest are only
breaks. The index holds the Burrows-Wheeler transform of that sequence in a wavelet matrix. Backward search
narrows all phrases at once, sampled suffix positions locate what is left, and overlapping finds merge into spans.

The benchmark is the stated query set. It is read in blocks of bounded size, and every block is searched in every
shard, one after the other in the same Python worker, so the memory of a task depends on neither table's size.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from tidemark.llm.common import alnum_words, table

PHRASE_WORDS = 10
# Words of benchmark text searched at once.
BLOCK_WORDS = 1_000_000
SAMPLE_EVERY = 16

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first", T.LongType()), T.StructField("end", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
])
_WORD = re.compile(b"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


class FMIndex:
    """Full-text index of a sequence of word numbers, where 0 is a break that no search crosses."""

    def __init__(self, words: np.ndarray, sample_every: int = SAMPLE_EVERY):
        n = len(words)
        order = self._suffix_order(words)
        before = words[order - 1]
        self.starts = np.concatenate([[0], np.cumsum(np.bincount(words, minlength=int(words.max(initial=0)) + 1))])
        # Positions are kept for every so many words, and wherever the word before is a break.
        kept = (order % sample_every == 0) | (before == 0)
        self.sampled, self.sampled_before, self.positions = kept, np.cumsum(kept) - kept, order[kept]
        self.last_column = before
        self.levels = []
        for bit in reversed(range(max(1, int(words.max(initial=0)).bit_length()))):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])

    @staticmethod
    def _suffix_order(words: np.ndarray) -> np.ndarray:
        """Suffixes in order, by doubling the sorted prefix; breaks differ from each other, so ties end at them."""
        n = len(words)
        breaks = words == 0
        rank = np.where(breaks, np.cumsum(breaks) - 1, words + int(breaks.sum()))
        step = 1
        while True:
            key = rank * (rank.max(initial=0) + 2) + np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))[:n]
            order = np.argsort(key, kind="stable")
            new = np.cumsum(np.append(False, key[order][1:] != key[order][:-1])) if n else order
            rank = np.empty(n, np.int64)
            rank[order] = new
            if not n or new[-1] == n - 1:
                return order
            step *= 2

    def step(self, word: np.ndarray, row: np.ndarray) -> np.ndarray:
        """Where the rows before ``row`` that are preceded by ``word`` end in the order of the suffixes."""
        first = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            up = (word >> bit & 1).astype(bool)
            row = np.where(up, zeros + ones[row], row - ones[row])
            first = np.where(up, zeros + ones[first], first - ones[first])
        return self.starts[word] + row - first

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, position) of every occurrence of phrases of one length, given as rows of word numbers."""
        live = np.flatnonzero((phrases < len(self.starts) - 1).all(axis=1))
        low, high = np.zeros(len(live), np.int64), np.full(len(live), len(self.last_column))
        for column in reversed(range(phrases.shape[1])):
            word = phrases[live, column]
            low, high = self.step(word, low), self.step(word, high)
            some = low < high
            live, low, high = live[some], low[some], high[some]
        counts = high - low
        rows = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(live, counts), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Positions of suffixes, walking back from each to the nearest one whose position is kept."""
        found, walking, steps = np.zeros(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            known = self.sampled[rows]
            found[walking[known]] = self.positions[self.sampled_before[rows[known]]] + steps
            walking, rows = walking[~known], rows[~known]
            rows, steps = self.step(self.last_column[rows], rows), steps + 1
        return found


class Phrases:
    """The phrases of some benchmark items, as numbers of words, by length."""

    def __init__(self, phrase_words: int = PHRASE_WORDS):
        self.phrase_words, self.numbers, self.items = phrase_words, {}, defaultdict(lambda: defaultdict(set))

    def add(self, item: str | None, words: list[bytes]) -> None:
        """Add every run of ``phrase_words`` words of an item, or a shorter item as a whole."""
        numbers = tuple(self.numbers.setdefault(w, len(self.numbers) + 1) for w in words)
        width = min(self.phrase_words, len(words))
        for i in range(len(words) - width + 1 if words else 0):
            self.items[width][numbers[i : i + width]].add(item)

    def finish(self) -> "Phrases":
        self.by_length = [(np.array(list(found), np.int64), [sorted(i for i in x if i is not None) for x in found.values()]) for found in self.items.values()]
        self.items = None
        size = len(self.numbers) + 1
        pairs = [(p[:, :-1] * size + p[:, 1:]).ravel() for p, _ in self.by_length]
        self.pairs = np.unique(np.concatenate([np.zeros(0, np.int64), *pairs]))
        self.single = np.zeros(size, bool)
        for phrases, _ in self.by_length:
            if phrases.shape[1] == 1:
                self.single[phrases[:, 0]] = True
        return self

    def find(self, texts: Iterable[list[bytes]]) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
        """For each text, given as words: their number, merged spans of words inside a phrase, and the items that occur."""
        # Numbers take far less memory than words, so each text is turned into them before the next one is split.
        texts = [np.fromiter(map(self.numbers.get, text, repeat(0)), np.int32, len(text)) for text in texts]
        nothing = [(len(t), [], set()) for t in texts]
        if not self.by_length or not texts:
            return nothing
        ends = np.cumsum([len(t) + 1 for t in texts])
        numbers = np.zeros(int(ends[-1]), np.int64)
        for text, end in zip(texts, ends):
            numbers[end - len(text) - 1 : end - 1] = text
        # Words that stand next to each other in some phrase; others cannot be inside an occurrence.
        both = np.flatnonzero((numbers[:-1] > 0) & (numbers[1:] > 0))
        pairs = numbers[both] * len(self.single) + numbers[both + 1]
        at = np.minimum(np.searchsorted(self.pairs, pairs), max(len(self.pairs) - 1, 0))
        both = both[self.pairs[at] == pairs] if len(self.pairs) else both[:0]
        keep = self.single[numbers]
        keep[both] = keep[both + 1] = True
        places = np.flatnonzero(keep)
        if not len(places):
            return nothing
        gaps = np.append(0, np.cumsum(np.diff(places) > 1))
        indexed, origin = np.zeros(len(places) + int(gaps[-1]) + 1, np.int64), np.zeros(len(places) + int(gaps[-1]) + 1, np.int64)
        indexed[np.arange(len(places)) + gaps] = numbers[places]
        origin[np.arange(len(places)) + gaps] = places
        index = FMIndex(indexed)

        marks, items = np.zeros(len(numbers) + 1, np.int64), [set() for _ in texts]
        for phrases, owners in self.by_length:
            which, position = index.search(phrases)
            start = origin[position]
            np.add.at(marks, start, 1)
            np.add.at(marks, start + phrases.shape[1], -1)
            text = np.searchsorted(ends, start, side="right")
            for phrase, t in np.unique(np.stack([which, text], axis=1), axis=0):
                items[t].update(owners[phrase])
        inside = np.append(False, np.cumsum(marks)[:-1] > 0)
        edges = np.flatnonzero(np.diff(np.append(inside, False))).reshape(-1, 2)
        spans = [[] for _ in texts]
        for (first, end), t in zip(edges.tolist(), np.searchsorted(ends, edges[:, 0], side="right").tolist()):
            begin = int(ends[t]) - len(texts[t]) - 1
            spans[t].append((first - begin, end - begin))
        return list(zip(map(len, texts), spans, items))


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _blocks(benchmark: DataFrame, phrase_words: int, block_words: int, item_column: str, text_column: str):
    """The benchmark's phrases in blocks of about ``block_words`` words; at least one block, which may be empty."""
    block, size = Phrases(phrase_words), 0
    for item, text in benchmark.select(F.col(item_column).cast("string"), F.col(text_column).cast("binary")).toLocalIterator():
        words = alnum_words(bytes(text or b""))
        block.add(item, words)
        size += len(words)
        if size >= block_words:
            yield block.finish()
            block, size = Phrases(phrase_words), 0
    yield block.finish()


def _shared_blocks(benchmark: DataFrame, *how) -> list[Broadcast]:
    return [benchmark.sparkSession.sparkContext.broadcast(block) for block in _blocks(benchmark, *how)]


def _search(blocks: list[Broadcast], texts: pa.Array) -> list[tuple[int, list[tuple[int, int]], set[str]]]:
    """For each text: its number of words, and the merged spans and the items that any block finds."""
    rows = [(0, [], set())] * len(texts)
    for block in blocks:
        found = block.value.find(alnum_words(t.as_py() or b"") for t in texts)
        rows = [(n, _merged([*old, *spans]), before | items) for (_, old, before), (n, spans, items) in zip(rows, found)]
        if len(blocks) > 1:
            # A broadcast keeps its value once read; without it, the next use reads the worker's file again.
            vars(block).pop("_value", None)
    return rows


def overlaps(
    text: Column,
    benchmark: DataFrame,
    phrase_words: int = PHRASE_WORDS,
    block_words: int = BLOCK_WORDS,
    item_column: str = "item_id",
    text_column: str = "text",
) -> Column:
    """What each text shares with the benchmark: a struct of ``n_words``, ``spans`` and ``items``.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A phrase is any
    ``phrase_words`` consecutive words of an item, or the whole of a shorter item. ``spans`` are merged ranges
    [first, end) of word positions inside any occurrence; ``items`` are the ids, as text, whose phrases occur.
    Null texts have no words, items without words have no phrases, and items without an id mark spans only.
    """
    blocks, arrow_type = _shared_blocks(benchmark, phrase_words, block_words, item_column, text_column), to_arrow_type(FOUND)

    def search(texts: pa.Array) -> pa.Array:
        rows = [
            {"n_words": n, "spans": [{"first": a, "end": b} for a, b in spans], "items": sorted(items)} for n, spans, items in _search(blocks, texts)
        ]
        return pa.array(rows, type=arrow_type)

    return F.arrow_udf(search, FOUND).asNondeterministic()(text.cast("binary"))


def cut_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``text`` without the characters from the first to the last word of each span."""
    words = [m.span() for m in _WORD.finditer(text)]
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : words[first][0]])
        at = words[end - 1][1]
    return b"".join([*kept, text[at:]])


def remove_benchmark_text(
    docs: DataFrame, benchmark: DataFrame, phrase_words: int = PHRASE_WORDS, text_column: str = "text", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; all rows and other columns stay as they are."""
    blocks = _shared_blocks(benchmark, phrase_words, block_words, "item_id", "text")

    def cut(texts: pa.Array) -> pa.Array:
        """The texts that have a span, without it; the others are null."""
        return pa.array([cut_words(t.as_py(), spans) if spans else None for t, (_, spans, _) in zip(texts, _search(blocks, texts))], pa.binary())

    # Search and cut are one function: two would need a second Python worker for every task.
    shorter = F.arrow_udf(cut, T.BinaryType()).asNondeterministic()(F.col(text_column).cast("binary"))
    return docs.withColumn(text_column, F.coalesce(shorter.cast("string"), F.col(text_column)))


def benchmark_overlap(spark, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of ``benchmark``, and of which items."""
    found = table(spark, root, "documents").select("doc_id", overlaps(F.col("text"), table(spark, root, "benchmark")).alias("found"))
    n_hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["first"])
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
