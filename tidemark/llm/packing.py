"""Packing of tokenized documents into training sequences of one length, by best-fit decreasing.

A document longer than a sequence is first cut into full sequences. The rest of each document is placed, longest
first, into the open sequence with the least room that still holds it; a segment tree over the remaining room
finds it. Packing happens within the task that tokenized the texts: some thousand documents fill their sequences
as well as all would, and no token is shuffled.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from tidemark.llm.common import table

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
# Tokens of document ends held back in a task before they are packed: some two thousand sequences, 16 MB.
HELD_TOKENS = 1 << 22
# Tokens handed on to Spark at once.
BATCH_TOKENS = 1 << 18
# Words whose tokens a worker remembers, about 100 MB.
REMEMBERED_WORDS = 500_000


class WordTokens(dict):
    """Token ids of words, as little-endian 32-bit integers. For tokenizers that never join text across white space."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        if len(word) > 2 and word[-1] in b".," and chr(word[-2]).isascii() and chr(word[-2]).isalpha():
            # A mark after a letter is a token of its own.
            found = self[word[:-1]] + self[word[-1:]]
        else:
            found = np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found
        return found

    def encode(self, text: bytes) -> bytes:
        # The tokenizer lower-cases text itself. Doing it here halves the words to remember, but must not touch
        # reserved strings, nor letters that an accent follows (bytes CC and CD), which may combine in one case only.
        if b"<|" not in text and b"\xcc" not in text and b"\xcd" not in text:
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def _word_tokens(vocabulary: str) -> WordTokens:
    return WordTokens(vocabulary)


class OpenSequences:
    """Sequences with room left, found by best fit through a segment tree over the remaining room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree, self.by_room = bytearray(2 * self.leaves), [[] for _ in range(capacity + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``length``; None if there is none."""
        node = length + self.leaves
        if not self.tree[node]:
            # Up to the first right neighbour that has an open sequence, then down to its leftmost one.
            while node > 1 and (node & 1 or not self.tree[node ^ 1]):
                node >>= 1
            if node <= 1:
                return None
            node ^= 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.tree[node] = 0
            while node > 1 and not (self.tree[node] or self.tree[node ^ 1]):
                node >>= 1
                self.tree[node] = 0
        return room, sequence


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[tuple[int, int]]:
    """(sequence, offset) for each length, none above ``capacity``; sequences are numbered from 0."""
    places, opened, n = [(0, 0)] * len(lengths), OpenSequences(capacity), 0
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = opened.take(lengths[i])
        if found is None:
            found, n = (capacity, n), n + 1
        room, sequence = found
        places[i] = (sequence, capacity - room)
        if room > lengths[i]:
            opened.put(room - lengths[i], sequence)
    return places


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
    with_tokens: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pieces of documents with their place in a sequence.

    Columns: doc_id, ``start`` (tokens of the document before the piece), ``length``, ``ids_crc32`` (of the ids as
    little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence, and with
    ``with_tokens`` the ids themselves in ``tokens``. Each document ends with ``end_token``; a null text is empty
    and gives that token alone. The tokenizer must split at white space. Its file is read here, by Spark's driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    end, id_type = np.array([end_token], "<u4").tobytes(), docs.schema[id_column].dataType
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tokens"]
    kinds = [to_arrow_type(id_type), *[pa.int64()] * 6, pa.list_(pa.int32())]

    def batch(pieces: list[tuple], places: list[tuple[int, int]], first: int) -> pa.RecordBatch:
        columns = [list(c) for c in zip(*[(*p[:5], first + s, o) for p, (s, o) in zip(pieces, places)])]
        arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
        if with_tokens:
            ends = np.cumsum([0, *columns[2]], dtype=np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(p[5] for p in pieces), np.int32))))
        return pa.RecordBatch.from_arrays(arrays, names[: len(arrays)])

    def in_parts(pieces: list[tuple], places: list[tuple[int, int]], first: int) -> Iterator[pa.RecordBatch]:
        start, tokens = 0, 0
        for i, piece in enumerate(pieces):
            tokens += piece[2]
            if tokens >= BATCH_TOKENS or i + 1 == len(pieces):
                yield batch(pieces[start : i + 1], places[start : i + 1], first)
                start, tokens = i + 1, 0

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_tokens(vocabulary.value)
        # Sequence numbers of different tasks never meet; a repeated task gives the same ones again.
        n, full, held, held_tokens = TaskContext.get().partitionId() << 36, [], [], 0
        for rows in batches:
            for doc, text in zip(rows.column(0).to_pylist(), rows.column(1)):
                ids = words.encode(text.as_py() or b"") + end
                total = len(ids) // 4
                for start in range(0, total, sequence_tokens):
                    own = ids[4 * start : 4 * (start + sequence_tokens)]
                    piece = (doc, start, len(own) // 4, zlib.crc32(own), total, own if with_tokens else None)
                    (full if piece[2] == sequence_tokens else held).append(piece)
                held_tokens += total % sequence_tokens
                if len(full) * sequence_tokens >= BATCH_TOKENS:
                    yield from in_parts(full, [(k, 0) for k in range(len(full))], n)
                    n, full = n + len(full), []
                if held_tokens >= HELD_TOKENS:
                    yield from in_parts(held, best_fit_decreasing([p[2] for p in held], sequence_tokens), n)
                    n, held, held_tokens = n + len(held), [], 0
        yield from in_parts(full, [(k, 0) for k in range(len(full))], n)
        yield from in_parts(held, best_fit_decreasing([p[2] for p in held], sequence_tokens), n + len(full))

    schema = f"doc_id {id_type.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    texts = docs.select(F.col(id_column), F.col(text_column).cast("binary"))
    return texts.mapInArrow(run, schema + (", tokens array<int>" if with_tokens else ""))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_pieces(spark, root: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack(table(spark, root, "documents"), default_tokenizer(), with_tokens=False)
