"""Packing as an exact round trip: the pieces of a document give back its tokens, and sequences have no gaps."""

import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from tidemark.llm import packing

# Made up for the test: marks, contractions, combining characters, other white space and reserved strings.
TEXTS = [
    "The cat, the DOG. It's 12,5 a.b ,, end.,",
    None,
    "",
    " \n\t",
    "J̌ á. Å x y \x1cz",
    "<|endoftext|> <|ENDOFTEXT|>, a<|startoftext|>b",
    "Über straße, été. 中文，文 \U0001f600!!",
    "The cat, the DOG.",
    "word " * 5000,
]


@pytest.mark.parametrize("capacity", [16, 100, 2048])
def test_pieces_give_back_all_tokens(spark, capacity):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, tokens string").repartition(3)
    rows = packing.pack(docs, packing.default_tokenizer(), capacity).collect()
    plain = Tokenizer.from_file(packing.default_tokenizer())
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append(r)
    for i, text in enumerate(TEXTS):
        expected = plain.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(by_doc[i], key=lambda r: r.start)
        assert [t for p in pieces for t in p.tokens] == expected, text
        assert {p.doc_tokens for p in pieces} == {len(expected)}
        assert [p.start for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [p.offset for p in pieces] == [sum(q.length for q in pieces[:k]) for k in range(len(pieces))]
        assert sum(p.length for p in pieces) <= capacity
    assert packing.pack(docs.limit(0), packing.default_tokenizer()).count() == 0


def test_a_task_far_larger_than_what_it_holds_back(spark, monkeypatch):
    monkeypatch.setattr(packing, "HELD_TOKENS", 3000)
    monkeypatch.setattr(packing, "BATCH_TOKENS", 500)
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('word ', 1 + CAST(id * 7919 % 700 AS INT)) AS text").coalesce(1)
    rows = packing.pack(docs, packing.default_tokenizer(), 256).collect()
    tokens, rooms = defaultdict(int), defaultdict(list)
    for r in rows:
        tokens[r.doc_id] += len(r.tokens)
        rooms[r.sequence_id] += range(r.offset, r.offset + r.length)
    assert tokens == {i: 2 + i * 7919 % 700 for i in range(400)}
    assert all(sorted(places) == list(range(len(places))) for places in rooms.values())
    assert sum(tokens.values()) > 0.9 * 256 * len(rooms)


def test_tree_finds_the_tightest_sequence():
    rng = random.Random(1)
    lengths = [rng.randint(1, 50) for _ in range(800)]
    rooms, expected = [], 0
    for length in sorted(lengths, reverse=True):
        fitting = [r for r in rooms if r >= length]
        if fitting:
            rooms.remove(min(fitting))
            rooms.append(min(fitting) - length)
        else:
            rooms.append(50 - length)
            expected += 1
    places = packing.best_fit_decreasing(lengths, 50)
    assert len({s for s, _ in places}) == expected
    assert sum(lengths) > 0.97 * 50 * expected
