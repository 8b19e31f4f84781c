"""Benchmark overlap against brute force over texts made up for the test."""

import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import decontamination


def plain_words(text):
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_overlap(text, items, width=10):
    words, hit, found = plain_words(text), set(), set()
    for item, phrase in items:
        phrase = plain_words(phrase)
        k = min(width, len(phrase))
        for i in range(len(phrase) - k + 1 if phrase else 0):
            for j in range(len(words) - k + 1):
                if words[j : j + k] == phrase[i : i + k]:
                    hit.update(range(j, j + k))
                    found.add(item)
    return len(words), hit, {str(i) for i in found if i is not None}


def made_up(seed=3):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c1", "é", "Der", "x", "y", "z"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 10, 14, 30])))) for i in range(25)]
    items += [(3, items[4][1]), (None, "null id item of its own"), (77, None), (78, "--- ...")]
    texts = []
    for _ in range(40):
        text = rng.choices(vocabulary, k=rng.choice([0, 5, 60]))
        for _, item in rng.sample(items[:25], 2):
            text += item.split()[rng.choice([0, 2]) :] + ["unseen"] * rng.choice([0, 1])
        texts.append(rng.choice([" ", ", ", "\n"]).join(text))
    return items, texts + [None, "", "-", texts[0], "the null id item of its own, here", "w " * 50_000 + texts[1]]


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_overlap_matches_brute_force(spark, block_words):
    items, texts = made_up()
    items = [i for i in items if len(plain_words(i[1])) != 1]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = decontamination.overlaps(F.col("text"), benchmark, block_words=block_words)
    got = {r.doc_id: r.found for r in docs.select("doc_id", found.alias("found")).collect()}
    for i, text in enumerate(texts):
        n, hit, ids = plain_overlap(text, items)
        assert got[i].n_words == n
        assert {w for s in got[i].spans for w in range(s.first, s.end)} == hit
        assert set(got[i]["items"]) == ids


def test_single_word_item_marks_each_use(spark):
    benchmark = spark.createDataFrame([(1, "zebra")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "A Zebra, a zebra!", 5), (2, "none", 6)], "doc_id long, text string, found int")
    cut = decontamination.remove_benchmark_text(docs, benchmark)
    assert sorted(map(tuple, cut.collect())) == [(1, "A , a !", 5), (2, "none", 6)]
    empty = decontamination.remove_benchmark_text(docs, benchmark.limit(0))
    assert sorted(empty.collect()) == sorted(docs.collect())


@pytest.mark.parametrize("block_words", [1_000_000, 40])
def test_passages_are_cut_by_one_python_worker_for_each_task(spark, capsys, block_words):
    items, texts = made_up()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    cut = decontamination.remove_benchmark_text(docs, benchmark, block_words=block_words)
    cut.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    got = dict(cut.collect())
    for i, text in enumerate(texts):
        _, hit, _ = plain_overlap(text, items)
        assert plain_words(got[i]) == [w for k, w in enumerate(plain_words(text)) if k not in hit]
        assert hit or got[i] == text


def test_search_does_not_hold_the_words_of_all_texts():
    phrases = decontamination.Phrases()
    phrases.add("1", [b"%d" % i for i in range(20)])
    phrases.finish()
    tracemalloc.start()
    found = phrases.find([b"w%d" % i for i in range(5000)] for _ in range(200))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert [n for n, _, _ in found] == [5000] * 200
    assert peak < 32 * 5000 * 200  # a word alone takes more than 32 bytes


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(0)
    words = np.append(rng.integers(0, 5, 3000), 0)
    index = decontamination.FMIndex(words, sample_every=7)
    phrases = np.array([[a, b, c] for a in range(1, 5) for b in range(1, 5) for c in range(1, 6)])
    which, position = index.search(phrases)
    expected = {(p, i) for p, phrase in enumerate(phrases) for i in range(len(words) - 2) if (words[i : i + 3] == phrase).all()}
    assert set(zip(which.tolist(), position.tolist())) == expected
    assert len(which) == len(expected)
