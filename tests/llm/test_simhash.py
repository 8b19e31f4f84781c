"""Fingerprints, links and components against brute force over small texts made up for the test."""

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidemark.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def plain_components(prints, max_distance=3):
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(prints)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (2**64 - 1)).bit_count() <= max_distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return [find(i) for i in range(len(prints))]


def made_up_texts(seed=5):
    rng = random.Random(seed)
    vocabulary = ["w%d" % i for i in range(400)]
    texts = []
    for _ in range(60):
        words = rng.choices(vocabulary, k=rng.choice([2, 30, 300]))
        texts.append(" ".join(words))
        for _ in range(rng.choice([0, 0, 1, 12])):
            changed = list(words)
            changed[rng.randrange(len(changed))] = "new"
            texts.append("\n".join(changed))
    return texts + ["", None, " \t ", "One", "one", "É é", "x " * 70_000]


def test_components_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    docs = docs.withColumn("fingerprint", F.lit("clash"))
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i].fingerprint for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == plain_components(prints)
    assert len(set(plain_components(prints))) < len(texts) - 30


def test_large_buckets_are_tiled_without_losing_links(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63 - 1, 3)
    flips = rng.integers(0, 64, (400, 4))
    prints = sorted({int(base[i % 3]) ^ int(np.bitwise_xor.reduce(np.left_shift(np.int64(1), f[: i % 5]))) for i, f in enumerate(flips)})
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    for parts, tile_rows in ((2, 7), (2, 10_000), (3, 11), (4, 50)):
        roots = {r.node: r.root for r in simhash.connected_components(simhash.link_fingerprints(df, 3, parts, tile_rows)).collect()}
        expected = plain_components(prints)
        assert [roots.get(p, p) for p in prints] == [prints[e] for e in expected]


def test_one_row_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "a b c d", "y"), (1, "a b c d", "y"), (None, "p q r s t", "z"), (None, None, None), (7, "", "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.collect(), key=str) == sorted([(1, "a b c d", "y"), (None, "p q r s t", "z"), (7, "", "e")], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_thresholds_sum_as_the_pigeonhole_rule_asks():
    rng = np.random.default_rng(2)
    bits = rng.integers(0, 2, (500, 64)).astype(float)
    both = bits.T @ bits
    correlation = simhash.correlations(500, both)
    for parts in (2, 3, 5):
        groups = simhash.group_bits(correlation, parts)
        assert sorted(sum(groups, [])) == list(range(64))
        shares = [simhash.distance_shares(g, 500, both, correlation, 3) for g in groups]
        assert sum(simhash.thresholds(groups, shares, 500, 3)) == 3 - parts + 1
