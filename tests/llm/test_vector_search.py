"""Neighbours found through the tree against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from tidemark.llm import vector_search as vs


def plain_neighbours(ids, vectors, queries, k):
    lengths = np.linalg.norm(vectors, axis=1)
    near = vectors @ vectors.T / np.outer(lengths, lengths)
    found = {}
    for q in queries:
        row = ids.index(q)
        order = sorted((-round(near[row, j], 9), ids[j]) for j in range(len(ids)) if j != row)
        found[q] = [i for _, i in order[:k]]
    return found


def answers(df):
    found = {}
    for r in df.orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
        assert r.rank == len(found[r.query_id])
    return found


def share_found(got, want):
    hits = sum(len(set(got.get(q, [])) & set(near)) for q, near in want.items())
    return hits / sum(map(len, want.values()))


def test_recall_over_clusters_copies_and_noise(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(30, 16))
    vectors = np.concatenate([centres[rng.integers(0, 30, 1500)] + rng.normal(0, 0.4, (1500, 16)), rng.normal(size=(700, 16))])
    vectors = np.concatenate([vectors, np.repeat(vectors[:1], 800, axis=0)])[rng.permutation(3000)]
    ids = list(range(3000))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors)], "vec_id long, embedding array<double>")
    got = answers(vs.nearest_neighbours(df, F.col("vec_id") % 10 == 0, sample_rows=1500, sample_queries=100, tile_rows=300))
    want = plain_neighbours(ids, vectors, range(0, 3000, 10), 5)
    assert set(got) == set(want) and all(len(near) == 5 for near in got.values())
    assert share_found(got, want) >= 0.9


def test_best_bins_visits_every_leaf_once():
    points = vs.unit(np.random.default_rng(1).normal(size=(2000, 8)))
    tree, leaves = vs.fit(points, leaf_size=20, fan_out=4)
    own = vs.leaf_of(tree, points[:50])
    for point, leaf in zip(points[:50], own):
        order = list(vs.best_bins(tree, point))
        assert order[0] == leaf and sorted(order) == list(range(leaves))
    assert vs.visits_needed(tree, points[:50], [[leaf] for leaf in own], 1.0) == 1


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [1.0]), (3, [0.0, 1.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (None, [1.0, 1.0]), (9, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("rank", F.lit("clash"))
    got = vs.nearest_neighbours(df, F.lit(True))
    assert answers(got) == {0: [1, 2, 3], 1: [0, 2, 3], 2: [0, 1, 3], 3: [0, 1, 2]}
    assert vs.nearest_neighbours(df.limit(0), F.lit(True)).count() == 0
