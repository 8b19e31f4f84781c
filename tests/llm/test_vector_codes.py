"""Codebooks and codes against a plain version, and the access tree against a full comparison."""

import numpy as np
import pytest

from tidemark.llm import gnat, vector_codes


@pytest.mark.parametrize("spread, n, width", [(3, 64, 4), (40, 64, 4), (1_000_000, 200, 3), (1, 50, 1), (9, 1, 2)])
def test_tree_finds_the_nearest_point_and_the_lowest_of_ties(spread, n, width):
    rng = np.random.default_rng(7)
    points = rng.integers(-spread, spread + 1, (n, width))
    queries = np.concatenate([rng.integers(-2 * spread, 2 * spread + 1, (3000, width)), points])
    squares = ((queries[:, None] - points) ** 2).sum(axis=2)
    found, best = gnat.search(gnat.build(points), queries)
    assert (found == squares.argmin(axis=1)).all() and (best == squares.min(axis=1)).all()


def plain_codes(vectors, parts, entries, rounds):
    """Codes, errors and codebooks for vectors in order of their ids."""
    width = len(vectors[0]) // parts
    rows = [[[int(np.floor(256 * x)) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[row[p] for row in rows[:entries]] for p in range(parts)]

    def nearest(part, p):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(books[p]))

    for _ in range(rounds):
        homes = [[nearest(row[p], p)[1] for row in rows] for p in range(parts)]
        for p in range(parts):
            for i in set(homes[p]):
                own = [row[p] for row, home in zip(rows, homes[p]) if home == i]
                books[p][i] = [sum(x) // len(own) for x in zip(*own)]
    found = [[nearest(row[p], p) for p in range(parts)] for row in rows]
    return [bytes(i for _, i in f) for f in found], [sum(d for d, _ in f) for f in found], books


def test_codes_match_the_plain_version(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.3, (300, 12)).round(2).tolist()
    vectors[40:60] = [vectors[1]] * 20
    unusable = [None, [None] + [0.1] * 11, [float("nan")] * 12, [float("inf")] * 12]
    rows = [(i, v, "x") for i, v in enumerate(vectors)] + [(-1 - i, v, "x") for i, v in enumerate(unusable)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, Code string").repartition(5)
    books = vector_codes.learn_codebooks(df, parts=4, entries=10, rounds=2)
    codes, errors, plain_books = plain_codes(vectors, 4, 10, 2)
    assert books.tolist() == plain_books
    got = {r.vec_id: (bytes(r.code), r.error) for r in vector_codes.encode(df, books).collect()}
    assert got == {i: (c, e) for i, (c, e) in enumerate(zip(codes, errors))}
    near = np.linalg.norm(vector_codes.decode(codes[0], books) - vectors[0])
    assert abs(near - np.sqrt(errors[0]) / 256) < 0.02


def test_few_rows_and_uneven_vectors(spark):
    rows = [(2, [0.5]), (1, [0.25, 1e30, 3.0]), (1, []), (None, [1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    books = vector_codes.learn_codebooks(df, parts=2)
    assert books.shape == (2, 4, 2)
    assert [r.error for r in vector_codes.encode(df, books).collect()] == [0, 0, 0, 0]
    none = df.limit(0)
    assert vector_codes.encode(none, vector_codes.learn_codebooks(none)).count() == 0
