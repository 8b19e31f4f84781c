"""Nearest neighbours by cosine through a hierarchical k-means tree, searched best bin first.

The tree is fitted on a bounded sample; its leaves divide all vectors. A query walks down to its own leaf and keeps the branches
that it passed in a priority queue, nearest centre first, so leaves come in order of promise. How many leaves a query visits
is calibrated: for a sample of the queries the true neighbours are found among all vectors, and visits are widened until
the wanted share of them lies in visited leaves.

Leaves are stored in buckets of neighbouring leaves. A bucket is searched by a stream of queries against a bounded
number of vectors, and larger ones are dealt to several tiles. Equal vectors are kept once, with their smallest ids.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.common import map_batches, stored, table
from tidemark.llm.vectors import is_finite, matrix, widest

# Queries compared with a tile at once: bounds the memory of a task.
QUERY_BLOCK = 256


# -- the tree ----------------------------------------------------------------------------------------------


@dataclass
class Tree:
    """Centres of the branches of a node, one subtree for each; a node without branches is a leaf with a number."""

    leaf: int = -1
    centres: np.ndarray | None = None
    branches: list[Tree] = field(default_factory=list)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Vectors of length one in the same directions; zero vectors stay."""
    largest = np.abs(vectors).max(axis=1, keepdims=True, initial=0)
    scaled = vectors / np.where(largest > 0, largest, 1)
    length = np.linalg.norm(scaled, axis=1, keepdims=True)
    return scaled / np.where(length > 0, length, 1)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """Directions of ``k`` or fewer clusters of unit vectors, and the cluster of each vector."""
    centres = points[rng.choice(len(points), k, replace=False)]
    for _ in range(rounds):
        home = np.argmax(points @ centres.T, axis=1)
        used = np.unique(home)
        centres = unit(np.stack([points[home == j].sum(axis=0) for j in used]))
    return centres, np.argmax(points @ centres.T, axis=1)


def fit(points: np.ndarray, leaf_size: int = 100, fan_out: int = 16, seed: int = 1) -> tuple[Tree, int]:
    """A tree over unit vectors and its number of leaves, numbered so that leaves of one branch follow each other."""
    rng, leaves = np.random.default_rng(seed), itertools.count()

    def grow(own: np.ndarray) -> Tree:
        if len(own) > leaf_size:
            centres, home = k_means(own, min(fan_out, -(-len(own) // leaf_size)), rng)
            sizes = np.bincount(home, minlength=len(centres))
            if sizes.max() < len(own):
                used = np.flatnonzero(sizes)
                return Tree(-1, centres[used], [grow(own[home == j]) for j in used])
        return Tree(next(leaves))

    root = grow(points)
    return root, next(leaves)


def leaf_of(tree: Tree, points: np.ndarray) -> np.ndarray:
    """The leaf of each unit vector, following the nearest centre."""
    found = np.empty(len(points), np.int32)

    def descend(node: Tree, rows: np.ndarray) -> None:
        if not node.branches:
            found[rows] = node.leaf
            return
        home = np.argmax(points[rows] @ node.centres.T, axis=1)
        for j, branch in enumerate(node.branches):
            if (home == j).any():
                descend(branch, rows[home == j])

    descend(tree, np.arange(len(points)))
    return found


def best_bins(tree: Tree, query: np.ndarray) -> Iterator[int]:
    """All leaves, most promising first: each next one is reached from the nearest centre not yet followed."""
    order = itertools.count()
    queue = [(0.0, next(order), tree)]
    while queue:
        _, _, node = heapq.heappop(queue)
        while node.branches:
            near = node.centres @ query
            best = int(near.argmax())
            for j, branch in enumerate(node.branches):
                if j != best:
                    heapq.heappush(queue, (-near[j], next(order), branch))
            node = node.branches[best]
        yield node.leaf


def visits_needed(tree: Tree, queries: np.ndarray, wanted: list[list[int]], recall: float) -> int:
    """The smallest number of leaves to visit so that a share ``recall`` of the ``wanted`` leaves (one for each true neighbour) is reached."""
    ranks = []
    for query, leaves in zip(queries, wanted):
        missing, rank = set(leaves), {}
        for place, leaf in enumerate(best_bins(tree, query), 1):
            if not missing:
                break
            if leaf in missing:
                missing.discard(leaf)
                rank[leaf] = place
        ranks += [rank[leaf] for leaf in leaves]
    return sorted(ranks)[min(len(ranks) - 1, int(np.ceil(recall * len(ranks))) - 1)] if ranks else 1


# -- search ------------------------------------------------------------------------------------------------


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision, the same for equal rows anywhere."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def best_pairs(queries: np.ndarray, members: np.ndarray, keep: int, allowed: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """(query row, member row, cosine) of each query's ``keep`` nearest members, and of any as near as the last."""
    near = unit(queries) @ unit(members).T
    if allowed is not None:
        near[~allowed] = -2
    last = np.partition(near, -keep, axis=1)[:, -keep] if near.shape[1] > keep else np.full(len(near), -1.5)
    rows, columns = np.nonzero(near >= np.maximum(last - 1e-12, -1.5)[:, None])
    return rows, columns, cosines(queries[rows], members[columns])


def _is_usable(vector: Column) -> Column:
    return is_finite(vector) & F.exists(vector, lambda x: x != 0)


def _distinct(df: DataFrame, id_: str, vector: str, keep: int) -> DataFrame:
    """(ids, vector): each different vector once, with its ``keep`` smallest ids."""
    rank = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    rows = df.select(F.col(id_).alias("id"), F.col(vector).alias("vector")).where(F.col("id").isNotNull() & _is_usable(F.col("vector")))
    few = rows.withColumn("rank", rank).where(F.col("rank") <= keep)
    return few.groupBy("vector").agg(F.sort_array(F.collect_set("id")).alias("ids")).select("ids", "vector")


def _true_leaves(index: DataFrame, queries: np.ndarray, keep: int, width: int) -> list[list[int]]:
    """The leaves of each query's ``keep`` nearest other vectors, from a comparison with all vectors."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                members = matrix(batch.column("vector"), width)
                rows, columns, near = best_pairs(queries, members, keep + 1)
                leaves = batch.column("leaf").take(pa.array(columns))
                other = (queries[rows] != members[columns]).any(axis=1)
                found = pa.RecordBatch.from_arrays([pa.array(rows), leaves, pa.array(near)], ["query", "leaf", "near"])
                yield found.filter(pa.array(other))

    pairs = map_batches(index.select("leaf", "vector"), compare, "query long, leaf int, near double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "leaf"))
    wanted: list[list[int]] = [[] for _ in queries]
    for query, leaf in pairs.withColumn("place", place).where(F.col("place") <= keep).select("query", "leaf").collect():
        wanted[query].append(leaf)
    return wanted


def _search_tiles(width: int, keep: int):
    """Search rows sorted by tile, members before queries: members are held, queries pass by."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, held, members, leaves, ids = None, [], None, None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            tiles = batch.column("tile").to_numpy()
            visits = batch.column("visits")
            cuts = np.flatnonzero(np.diff(tiles)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(tiles)]):
                if tiles[start] != tile:
                    tile, held, members = tiles[start], [], None
                part = batch.slice(start, end - start)
                own = pc.is_null(visits.slice(start, end - start))
                if pc.any(own).as_py():
                    held.append(part.filter(own))
                asking = part.filter(pc.invert(own))
                if not asking.num_rows or not held:
                    continue
                if members is None:
                    kept = pa.Table.from_batches(held).combine_chunks()
                    members = matrix(kept["vector"].combine_chunks(), width)
                    leaves, ids = kept["leaf"].to_numpy(), kept["ids"].combine_chunks()
                for at in range(0, asking.num_rows, QUERY_BLOCK):
                    block = asking.slice(at, QUERY_BLOCK)
                    allowed = np.stack([np.isin(leaves, v) for v in block.column("visits").to_pylist()])
                    rows, columns, near = best_pairs(matrix(block.column("vector"), width), members, keep, allowed)
                    yield pa.RecordBatch.from_arrays(
                        [block.column("ids").take(pa.array(rows)), ids.take(pa.array(columns)), pa.array(near)], ["query", "ids", "near"]
                    )

    return search


def nearest_neighbours(
    df: DataFrame,
    is_query: Column,
    k: int = 5,
    recall: float = 0.97,
    sample_rows: int = 50_000,
    sample_queries: int = 200,
    tile_rows: int = 4096,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors of ``df`` found nearest to each row for which ``is_query`` holds.

    ``score`` is the cosine; equal ones go to the smaller id. A row is never its own neighbour, and with fewer other rows all
    are returned. Rows with a null id, and vectors that are null, zero or hold null or non-finite components, take no part.
    Shorter vectors are filled with zeros. Repeated rows count once; an id with several vectors asks with each of them.

    The tree is fitted on about ``sample_rows`` vectors and calibrated on about ``sample_queries`` queries; every vector is indexed.
    """
    spark = df.sparkSession
    distinct = stored(_distinct(df, id_column, vector_column, k + 1), "distinct-vectors")
    asked = df.where(is_query).select(F.col(id_column).alias("query_id"), F.col(vector_column).alias("vector"))
    asked = asked.where(F.col("query_id").isNotNull() & _is_usable(F.col("vector"))).distinct()
    asking = stored(distinct.join(asked.select("vector").distinct(), "vector", "left_semi").select("ids", "vector"), "query-vectors")
    total, width = distinct.count(), widest(distinct, "vector")

    sample = _hashed_sample(distinct, sample_rows, total, width)
    tree, leaves = fit(unit(sample))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(tree, unit(matrix(batch.column("vector"), width)))
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", "ids", "vector"])

    index = stored(map_batches(distinct, place, "leaf int, " + _fields(distinct)), "vector-index")
    trial = _hashed_sample(asking, sample_queries, asking.count(), width)
    visits = visits_needed(tree, unit(trial), _true_leaves(index, trial, k, width), recall)

    # Buckets of neighbouring leaves with about tile_rows vectors; their number is at most that of the leaves.
    sizes = np.zeros(leaves, np.int64)
    for leaf, n in index.groupBy("leaf").count().collect():
        sizes[leaf] = n
    bucket = np.maximum(np.cumsum(sizes) - 1, 0) // tile_rows
    tiles = {int(b): -(-int(sizes[bucket == b].sum()) // tile_rows) for b in np.unique(bucket)}
    first_tile = dict(zip(tiles, np.cumsum([0, *tiles.values()]).tolist()))

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = batch.column("leaf").to_numpy()
            spread = batch.column("spread").to_numpy()
            home = [first_tile[b] + s % tiles[b] for b, s in zip(bucket[leaf].tolist(), spread.tolist())]
            none = pa.nulls(len(home), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([pa.array(home, pa.int64()), none, *batch.columns[:3]], ["tile", "visits", "leaf", "ids", "vector"])

    def route(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, tile, visited = [], [], []
            for row, query in enumerate(unit(matrix(batch.column("vector"), width))):
                by_bucket: dict[int, list[int]] = {}
                for leaf in itertools.islice(best_bins(tree, query), visits):
                    by_bucket.setdefault(int(bucket[leaf]), []).append(leaf)
                for b, own in by_bucket.items():
                    for t in range(tiles[b]):
                        rows.append(row)
                        tile.append(first_tile[b] + t)
                        visited.append(own)
            asked_here = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(tile, pa.int64()), pa.array(visited, pa.list_(pa.int32())), pa.nulls(len(rows), pa.int32()), *asked_here.columns],
                ["tile", "visits", "leaf", "ids", "vector"],
            )

    row = "tile long, visits array<int>, leaf int, " + _fields(distinct)
    dealt = map_batches(index.withColumn("spread", F.pmod(F.xxhash64("vector"), F.lit(1 << 30))), deal, row)
    both = dealt.union(map_batches(asking, route, row)).repartition(max(1, sum(tiles.values())), "tile")
    ordered = both.sortWithinPartitions("tile", F.col("visits").isNotNull())
    id_type = distinct.schema["ids"].dataType.elementType.simpleString()
    found = map_batches(ordered, _search_tiles(width, k + 1), f"query array<{id_type}>, ids array<{id_type}>, near double")

    # A different vector is known by its smallest id. Each keeps its k + 1 nearest ids, one of which may be the query's own.
    pairs = found.select(F.col("query")[0].alias("known_by"), F.explode("ids").alias("vec_id"), F.col("near").alias("score"))
    nearest_first = Window.partitionBy("known_by").orderBy(F.desc("score"), "vec_id")
    pairs = pairs.withColumn("place", F.row_number().over(nearest_first)).where(F.col("place") <= k + 1)
    rows = asked.join(asking.select("vector", F.col("ids")[0].alias("known_by")), "vector").drop("vector")
    others = rows.join(pairs, "known_by").where("vec_id != query_id")
    rank = F.row_number().over(Window.partitionBy("query_id", "known_by").orderBy(F.desc("score"), "vec_id"))
    return others.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _fields(distinct: DataFrame) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)


def _hashed_sample(distinct: DataFrame, rows: int, total: int, width: int) -> np.ndarray:
    """About ``rows`` of ``total`` different vectors, chosen by their hash, so that a repeated run picks the same."""
    share = min(1.0, rows / max(total, 1))
    chosen = distinct.where(F.pmod(F.xxhash64("vector", F.lit("sample")), F.lit(1 << 30)) < int(share * (1 << 30)))
    vectors = chosen.select("vector").toArrow().column(0)
    return matrix(vectors.combine_chunks(), width) if len(vectors) else np.zeros((0, width))


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest of all ``embeddings`` for each row whose vec_id is divisible by 50."""
    return nearest_neighbours(table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)
