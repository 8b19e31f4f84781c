"""Near-duplicate documents by SimHash, with the pairs found through a generalised pigeonhole search.

Each text gets a 64-bit fingerprint. Its bits are dealt to parts so that correlated bits stand together, and
each part i gets a threshold t_i with sum(t_i) = max_distance - parts + 1. Two fingerprints within the maximum
distance then differ in at most t_i bits of some part i, so probing every part up to its own threshold misses no
link. Dynamic programming picks the thresholds that lead to the fewest probes and candidates, estimated from
the bit statistics of all fingerprints.

Equal fingerprints are merged before the search, and a task returns a spanning forest of the links it verifies,
never all pairs of a group, so large groups of copies cost no more than their rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from tidemark.llm.common import free_name, map_batches, per_text, stored, table

HASH_SEED = 42
BITS = 64
# Shingles turned into bits at once: bounds the memory of a very long text.
SHINGLE_BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text as a signed 64-bit integer; zero without words.

    Words are runs without white space, A-Z in lower case. A text shorter than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(width))))
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    hashes = map(xxh64_intdigest, shingles, repeat(HASH_SEED))
    for start in range(0, n, SHINGLE_BLOCK):
        block = np.fromiter(islice(hashes, SHINGLE_BLOCK), np.dtype("<u8"), min(SHINGLE_BLOCK, n - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


# -- choice of parts and thresholds ------------------------------------------------------------------------


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each two bits the number of fingerprints that have both set."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False)
            for start in range(0, len(values), SHINGLE_BLOCK):
                block = np.ascontiguousarray(values[start : start + SHINGLE_BLOCK])
                bits = np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
                both += bits.T @ bits
                n += len(block)
        cells = np.append(both.ravel(), n).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"cell": pa.array(range(len(cells)), pa.int32()), "n": pa.array(cells)})

    cells = map_batches(prints, count, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    flat = np.zeros(BITS * BITS + 1)
    for cell, n in cells:
        flat[cell] = n
    return int(flat[-1]), flat[:-1].reshape(BITS, BITS)


def correlations(n: int, both: np.ndarray) -> np.ndarray:
    """Absolute correlation of each two bits."""
    p = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    return np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)


def group_bits(correlation: np.ndarray, parts: int) -> list[list[int]]:
    """Deal the bits to equally wide parts, each grown from its strongest bit by the bits most correlated with it."""
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: sum(correlation[b, x] for x in free))]
        free.discard(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: max(correlation[b, x] for x in group)))
            free.discard(group[-1])
        groups.append(group)
    return groups


def distance_shares(group: list[int], n: int, both: np.ndarray, correlation: np.ndarray, most: int) -> np.ndarray:
    """Estimated share of fingerprint pairs at distance 0, 1, .. ``most`` within a part.

    The bits are taken as a tree in which each depends on the earlier bit it is most correlated with.
    """
    tables = {}
    for i, b in enumerate(group):
        a = max(group[:i], key=lambda x: correlation[x, b]) if i else b
        a1, b1, ab = both[a, a], both[b, b], both[a, b]
        joint = np.array([[n - a1 - b1 + ab, b1 - ab], [a1 - ab, ab]]) + 0.5
        tables[b] = (a, joint / joint.sum(axis=1, keepdims=True)) if i else (None, np.array([n - b1, b1]) + 0.5)
    # For both values (x, y) of a bit in two fingerprints: the distances below it in the tree.
    below = {b: np.pad(np.ones((2, 2, 1)), ((0, 0), (0, 0), (0, most))) for b in group}
    for b in reversed(group):
        own = below[b].copy()
        for x, y in ((0, 1), (1, 0)):
            own[x, y] = np.append(0, own[x, y, :-1])
        a, given = tables[b]
        if a is None:
            given = given / given.sum()
            return np.einsum("x,y,xyd->d", given, given, own)
        sent = np.einsum("ux,vy,xyd->uvd", given, given, own)
        below[a] = np.array([[np.convolve(below[a][u, v], sent[u, v])[: most + 1] for v in (0, 1)] for u in (0, 1)])
    raise ValueError("a part needs at least one bit")


def thresholds(groups: list[list[int]], shares: list[np.ndarray], n: int, max_distance: int) -> list[int]:
    """The threshold of each part, -1 to leave a part out, at the least estimated number of probes and candidates."""
    best = {0: (0.0, [])}
    for group, share in zip(groups, shares):
        options = {}
        for t in range(-1, max_distance + 1):
            probes = n * sum(math.comb(len(group), d) for d in range(t + 1))
            cost = probes + n * n * float(share[: t + 1].sum())
            for total, (so_far, chosen) in best.items():
                options.setdefault(total + t, []).append((so_far + cost, [*chosen, t]))
        best = {total: min(found) for total, found in options.items()}
    return best[max_distance - len(groups) + 1][1]


# -- search ------------------------------------------------------------------------------------------------


def _probe_masks(width: int, threshold: int) -> list[int]:
    """All ways to flip at most ``threshold`` of ``width`` bits; the first flips none."""
    masks, last = [0], [(0, 0)]
    for _ in range(threshold):
        last = [(mask | 1 << i, i + 1) for mask, start in last for i in range(start, width)]
        masks += [mask for mask, _ in last]
    return masks


def _bucket_rows(groups: list[list[int]], chosen: list[int]):
    """Rows (bucket, probe, print): each fingerprint once in its own bucket of a part, and once in each bucket it probes."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False)
            for part, (group, threshold) in enumerate(zip(groups, chosen)):
                if threshold < 0:
                    continue
                value = np.full(len(prints), part << 56, np.int64) if len(group) <= 56 else np.zeros(len(prints), np.int64)
                for i, bit in enumerate(group):
                    value |= ((prints >> bit) & 1) << i
                for mask in _probe_masks(len(group), threshold):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(value ^ mask), pa.array(np.full(len(prints), mask != 0)), pa.array(prints)], ["bucket", "probe", "print"]
                    )

    return rows


class _Forest:
    """Links found in one bucket: its members are searched by every row, and joined into trees as links appear."""

    def __init__(self, max_distance: int):
        self.key, self.max_distance, self.members, self.trees = None, max_distance, np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, key, members: np.ndarray, probes: np.ndarray) -> list[tuple[int, int]]:
        links = []
        if key != self.key:
            self.key, self.members, self.trees = key, members[:0], np.zeros(0, np.int64)
        old = len(self.members)
        self.members = np.concatenate([self.members, members])
        self.trees = np.concatenate([self.trees, np.arange(old, len(self.members))])
        for i, row in enumerate([*members, *probes]):
            upto = old + i if i < len(members) else len(self.members)
            near = np.flatnonzero(np.bitwise_count((self.members[:upto] ^ row).view(np.uint64)) <= self.max_distance)
            if len(near):
                trees = np.unique(self.trees[near])
                links += [(int(row), int(self.members[t])) for t in trees]
                self.trees[np.isin(self.trees, trees)] = trees[0]
                if i < len(members):
                    self.trees[upto] = trees[0]
        return links


def _links_in_buckets(max_distance: int):
    """Verify rows sorted by bucket, members before probes; returns a spanning forest of each bucket's links."""

    def links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forest = _Forest(max_distance)
        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, tile, probe, prints = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            starts = np.flatnonzero(np.append(True, (bucket[1:] != bucket[:-1]) | (tile[1:] != tile[:-1])))
            ends = np.append(starts[1:], len(bucket))
            # A bucket of one row, or of probes alone, has no link. The first may go on from the last batch, and
            # the last into the next.
            useful = (ends - starts > 1) & ~probe[starts]
            useful[[0, -1]] = True
            found = []
            for a, b in zip(starts[useful], ends[useful]):
                members = b - a - int(probe[a:b].sum())
                found += forest.add((bucket[a], tile[a]), prints[a : a + members], prints[a + members : b])
            if found:
                yield pa.RecordBatch.from_pydict(dict(zip(("a", "b"), map(pa.array, zip(*found)))))

    return links


def link_fingerprints(prints: DataFrame, max_distance: int = 3, parts: int = 2, tile_rows: int = 20_000) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints of ``prints`` at most ``max_distance`` bits apart.

    A bucket with more than ``tile_rows`` members is dealt to several tiles, each searched by all rows that
    probe the bucket, so no task has to hold a large bucket. The result is a subset of the links with the same
    connected components as all of them.
    """
    n, both = bit_statistics(prints)
    correlation = correlations(n, both)
    groups = group_bits(correlation, parts)
    shares = [distance_shares(g, n, both, correlation, max_distance) for g in groups]
    chosen = thresholds(groups, shares, n, max_distance)

    rows = map_batches(prints, _bucket_rows(groups, chosen), "bucket long, probe boolean, print long")
    own = map_batches(prints, _bucket_rows(groups, [min(t, 0) for t in chosen]), "bucket long, probe boolean, print long")
    large = own.groupBy("bucket").count().where(F.col("count") > tile_rows)
    large = large.select("bucket", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
    home = F.pmod(F.xxhash64("print"), F.coalesce("tiles", F.lit(1))).cast("int")
    # A member lies in one tile and, where there are more, probes the others.
    tiled = rows.join(large, "bucket", "left").select(
        "bucket",
        F.explode(F.when(F.col("tiles") > 1, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(F.lit(0)))).alias("tile"),
        (F.col("probe")).alias("visits"),
        "print",
        home.alias("home"),
    )
    tiled = tiled.select("bucket", "tile", (F.col("visits") | (F.col("tile") != F.col("home"))).alias("probe"), "print")
    dealt = tiled.repartition("bucket", "tile").sortWithinPartitions("bucket", "tile", "probe")
    return map_batches(dealt, _links_in_buckets(max_distance), "a long, b long")


def connected_components(links: DataFrame, purpose: str = "components") -> DataFrame:
    """(node, root) for every node of the links (a, b); the root is the smallest node of its component.

    Alternates the large-star and small-star steps: each points the neighbours of a node at the smallest of
    them, and the links shrink to one star per component in a few steps.
    """

    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), purpose)
    seen = None
    while True:
        both_ways = edges.union(edges.select("b", "a"))
        least = both_ways.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        large = both_ways.where("b > a").join(least, F.col("a") == F.col("node")).select(
            F.col("b").alias("a"), F.least("node", "least").alias("b")
        ).distinct()
        least = large.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        small = large.join(least, F.col("a") == F.col("node"))
        small = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = stored(small.union(least).distinct(), purpose)
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen:
            roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        seen = state


def fingerprint_components(signed: DataFrame, max_distance: int = 3, parts: int = 2) -> DataFrame:
    """(fingerprint, component_id) for rows (id, fingerprint): the smallest id linked to the fingerprint."""
    prints = stored(signed.groupBy("fingerprint").agg(F.min("id").alias("least_id")), "distinct-fingerprints")
    roots = connected_components(link_fingerprints(prints.select("fingerprint"), max_distance, parts))
    rooted = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("root", "fingerprint").alias("root")
    )
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    return stored(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, parts: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its ``fingerprint`` (long) and ``component_id``, the smallest id it is linked to.

    Links join fingerprints at most ``max_distance`` bits apart, and components follow links over any number of
    steps. Null and wordless texts have fingerprint zero and link like any other. Rows with a null id take part;
    a component in which all ids are null has a null ``component_id``. Repeated rows are all returned.
    """
    sign = per_text(lambda text: fingerprint(text, shingle), T.LongType())
    signed = stored(docs.select(F.col(id_column).alias("id"), sign(F.col(text_column)).alias("fingerprint")), "fingerprints")
    components = fingerprint_components(signed, max_distance, parts)
    return signed.join(components, "fingerprint").select(F.col("id").alias("doc_id"), "fingerprint", "component_id")


def keep_one_of_each(
    docs: DataFrame, shingle: int = 3, max_distance: int = 3, parts: int = 2, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, all columns unchanged.

    The row with the smallest id stays; rows with null ids come last, and repeated ids count in reading order.
    """
    row, print_, kept = free_name(docs, "row"), free_name(docs, "fingerprint"), free_name(docs, "kept_row")
    sign = per_text(lambda text: fingerprint(text, shingle), T.LongType())
    signed = stored(docs.withColumns({print_: sign(F.col(text_column)), row: F.monotonically_increasing_id()}), "signed-documents")
    order = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.col(row).alias("row"))
    components = fingerprint_components(signed.select(order.alias("id"), F.col(print_).alias("fingerprint")), max_distance, parts)
    first = components.select(F.col("component_id.row").alias(kept)).distinct()
    return signed.join(first, F.col(row) == F.col(kept), "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_components(spark, root: str) -> DataFrame:
    """Near-duplicate components of all ``documents``: doc_id, fingerprint in 16 hexadecimal digits, component_id."""
    groups = near_duplicates(table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
