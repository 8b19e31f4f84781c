"""URL filtering by rules and an exact host list held in a cascade of Bloom filters.

The first filter holds the listed hosts, the second those unlisted hosts of the corpus that the first wrongly lets
through, the third the listed ones that the second wrongly holds, and so on until none is left. A host of the corpus
is then classed without error by the first filter that lacks it, and no join is needed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import bloom
from tidemark.llm.common import stored, table

# (verdict, host, path): a rule holds for its host and all subdomains where the path starts with the rule's.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
# Words between dots and hyphens that put a host on the list.
LISTED_WORDS = ("ads", "adult", "bets", "casino", "pills", "porn", "spam")
MAX_FILTER_BYTES = 1 << 27
_AZ = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _AZ, _AZ.lower())


def path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty where there is no ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does."""
    chosen = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, name, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


class Cascade:
    """Exact membership for every key of the universe that it was built over."""

    def __init__(self, levels: list[bloom.BloomFilter]):
        self.levels = levels

    def contains(self, keys: np.ndarray) -> np.ndarray:
        listed, live = np.full(len(keys), len(self.levels) % 2 == 1), np.arange(len(keys))
        for i, level in enumerate(self.levels):
            held = level.contains(bloom.mixed(keys[live], i + 2))
            listed[live[~held]] = i % 2 == 1
            live = live[held]
        return listed


def build_cascade(universe: DataFrame, bits_per_key: int = bloom.BITS_PER_KEY) -> Cascade:
    """From distinct rows (key long, listed boolean) of the whole universe."""
    inside, outside, levels = universe.where("listed").select("key"), universe.where("NOT listed").select("key"), []
    while n := inside.count():
        salt = len(levels) + 2

        def salted(batches, salt=salt):
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array(bloom.mixed(batch.column(0).to_numpy(zero_copy_only=False), salt))], ["key"])

        level = bloom.build(inside.mapInArrow(salted, "key long"), n, bits_per_key)
        levels.append(level)

        def wrongly_held(batches, salt=salt, level=universe.sparkSession.sparkContext.broadcast(level)):
            for batch in batches:
                keys = batch.column(0).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays([pa.array(keys[level.value.contains(bloom.mixed(keys, salt))])], ["key"])

        inside, outside = stored(outside.mapInArrow(wrongly_held, "key long"), "wrongly-held-keys"), inside
    return Cascade(levels)


def listed_hosts(hosts: DataFrame, words=LISTED_WORDS) -> DataFrame:
    """Distinct (host, key, listed) of the column ``host``: listed if one of the words stands in it."""
    named = F.arrays_overlap(F.split("host", "[.-]"), F.array(*map(F.lit, words)))
    return hosts.select("host").distinct().select("host", F.xxhash64("host").alias("key"), named.alias("listed"))


def judge_urls(pages: DataFrame, rules=RULES, words=LISTED_WORDS, max_filter_bytes: int = MAX_FILTER_BYTES, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Per row of ``pages``: page_id, host, path, the ``rule`` that fits, ``verdict`` and whether the host is ``listed``.

    Without a rule, listed hosts are blocked and others allowed. A null url, or one without ``://``, has an empty
    host and path and is allowed. If the list outgrows ``max_filter_bytes``, hosts are joined with it instead.
    """
    split = pages.select(F.col(id_column).alias("page_id"), host(F.col(url_column)).alias("host"), path(F.col(url_column)).alias("path"))
    universe = stored(listed_hosts(split, words), "listed-hosts")
    n_listed = universe.where("listed").count()
    if bloom.size_in_bytes(n_listed) > max_filter_bytes:
        flagged = split.join(universe.select("host", "listed"), "host")
    else:
        cascade = pages.sparkSession.sparkContext.broadcast(build_cascade(universe))

        def held(keys: pa.Array) -> pa.Array:
            return pa.array(cascade.value.contains(keys.to_numpy(zero_copy_only=False)))

        flagged = split.withColumn("listed", F.arrow_udf(held, "boolean")(F.xxhash64("host")))
    ruled = flagged.withColumn("match", matched_rule(F.col("host"), F.col("path"), rules))
    own = F.when(F.col("listed"), "block").otherwise("allow")
    return ruled.select("page_id", "host", "path", "match.rule", F.coalesce("match.verdict", own).alias("verdict"), "listed")


def page_verdicts(spark, root: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return judge_urls(table(spark, root, "pages"))
