"""The corpus pipeline: from raw documents to packed training sequences.

``STAGES`` are applied in order; each works on all rows that the one before kept, read back from the shared
folder, and all but the last return the columns of ``documents``. ``run`` applies them to a folder of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, packing, pii, quality_rules, simhash
from tidemark.llm.common import stored, table
from tidemark.session import configure


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the base rule or the list learned from ``labels`` rejects."""
    return quality_rules.keep_good(docs, table(spark, root, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of ``benchmark`` out of the texts."""
    return decontamination.remove_benchmark_text(docs, table(spark, root, "benchmark"))


def without_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return pii.redact(docs)


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_copies),
    ("benchmark text", without_benchmark_text),
    ("personal data", without_personal_data),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Packed sequences of the ``documents`` below ``root``."""
    configure(spark)
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
