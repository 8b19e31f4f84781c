"""Severity on held-out texts; words and labels are made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm import toxicity


def test_held_out_texts_are_graded(spark):
    rng = random.Random(5)
    plain, harsh = [f"w{i}" for i in range(300)], ["bleh", "gah", "ugh", "pfui"]
    rows = []
    for i in range(1500):
        toxic = i % 5 == 0
        words = rng.choices(plain, k=60) + (rng.sample(harsh, rng.choice([1, 2, 4])) if toxic else [])
        rng.shuffle(words)
        rows.append((i, ", ".join(words).title(), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(None, None, "x"), (9000, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows[:1000]] + [(None, 1), (3, None), (3, 0)], "doc_id long, toxic int")
    model = toxicity.learn(docs, labels)
    assert list(model.thresholds) == sorted(model.thresholds) and len(model.thresholds) == 2
    got = {r.doc_id: r.s for r in docs.select("doc_id", toxicity.severity(F.col("text"), model).alias("s")).collect()}
    assert all(got[i].toxic == bool(t) for i, _, t in rows[1000:])
    assert not got[None].toxic and not got[9000].toxic
    by_words = [np.mean([got[i].severity for i, t, _ in rows[1000:] if sum(h.title() in t for h in harsh) == n]) for n in (0, 1, 2, 4)]
    assert by_words == sorted(by_words) and by_words[0] < 0.2 and by_words[3] > 1.5
    none = toxicity.learn(docs, labels.limit(0))
    assert not docs.select(toxicity.severity(F.col("text"), none).alias("s")).where("s.toxic").count()


def test_cutoff_separates_what_can_be_separated():
    chances, toxic = np.array([0.1, 0.4, 0.02, 0.1, 0.3]), np.array([False, True, False, False, True])
    assert toxicity.best_cutoff(chances, toxic) == pytest.approx(0.2)
    # Equal chances can't be cut apart.
    assert toxicity.best_cutoff(np.full(3, 0.3), np.array([True, False, False])) == pytest.approx(0.15)
