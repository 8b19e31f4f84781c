"""Exact word scores against plain counts, and the model's gain on held-out texts with order, made up for the test."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from tidemark.llm import language_model


def test_scores(spark):
    rng = random.Random(3)
    follows = {f"w{i}": [f"w{rng.randrange(200)}" for _ in range(3)] for i in range(200)}
    texts = []
    for _ in range(300):
        words = [f"w{rng.randrange(200)}"]
        for _ in range(rng.randint(0, 80)):
            words.append(rng.choice(follows[words[-1]]))
        texts.append(rng.choice([" ", "\n"]).join(words + [f"Rare{rng.randrange(900)}"]))
    texts += [None, "", "É only here", texts[0]]
    docs = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)], "doc_id long, text string, score double")
    tokens = [(t or "").lower().split() + ["\n"] for t in texts]
    counts = Counter(w for i, t in enumerate(tokens) if i % 4 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    for frequent in (1 << 20, 50):
        rows = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 4 != 0, frequent_words=frequent).collect()}
        assert len(rows) == len(texts)
        for i, own in enumerate(tokens):
            base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in own)
            assert (rows[i].n_tokens, rows[i].n_known, rows[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
            assert math.isclose(rows[i].base_score, base, rel_tol=1e-9, abs_tol=1e-9)
        held_out = [rows[i] for i in range(0, 300, 4)]
        assert sum(r.score for r in held_out) > 0.85 * sum(r.base_score for r in held_out)
    assert language_model.score_texts(docs.limit(0), F.lit(True)).count() == 0
    assert language_model.score_texts(docs, F.lit(True), max_filter_bytes=100).count() == len(texts)


def once_seen():
    """Training texts whose pairs are mostly seen once, the same texts again, and their words in another order; all made up for the test."""
    rng = random.Random(5)
    texts = [" ".join(rng.sample([f"w{i}" for i in range(400)], 40)) for _ in range(60)]
    return texts + texts + [" ".join(rng.sample(t.split(), 40)) for t in texts]


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame(list(enumerate(once_seen())), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 60).collect()}
    assert all(scores[i + 60] > scores[i + 120] + 5 for i in range(60))


def test_scores_are_the_same_however_the_filter_is_cut(spark):
    docs = spark.createDataFrame(list(enumerate(once_seen())), "doc_id long, text string")
    whole, cut = ({r.doc_id: r.score for r in language_model.score_texts(docs, F.col("doc_id") < 60, max_filter_bytes=n).collect()} for n in (1 << 26, 5000))
    assert whole == cut
