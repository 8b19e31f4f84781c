"""Counts against plain definitions, and learned rules on held-out rows, all made up for the test."""

import random
import re

from pyspark.sql import functions as F

from tidemark.llm import quality_rules


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(x in lines[:i] for i, x in enumerate(lines)),
        len(inside),
    )


def made_up(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choices("abcdefghé", k=rng.randint(1, 9))) for _ in range(rng.randint(55, 90))]
        low = rng.random() < 0.3
        if low:
            words = [w + "#*" for w in words] if rng.random() < 0.5 else [w.upper() + "!" for w in words]
        rows.append((i, " ".join(words), int(not low)))
    return rows


def test_counts_match_definitions():
    for text in ["", " \n ", "a b c a b c a", "x\nx\n x\ny # <b>\n\nx", "a a a a a\r\na\x0ba", "é é \U0001f600 %", "one"]:
        assert tuple(quality_rules.text_counts(text.encode())[c] for c in quality_rules.COUNTS[:5]) == plain_counts(text)


def test_learned_list_separates_held_out_rows(spark):
    rows = made_up(900, 1)
    odd = [(None, None, None), (5000, "", None), (5001, "a b " * 40, None), (5001, "a b " * 40, None)]
    docs = spark.createDataFrame([(i, t, 1) for i, t, _ in rows + odd], "doc_id long, text string, counts int")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:600]] + [(None, 0), (5, None), (7, rows[7][2])], "doc_id long, quality int")
    judged = {r.doc_id: r for r in quality_rules.judge(docs, labels).collect()}
    right = [judged[i].kept == bool(q) for i, _, q in rows[600:]]
    assert sum(right) > 0.97 * len(right)
    assert judged[5001].base_failed and judged[None].base_failed and not judged[5000].kept
    kept = quality_rules.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in judged.items() if r.kept}
    assert {r.doc_id for r in quality_rules.judge(docs, labels.limit(0)).where("kept").collect()} >= {r[0] for r in rows}
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def test_rules_are_learned_from_all_labelled_texts(spark):
    """Of 60,000 labelled texts, only the 15 with symbols are of low quality; all counts are made up for the test."""
    made = {"n_words": F.col("id") % 50 + 60, "word_chars": F.col("id") % 70 + 300, "n_symbols": F.when(F.col("id") % 4000 == 7, 9).otherwise(0)}
    counted = spark.range(60_000).select(F.col("id").alias("doc_id"), *[made.get(c, F.lit(5)).cast("long").alias(c) for c in quality_rules.COUNTS])
    labels = counted.select("doc_id", (F.col("n_symbols") == 0).cast("int").alias("quality"))
    rules = quality_rules.rules_from_labels(counted, labels)
    rejected = counted.where(quality_rules.first_rule(rules).isNotNull())
    assert {r.n_symbols for r in rejected.collect()} == {9} and rejected.count() == 15
