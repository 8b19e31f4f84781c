"""Personal data against plain patterns; all addresses, numbers and secrets here are made up for the test."""

import random
import re

import pytest
from pyspark.sql import functions as F

from tidemark.llm import pii


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        v = int(d) * (1 + i % 2)
        total += v - 9 * (v > 9)
    return total % 10 == 0


def plain_spans(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, valid in rules for m in re.finditer(pattern, text or "") if valid(m)]


def made_up(seed=2):
    rng = random.Random(seed)
    parts = ["a.b@c.de", "x@y", "a@b-.c_d@e.f", "q%w@e.r.t.", "1.2.3.4", "1.2.3.4.5.6.7.8", "256.1.1.1", "0001.02.3.255", "+1 (202) 555-0100",
             "+12", "4111 1111 1111 1111", "4111-1111-1111-1112", "4111111111111111", "5", " - ", "é", "\U0001f600", "+", "@", ".", "12 ", "\n", "+49.30.1234567.."]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 9))) for _ in range(400)]
    return texts + [None, "", "1" * 50_000, "a" * 50_000, "9 " * 30_000 + "x@y.zz", "%" * 9000 + "@a.b"]


def test_base_spans_match_plain_patterns(spark):
    texts = made_up()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in docs.select("doc_id", pii.base_spans(F.coalesce("text", F.lit(""))).alias("spans")).collect()}
    for i, text in enumerate(texts):
        assert got[i] == plain_spans(text), text


def test_trees_add_secrets_and_leave_plain_text_alone(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        extra = [f"+1 (202) 555-{i:04d}", f"password={rng.getrandbits(60):x}a1", f"page {rng.randint(1000, 99999)} here", "colour: green", "plain"][i % 5]
        rows.append((i, f"some words {extra} and more", "kept"))
    docs = spark.createDataFrame(rows + [(None, None, None), (900, "", "")], "doc_id long, text string, base string")
    spans = {r.doc_id: [tuple(s) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    assert all([s[0] for s in spans[i]] == ["secret"] for i in range(1, 600, 5))
    assert all(spans[i] == [] for i in range(600) if i % 5 > 1) and spans[900] == []
    cut = pii.redact(docs)
    assert cut.columns == docs.columns
    texts = {r.doc_id: r.text for r in cut.collect()}
    assert texts[0] == "some words [PHONE] and more" and texts[1] == "some words [SECRET] and more"
    assert texts[3] == rows[3][1] and texts[None] is None and texts[900] == ""
    assert pii.redact(docs.limit(0)).count() == 0


def test_overlapping_spans_are_replaced_as_one(spark):
    row = spark.range(1).select(F.lit("ab 1234 cd").alias("t"), F.expr("array(named_struct('kind','b','start',5L,'end',8L), named_struct('kind','a','start',3L,'end',7L))").alias("s"))
    assert row.select(pii.without_spans(F.col("t"), F.col("s"))).first()[0] == "ab [A]cd"


def test_secrets_are_found_among_many_numbers(spark):
    """One secret alone, and a few among thousands of numbers of all forms; all made up for the test."""
    alone = spark.createDataFrame([(1, "my password=abc123 here")], "doc_id long, text string")
    assert pii.redact(alone).first().text == "my [SECRET] here"
    rng = random.Random(6)
    texts = ["see " + "".join(rng.choice(["1", "22", "3 ", "4-", "5."]) for _ in range(rng.randint(3, 7))) + "7 ok" for _ in range(3000)]
    texts += [f"token={'a1' * i}" for i in range(3, 11)] + ["colour: green"] * 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spotted = docs.select(pii.base_spans(F.col("text")).alias("base"), pii.candidates(F.col("text")).alias("proposed"))
    assert "secret" in pii.learn_spans(spotted).thresholds


@pytest.mark.parametrize("operator", [pii.find_personal_data, pii.redact])
def test_trees_and_thresholds_are_learned_from_all_proposals(spark, monkeypatch, operator):
    """Thousands of secrets that all differ in their form; made up for the test."""
    texts = [f"token={'a' * i}{'1' * j}" for i in range(4, 80) for j in range(1, 77)] + ["colour: green"] * 3
    fit, threshold_at, fitted, weighed = pii.GBTClassifier.fit, pii.threshold_at, [], []
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda self, frame: fitted.append(frame.count()) or fit(self, frame))
    monkeypatch.setattr(pii, "threshold_at", lambda scored, precision: weighed.append(sum(r[2] for r in scored)) or threshold_at(scored, precision))
    operator(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert fitted == [len(set(texts))] and sum(weighed) == len(texts)
