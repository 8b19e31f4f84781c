"""Spelling variants against brute force over words made up for the test."""

import random
from collections import Counter

from tidemark.llm import spelling


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_variants(counts, dominance=5):
    rows = {}
    for word, n in counts.items():
        near = [(-m, other) for other, m in counts.items() if one_edit(word, other)]
        top = min(near, default=None)
        form = top[1] if top and -top[0] >= dominance * n else None
        rows[word] = (form, n, len(near), -top[0] if form else None)
    roots = {}
    for word in rows:
        root = word
        while rows[root][0]:
            root = rows[root][0]
        roots[word] = root
    return {w: (form, roots[w], n, near, form_n) for w, (form, n, near, form_n) in rows.items()}


def found(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


def test_variants_match_brute_force(spark):
    rng = random.Random(3)
    words = {"".join(rng.choices("abé", k=rng.choice([3, 4, 5]))) for _ in range(150)} | {"aaaa", "aaaaa", "aaaaaa"}
    counts = {w: rng.choice([1, 1, 2, 5, 5, 30, 150, 900]) for w in sorted(words)}
    given = spark.createDataFrame([(" ".join([w] * n),) for w, n in counts.items()], "text string")
    got = found(spelling.spelling_variants(given, min_length=1, min_count=1))
    assert got == plain_variants(counts)
    assert any(got[got[w][0]][0] for w in got if got[w][0]), "a chain of two forms"


def test_words_of_odd_texts(spark):
    texts = ["Straße straße STRAßE", "École école", None, "", "a1bcdefgh×ij", "  \n", "straße" * 3, "naïve-naïve naïve"] * 2
    docs = spark.createDataFrame([(t, i) for i, t in enumerate(texts)], "text string, word int")
    got = {r.word: r.n for r in spelling.count_words(docs, min_length=5, min_count=2).collect()}
    assert got == dict(Counter({"straße": 6, "École": 2, "école": 2, "bcdefgh×ij": 2, "straßestraßestraße": 2, "naïve": 6}))
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
