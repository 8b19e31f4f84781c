"""Severity of toxic language by cumulative-link ordinal regression on sparse word features.

Grades are ordered, and one weight for each word serves all thresholds between them: P(grade <= k) is the logistic
function of threshold k less the text's weights. The words are those whose use differs most between toxic and other
labelled texts. Scoring looks up a text's distinct words and returns the expected grade.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import alnum_words, per_text, stored, table

GRADES = 3
SAMPLE_TEXTS = 20_000
MAX_WORDS = 2_000


@dataclass(frozen=True)
class SeverityModel:
    """Weights of words, the rising thresholds between the grades, and the probability of a grade above 0 that counts as toxic."""

    weights: dict[bytes, float]
    thresholds: tuple[float, ...]
    cutoff: float = 0.5

    def above(self, words: set[bytes]) -> list[float]:
        """The probability of a grade above each threshold."""
        score = sum(self.weights[w] for w in words & self.weights.keys())
        return [1 / (1 + np.exp(np.clip(t - score, -30, 30))) for t in self.thresholds]


def fit_ordinal(features: list[list[int]], grades: np.ndarray, n_features: int, steps: int = 400, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds of the cumulative-link model, by gradient steps of adaptive size (Adam).

    The first threshold and the logarithms of the gaps to the next are fitted, so the thresholds stay in order.
    """
    n, top = len(grades), int(grades.max())
    rows, columns = np.repeat(np.arange(n), [len(f) for f in features]), np.array([f for row in features for f in row], np.int64)
    values = np.zeros(n_features + top)
    mean, square = np.zeros_like(values), np.zeros_like(values)

    def thresholds(v: np.ndarray) -> np.ndarray:
        return np.cumsum(np.append(v[n_features], np.exp(v[n_features + 1 :])))

    def logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    for step in range(1, steps + 1):
        score = np.bincount(rows, values[columns], n)
        cuts = thresholds(values)
        upper = np.where(grades < top, logistic(cuts[np.minimum(grades, top - 1)] - score), 1.0)
        lower = np.where(grades > 0, logistic(cuts[np.maximum(grades - 1, 0)] - score), 0.0)
        share = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / share / n, lower * (1 - lower) / share / n
        by_cut = np.bincount(np.minimum(grades, top - 1), np.where(grades < top, -d_upper, 0), top)
        by_cut += np.bincount(np.maximum(grades - 1, 0), np.where(grades > 0, d_lower, 0), top)
        by_gap = np.cumsum(by_cut[::-1])[::-1]
        by_gap[1:] *= np.exp(values[n_features + 1 :])
        gradient = np.append(np.bincount(columns, (d_upper - d_lower)[rows], n_features) + ridge * values[:n_features], by_gap)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        values -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return values[:n_features], thresholds(values)


def telling_words(sample: DataFrame, most: int) -> dict[bytes, float]:
    """Up to ``most`` words whose share of texts differs between toxic and other ones by over four standard errors."""
    words = sample.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
    bad, total = sample.agg(F.sum("toxic"), F.count("*")).first()
    if not bad or bad == total:
        return {}
    share = bad / total
    z = (F.col("bad") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share) + 1)
    return {bytes(r.word): r.z for r in words.select("word", z.alias("z")).where("abs(z) > 4").orderBy(F.abs("z").desc(), "word").limit(most).collect()}


def severity_grades(toxic: np.ndarray, marked: np.ndarray, grades: int = GRADES) -> np.ndarray:
    """Grades from yes-or-no labels: toxic texts are dealt to the grades above 0 by how many of their distinct words mark toxic texts."""
    found = marked[toxic]
    cuts = np.unique(np.quantile(found, np.linspace(0, 1, grades)[1:-1])) if len(found) else np.zeros(0)
    return np.where(toxic, 1 + np.searchsorted(cuts, marked, side="left"), 0)


def best_cutoff(chances: np.ndarray, toxic: np.ndarray) -> float:
    """The cutoff that finds toxic texts with the best F1 score, halfway between the chances on both sides of it."""
    order = np.argsort(-chances, kind="stable")
    chances, found = chances[order], np.cumsum(toxic[order])
    f1 = 2 * found / (np.arange(1, len(found) + 1) + found[-1])
    below = np.append(chances[1:], 0.0)
    best = int(np.argmax(np.where(chances > below, f1, 0)))
    return float((chances[best] + below[best]) / 2)


def learn(docs: DataFrame, labels: DataFrame, sample_texts: int = SAMPLE_TEXTS, max_words: int = MAX_WORDS, id_column: str = "doc_id", text_column: str = "text") -> SeverityModel:
    """Fit on at most ``sample_texts`` labelled texts, drawn evenly by id, with at most ``max_words`` words.

    ``labels`` has the id and ``toxic``, 0 or 1; null labels are left out and the highest of several counts. Without
    both sorts of texts the model gives every text grade 0.
    """
    drawn = labels.groupBy(F.col(id_column).alias("labelled")).agg(F.max("toxic").alias("toxic")).where("toxic IS NOT NULL AND labelled IS NOT NULL")
    drawn = drawn.orderBy(F.xxhash64("labelled"), "labelled").limit(sample_texts)
    split = per_text(lambda text: list(set(alnum_words(text))), T.ArrayType(T.BinaryType()))
    # The drawn ids are bounded, so they are sent to the texts.
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).join(F.broadcast(drawn), F.col("id") == F.col("labelled"))
    sample = stored(texts.select("toxic", split(F.col("text")).alias("words")), "labelled-words")
    telling = telling_words(sample, max_words)
    if not telling:
        return SeverityModel({}, (30.0,))
    numbers = {word: i for i, word in enumerate(telling)}
    find = F.arrow_udf(_numbers(numbers), T.ArrayType(T.IntegerType()))
    rows = sample.select("toxic", find("words").alias("found")).toArrow()
    toxic, found = rows["toxic"].to_numpy() == 1, rows["found"].to_pylist()
    marks = np.array([z > 0 for z in telling.values()])
    grades = severity_grades(toxic, np.array([marks[f].sum() if f else 0 for f in found]))
    weights, thresholds = fit_ordinal(found, grades, len(numbers))
    scores = np.array([weights[f].sum() if f else 0.0 for f in found])
    cutoff = best_cutoff(1 / (1 + np.exp(np.clip(thresholds[0] - scores, -30, 30))), toxic)
    return SeverityModel({w: float(weights[i]) for w, i in numbers.items()}, tuple(map(float, thresholds)), cutoff)


def _numbers(numbers: dict[bytes, int]):
    def find(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(numbers[w] for w in words or () if w in numbers) for words in texts.to_pylist()], pa.list_(pa.int32()))

    return find


def severity(text: Column, model: SeverityModel) -> Column:
    """A struct of the expected grade ``severity``, the most probable ``grade`` and ``toxic``, true if the probability of a grade above 0 passes the model's cutoff."""

    def judge(text: bytes) -> dict:
        above = model.above(set(alnum_words(text)))
        shares = -np.diff([1.0, *above, 0.0])
        return {"severity": float(sum(above)), "grade": int(np.argmax(shares)), "toxic": bool(above[0] > model.cutoff)}

    return per_text(judge, T.StructType([T.StructField("severity", T.DoubleType()), T.StructField("grade", T.IntegerType()), T.StructField("toxic", T.BooleanType())]))(text)


def document_severity(spark, root: str) -> DataFrame:
    """Expected severity of every document, learned from ``labels``. Null and wordless texts score as harmless ones."""
    docs = table(spark, root, "documents")
    return docs.select("doc_id", severity(F.col("text"), learn(docs, table(spark, root, "labels"))).alias("found")).select("doc_id", "found.*")
