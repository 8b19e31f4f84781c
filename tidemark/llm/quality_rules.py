"""Quality filtering by a learned decision list.

Sequential covering learns from labelled documents: it grows a conjunction of thresholds on text statistics that
covers low-quality texts, prunes it on rows set aside, removes what it covers, and starts again. The ordered
rules become one conditional Spark expression, so they are readable and cost no Python when applied.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import free_name, per_text, stored, table

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_upper", "n_digits", "n_marks"]
STATISTICS = T.StructType([T.StructField(name, T.LongType()) for name in COUNTS])
_OUTSIDE_WORDS = bytes([*b" \t\n\x0b\x0c\r", *range(0x80, 0xC0)])

# What the thresholds apply to, as SQL over the counts of a text that has words.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / n_words",
    "symbols_per_word": "n_symbols / n_words",
    "repeated_lines_per_word": "n_dup_lines / n_words",
    "repeated_share": "n_repeat_words / n_words",
    "distinct_share": "n_distinct / n_words",
    "capitals_share": "n_upper / word_chars",
    "digits_share": "n_digits / word_chars",
    "marks_per_word": "n_marks / n_words",
}


def text_counts(text: bytes) -> dict[str, int]:
    """Counts of a text: words without white space, and what their characters, lines and 3-word windows hold."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        uses, end = Counter(windows), 0
        for i, window in enumerate(windows):
            if uses[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3

    def without(characters: bytes) -> int:
        return len(text) - len(text.translate(None, characters))

    return {
        "n_words": len(words),
        "word_chars": len(text.translate(None, _OUTSIDE_WORDS)),
        "n_symbols": without(b"#*$%&|<>"),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": repeated,
        "n_distinct": len(set(words)),
        "n_upper": without(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": without(b"0123456789"),
        "n_marks": without(b"!?"),
    }


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"({MEASURES[self.measure]}) {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def meets(rule: Rule) -> Column:
    """Whether a text with the columns of ``COUNTS`` meets all conditions of a rule."""
    return F.expr(" AND ".join(c.sql() for c in rule) or "true")


def first_rule(rules: list[Rule]) -> Column:
    """The number of the first rule that a text with the columns of ``COUNTS`` meets, from 1; null if none."""
    chosen = F.lit(None).cast("int")
    for i, rule in reversed(list(enumerate(rules, 1))):
        chosen = F.when(meets(rule), F.lit(i)).otherwise(chosen)
    return F.when(F.col("n_words") > 0, chosen)


def fails_base() -> Column:
    """Too short, or mostly repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _rounded_up(value: Column) -> Column:
    """``value`` rounded up by less than 1 %, to a multiple of a power of two.

    That is exact in floating point, so comparing a value with a rounded one gives the same result before and after rounding it.
    """
    step = F.pow(F.lit(2.0), F.floor(F.log2(value)) - 7)
    return F.when(value > 0, F.ceil(value / step) * step).otherwise(value)


def _best_condition(examples: DataFrame, cuts: int) -> tuple[Condition | None, bool]:
    """The condition with the largest information gain, and whether it covers low-quality texts only.

    All examples are counted by rounded value, so few rows come back however many there are. Thresholds are quantiles.
    """
    values = examples.select("low", F.posexplode("measured").alias("measure", "value")).where("value IS NOT NULL")
    counted = values.groupBy("measure", "value").agg(F.count_if("low").alias("low"), F.count("*").alias("n")).toArrow()
    counted = counted.sort_by([("measure", "ascending"), ("value", "ascending")])
    found = {name: counted[name].to_numpy() for name in counted.column_names}
    best, gain, pure = None, 1e-6, False
    for i, measure in enumerate(MEASURES):
        value, low, n = (found[name][found["measure"] == i] for name in ("value", "low", "n"))
        if not 0 < low.sum() < n.sum():
            continue
        low, n = np.cumsum(low), np.cumsum(n)
        for at in np.unique(np.searchsorted(n, np.linspace(0, 1, cuts) * n[-1])):
            for above in (True, False):
                p2, all2 = (low[-1] - low[at], n[-1] - n[at]) if above else (low[at], n[at])
                new = p2 * (np.log2(p2 / all2) - np.log2(low[-1] / n[-1])) if p2 else 0
                if new > gain:
                    best, gain, pure = Condition(measure, above, float(value[at])), new, p2 == all2
    return best, pure


def _grow(examples: DataFrame, cuts: int) -> Rule:
    """Add the best condition until no good text is covered."""
    rule, pure = (), False
    while not pure:
        best, pure = _best_condition(examples.where(meets(rule)), cuts)
        if best is None:
            break
        rule = (*rule, best)
    return rule


def learn_rules(examples: DataFrame, precision: float = 0.9, least: int = 3, cuts: int = 24) -> list[Rule]:
    """Ordered rules for low-quality texts. Each holds for at least ``least`` rows set aside, of which at least
    the share ``precision`` are low-quality; learning stops at the first rule that doesn't reach this.

    ``examples`` has the columns of ``COUNTS``, the rounded measures as the array ``measured``, and ``low`` and ``aside``.
    """
    rules = []
    while True:
        left = examples.where(first_rule(rules).isNull())
        grown = _grow(left.where("NOT aside"), cuts)
        if not grown:
            return rules
        starts = [grown[:i] for i in range(1, len(grown) + 1)]
        tested = left.where("aside").agg(*[F.count_if(meets(r)) for r in starts], *[F.count_if(meets(r) & F.col("low")) for r in starts]).first()
        rule, held, low = max(zip(starts, tested, tested[len(starts) :]), key=lambda r: ((r[2] + 1) / (r[1] + 2), -len(r[0])))
        if held < least or low < precision * held:
            return rules
        rules.append(rule)


def rules_from_labels(counted: DataFrame, labels: DataFrame, id_column: str = "doc_id") -> list[Rule]:
    """Learn from all labelled documents that pass the base rule; a third of them, by id, is set aside for pruning.

    ``counted`` has the id and the columns of ``COUNTS``; ``labels`` has the id and ``quality``, 0 for low. Labels
    that are null are left out, and of several for one id the lowest counts. Without labels there are no rules.
    """
    quality = labels.groupBy(F.col(id_column).alias("labelled_id")).agg(F.min("quality").alias("quality")).where("quality IS NOT NULL")
    usable = counted.where(~fails_base()).join(quality, F.col(id_column) == F.col("labelled_id"))
    measured = F.array(*[_rounded_up(F.expr(sql).cast("double")) for sql in MEASURES.values()])
    aside = F.pmod(F.xxhash64("labelled_id"), F.lit(3)) == 2
    examples = usable.select(*COUNTS, measured.alias("measured"), (F.col("quality") == 0).alias("low"), aside.alias("aside"))
    return learn_rules(stored(examples, "labelled-counts"))


def judge(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, its counts, ``base_failed``, the ``rule`` that rejects it and ``kept``.

    Null and wordless texts have counts of zero and fail the base rule. Repeated rows are all returned.
    """
    count = per_text(text_counts, STATISTICS)
    counted = stored(docs.select(F.col(id_column).alias("doc_id"), count(F.col(text_column)).alias("counts")), "text-counts").select("doc_id", "counts.*")
    rules = rules_from_labels(counted, labels.withColumnRenamed(id_column, "doc_id"))
    ruled = counted.withColumns({"base_failed": fails_base(), "rule": first_rule(rules)})
    return ruled.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def keep_good(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the base rule and the learned list, with all their columns."""
    counts = free_name(docs, "counts")
    count = per_text(text_counts, STATISTICS)
    counted = stored(docs.withColumn(counts, count(F.col(text_column))), "counted-documents")
    rules = rules_from_labels(counted.select(F.col(id_column).alias("doc_id"), f"{counts}.*"), labels.withColumnRenamed(id_column, "doc_id"))
    kept = counted.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), f"{counts}.*")
    return kept.where(~fails_base() & first_rule(rules).isNull()).select("document.*")


def document_quality(spark, root: str) -> DataFrame:
    """Counts and verdict of every document, by rules learned from ``labels``."""
    judged = judge(table(spark, root, "documents"), table(spark, root, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept", "rule")
