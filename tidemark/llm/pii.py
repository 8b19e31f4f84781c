"""Personal data in text: exact patterns, and further spans chosen by gradient-boosted trees.

High-recall generators propose numbers, assigned values and contacts, which may overlap. Boosted trees score each
by its format and the words before it, and every kind has its own threshold. All proposals of a corpus are learned from.
The trees become conditional expressions, so a corpus is scanned once by built-in functions only.

What counts as personal is learned from spans that prove themselves: those that meet an exact pattern with its
check digits or ranges, and values assigned to a word for a secret. Other proposals are the counterexamples, but for
those too close to tell. Assigned secrets that prove themselves are always chosen, whatever the trees say.
"""

from __future__ import annotations

import re
from functools import reduce
from math import isqrt

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import free_name, stored, table

# The possessive quantifiers and the look-behinds match as the plain patterns do, in time linear in the text:
# a run that holds no match is tried from its start only (\G: or from where the last match ended).
_NAME = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{_NAME}])|\G)[{_NAME}]+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A text without a match of these cannot hold the kind; they are much faster to look for.
_NEEDS = {"email": "[A-Za-z0-9._%+-]@", "ip": "[0-9][.][0-9]", "card": "[0-9][0-9 -]{11}", "phone": "[+][0-9]"}

_SECRET_WORDS = "password|passwd|pwd|secret|token|api_?key|access_?key"
GENERATORS = {
    "number": r"(?<![A-Za-z0-9])[(]?[0-9](?:[ ().-]{0,2}[0-9]){3,18}+(?![A-Za-z0-9])",
    # An assigned value, or any very long word.
    "secret": r"""(?<![A-Za-z0-9+/_-])(?:[A-Za-z_]{2,20}+ {0,2}[=:] {0,2}["']?[A-Za-z0-9+/_-]{4,}+["']?|[A-Za-z0-9+/_-]{20,}+)""",
}
_CUES = {
    "number": "(?i)(phone|tel|call|mobile|fax|card|visa|iban|account|ssn|passport)[^A-Za-z0-9]{0,3}$",
    "secret": "(?i)(login|credential|auth|user)[^A-Za-z0-9]{0,3}$",
}
FEATURES = ["length", "digits", "letters", "separators", "mixed_value", "groups", "cue_before", "assigned", "secret_word", "quoted"]
SPAN = "array<struct<kind: string, start: bigint, end: bigint>>"


def located(text: Column, pattern: str) -> Column:
    """Matches of a pattern from left to right, as structs of ``start``, ``end`` and ``text``; ends are exclusive."""
    matches, gaps = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1)
    pairs = F.arrays_zip(matches.alias("text"), F.transform(gaps, F.length).alias("gap"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: bigint, end: bigint, text: string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["text"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["text"].alias("text"))
        return F.struct(end.alias("at"), F.array_append(state["found"], found).alias("found"))

    return F.aggregate(F.filter(pairs, lambda p: p["text"].isNotNull()), empty, add, lambda s: s["found"])


def _luhn(digits: Column) -> Column:
    """Whether the check digit of a number is right."""

    def value(digit: Column, i: Column) -> Column:
        number = digit.cast("int")
        return F.when(i % 2 == 0, number).otherwise(2 * number - F.when(number > 4, 9).otherwise(0))

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return {
        "email": F.lit(True),
        "ip": match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.|$)){4}$"),
        "card": F.coalesce(_luhn(digits), F.lit(False)),
        "phone": F.length(digits).between(9, 15),
    }[kind]


def _checked(text: Column, kind: str) -> Column:
    """The spans of one kind that meet its pattern and its check."""
    matches = F.filter(located(text, PATTERNS[kind]), lambda m: _valid(kind, m["text"]))
    return F.transform(matches, lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def base_spans(text: Column) -> Column:
    """Spans that meet an exact pattern and its check, by kind and then by start."""
    return F.concat(*[F.when(text.rlike(_NEEDS[k]), _checked(text, k)).otherwise(F.array().cast(SPAN)) for k in PATTERNS])


def _proposed(text: Column, kind: str) -> Column:
    """The spans of one generator with the features of the trees."""

    def described(match: Column) -> Column:
        own = match["text"]
        from_ = F.greatest(match["start"] - 15, F.lit(0))
        before = F.substring(text, (from_ + 1).cast("int"), (match["start"] - from_).cast("int"))
        digits, letters = F.length(F.regexp_replace(own, "[^0-9]", "")), F.length(F.regexp_replace(own, "[^A-Za-z]", ""))
        value = F.regexp_extract(own, "([=:]|^)([^=:]*)$", 2)
        features = {
            "length": F.length(own),
            "digits": digits,
            "letters": letters,
            "separators": F.length(own) - digits - letters,
            "mixed_value": value.rlike("[0-9]") & value.rlike("[A-Za-z]"),
            "groups": F.size(F.split(own, "[^A-Za-z0-9]+")),
            "cue_before": before.rlike(_CUES[kind]),
            "assigned": own.rlike("[=:]"),
            "secret_word": own.rlike(f"(?i)^({_SECRET_WORDS})"),
            "quoted": own.rlike("[\"']"),
        }
        return F.struct(F.lit(kind).alias("kind"), match["start"].alias("start"), match["end"].alias("end"), *[features[f].cast("double").alias(f) for f in FEATURES])

    return F.transform(located(text, GENERATORS[kind]), described)


def candidates(text: Column) -> Column:
    """Proposed spans of all generators with their features; spans of different kinds may overlap."""
    possible = {"number": text.rlike("[0-9]{2}"), "secret": text.rlike("[=:]|[A-Za-z0-9+/_-]{20}")}
    nothing = F.array().cast("array<struct<kind: string, start: bigint, end: bigint, " + ", ".join(f"{f}: double" for f in FEATURES) + ">>")
    return F.concat(*[F.when(possible[k], _proposed(text, k)).otherwise(nothing) for k in GENERATORS])


def _overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _proven_secret(candidate: Column) -> Column:
    """Whether a value of letters and digits is assigned to a word for a secret."""
    return (candidate["kind"] == "secret") & (candidate["secret_word"] == 1) & (candidate["mixed_value"] == 1)


def _evidence(candidate: Column, base: Column) -> Column:
    """1 for a proposal that proves itself, 0 for one that shows nothing personal, null if it is hard to tell."""
    number = F.when(F.exists(base, lambda b: _overlaps(b, candidate)), 1).when((candidate["digits"] < 9) & (candidate["cue_before"] == 0), 0)
    secret = F.when(_proven_secret(candidate), 1).when((candidate["secret_word"] == 0) & (candidate["mixed_value"] == 0), 0)
    return F.when(candidate["kind"] == "number", number).otherwise(secret)


def tree_score(debug_string: str, row: Column) -> Column:
    """A regression tree, as Spark ML prints it, as a conditional expression over the features in ``row``."""
    lines = iter(line.strip() for line in debug_string.splitlines()[1:] if line.strip())

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict:"):
            return F.lit(float(line.split(":")[1]))
        feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        below = node()
        next(lines)  # the matching "Else"
        return F.when(row[FEATURES[int(feature)]] <= float(threshold), below).otherwise(node())

    return node()


class SpanModel:
    """Boosted trees and a threshold for each kind; of a kind without one, only what proves itself is chosen."""

    def __init__(self, trees: list[tuple[float, str]], thresholds: dict[str, float]):
        self.trees, self.thresholds = trees, thresholds

    def score(self, candidate: Column) -> Column:
        return reduce(lambda a, b: a + b, [weight * tree_score(tree, candidate) for weight, tree in self.trees], F.lit(0.0))

    def chooses(self, candidate: Column) -> Column:
        passed = [(candidate["kind"] == kind) & (self.score(candidate) >= least) for kind, least in self.thresholds.items()]
        return reduce(lambda a, b: a | b, passed, _proven_secret(candidate))


def threshold_at(scored: list[tuple[float, int, float]], precision: float) -> float | None:
    """The lowest score from which on the share of ones is at least ``precision``; rows are (score, label, weight)."""
    best, ones, total, scored = None, 0.0, 0.0, sorted(scored, reverse=True)
    for n, (score, label, weight) in enumerate(scored, 1):
        ones, total = ones + label * weight, total + weight
        if ones >= precision * total and (n == len(scored) or scored[n][0] < score):
            best = score
    return best


def learn_spans(spotted: DataFrame, precision: float = 0.95) -> SpanModel:
    """Fit on all proposals of rows with the columns ``base`` and ``proposed`` that aren't too hard to tell.

    Equal proposals are learned as one. Each kind and label has an equal weight in training, so a rare one is learned too.
    For the thresholds, proposals weigh as often as they occur. The trees have too few leaves to remember single proposals,
    so all serve for both. Without proposals of both labels there are no trees.
    """

    def example(c: Column) -> Column:
        return F.struct(F.struct(*[c[f].alias(f) for f in ["kind", *FEATURES]]).alias("c"), _evidence(c, F.col("base")).alias("label"))

    known = spotted.select(F.explode(F.transform("proposed", example)).alias("p")).where("p.label IS NOT NULL")
    known = stored(known.groupBy("p.label", "p.c").agg(F.count("*").alias("n")), "span-examples")
    sizes = {(r.kind, r.label): r.n for r in known.groupBy("c.kind", "label").agg(F.count("*").alias("n")).collect()}
    if len({label for _, label in sizes}) < 2:
        return SpanModel([], {})
    total = sum(sizes.values())
    weight = F.coalesce(*[F.when((F.col("c.kind") == kind) & (F.col("label") == label), total / n) for (kind, label), n in sizes.items()])
    examples = known.select(F.col("label").cast("double").alias("label"), weight.alias("weight"), *[f"c.{f}" for f in FEATURES])
    frame = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(examples)
    # Spark looks for possible splits in as many rows as the square of maxBins: here, in all.
    model = GBTClassifier(maxIter=8, maxDepth=3, maxBins=max(32, isqrt(total) + 1), seed=7, weightCol="weight").fit(frame)
    fitted = SpanModel([(w, t.toDebugString) for w, t in zip(model.treeWeights, model.trees)], {})
    # The trees give few different scores, however many proposals there are.
    scored = known.groupBy("c.kind", fitted.score(F.col("c")).alias("score"), "label").agg(F.sum("n").alias("n")).collect()
    found = {k: threshold_at([(r.score, r.label, r.n) for r in scored if r.kind == k], precision) for k in GENERATORS}
    fitted.thresholds = {k: v for k, v in found.items() if v is not None}
    return fitted


def _spotted(docs: DataFrame, text_column: str, base: str, proposed: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.withColumns({base: base_spans(text), proposed: candidates(text)})


def all_spans(base: Column, proposed: Column, model: SpanModel) -> Column:
    """The base spans, then the chosen proposals that touch none of them."""
    chosen = F.filter(proposed, lambda c: model.chooses(c) & ~F.exists(base, lambda b: _overlaps(b, c)))
    return F.concat(base, F.transform(chosen, lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, ``base`` and ``spans`` as arrays of (kind, start, end), in code points, ends exclusive.

    ``spans`` are the base spans and what the trees add. A null text counts as empty and has none.
    """
    narrow = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    spotted = stored(_spotted(narrow, "text", "base", "proposed").drop("text"), "spotted-spans")
    model = learn_spans(spotted)
    return spotted.select("doc_id", "base", all_spans(F.col("base"), F.col("proposed"), model).alias("spans"))


def without_spans(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans are replaced as one."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        new = F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]"))
        out = F.when(span["start"] >= state["at"], new).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    return F.aggregate(ordered, start, replace, lambda s: F.concat(s["out"], F.substring(text, (s["at"] + 1).cast("int"), F.length(text))))


def redact(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with all personal data in its text replaced; rows and other columns stay as they are."""
    base, proposed = free_name(docs, "base"), free_name(docs, "proposed")
    spotted = stored(_spotted(docs, text_column, base, proposed), "spotted-documents")
    model = learn_spans(spotted.select(F.col(base).alias("base"), F.col(proposed).alias("proposed")))
    spans = all_spans(F.col(base), F.col(proposed), model)
    return spotted.withColumn(base, spans).withColumn(
        text_column, F.when(F.size(base) > 0, without_spans(F.col(text_column), F.col(base))).otherwise(F.col(text_column))
    ).drop(base, proposed)


def document_personal_data(spark, root: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the base spans, and all spans as text."""
    found = find_personal_data(table(spark, root, "documents"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, PATTERNS), F.sha2(written("base"), 256).alias("base_sha256"), written("spans").alias("spans"))
