"""Spelling variants of a corpus: words one edit apart, found by sorting permuterm rotations.

A word is closed with a terminator and rotated. The rotation that ends with the character at some position starts
with everything else, so all words that differ in that character alone share a prefix, and the word without the
character is that prefix itself. Sorting the rotations therefore brings neighbours together:

    cart -> "t|ca" + "r"     care -> "|car" + "e"     cat -> "t|ca"     card -> "|car" + "d"

A group has at most one word for each character of the alphabet, and one without it. Its members are all neighbours of each other,
so a scan hands each one the number of its neighbours there and the most frequent of them; pairs are never listed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

LETTER_RUN = "[A-Za-zÀ-ÿ]+"
TERMINATOR = "|"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def count_words(texts: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n) of all letter runs with at least ``min_length`` characters and ``min_count`` occurrences.

    A-Z count as lower case, other capitals stay. A null text has no words.
    """
    runs = texts.select(F.explode(F.regexp_extract_all(F.col(f"`{text_column}`"), F.lit(LETTER_RUN), F.lit(0))).alias("run"))
    # Lower-casing after the first count touches each distinct run once, not each of its occurrences.
    written = runs.where(F.length("run") >= min_length).groupBy("run").agg(F.count(F.lit(1)).alias("n"))
    counts = written.groupBy(F.translate("run", _UPPER, _LOWER).alias("word")).agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= min_count)


def rotations(words: DataFrame) -> DataFrame:
    """(stem, last, first_of_run, word, n): the rotations of each word of ``words`` (word, n).

    Each rotation comes whole, with a null ``last``, and split before its last character where that is a letter.
    Taking away any of several equal letters in a row gives the same word; ``first_of_run`` marks the first.
    """
    at = words.select("word", "n", F.explode(F.sequence(F.lit(0), F.length("word"))).alias("at"))
    head, tail = F.expr("substring(word, 1, at)"), F.expr("substring(word, at + 1)")
    whole = F.struct(F.concat(tail, F.lit(TERMINATOR), head).alias("stem"), F.lit(None).cast("string").alias("last"), F.lit(True).alias("first_of_run"))
    letter = F.expr("substring(word, at + 1, 1)")
    split = F.struct(
        F.concat(F.expr("substring(word, at + 2)"), F.lit(TERMINATOR), head).alias("stem"),
        letter.alias("last"),
        ((F.col("at") == 0) | (letter != F.expr("substring(word, at, 1)"))).alias("first_of_run"),
    )
    both = F.when(F.col("at") < F.length("word"), F.array(whole, split)).otherwise(F.array(whole))
    return at.select("word", "n", F.inline(both))


def neighbour_summary(words: DataFrame) -> DataFrame:
    """(word, n_near, near): for each word with neighbours, how many there are and the most frequent one (n, word).

    Words are neighbours if one inserted, deleted or replaced character turns one into the other. Of equally
    frequent neighbours the first in code-point order counts. ``words`` (word, n) holds each word once.
    """
    group = Window.partitionBy("stem")
    whole_group = group.orderBy(F.desc("n"), "word").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entry = F.struct((-F.col("n")).alias("less_n"), "word")
    scanned = rotations(words).select(
        "word",
        "last",
        F.count(F.lit(1)).over(group).alias("size"),
        F.count("last").over(group).alias("replaced"),
        F.count(F.when(F.col("last").isNotNull() & F.col("first_of_run"), 1)).over(group).alias("longer"),
        "first_of_run",
        F.nth_value(entry, 1).over(whole_group).alias("top"),
        F.nth_value(entry, 2).over(whole_group).alias("second"),
    )
    shorter = F.when(F.col("first_of_run"), F.col("size") - F.col("replaced")).otherwise(0)
    found = scanned.where("size > 1").select(
        "word",
        F.when(F.col("last").isNull(), F.col("longer")).otherwise(F.col("replaced") - 1 + shorter).alias("here"),
        F.when(F.col("top.word") == F.col("word"), F.col("second")).otherwise(F.col("top")).alias("near"),
    )
    per_word = found.groupBy("word").agg(F.sum("here").alias("n_near"), F.min("near").alias("near"))
    return per_word.select("word", "n_near", F.struct((-F.col("near.less_n")).alias("n"), F.col("near.word").alias("word")).alias("near"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each word's chain of ``forms`` (word, form); chains must not close to a ring.

    Each step joins the links with themselves, so that a chain halves, and stores them.
    """
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-links")
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        links = stored(
            links.select("word", "root").join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ),
            "spelling-links",
        )
        if links.where("moved").isEmpty():
            return links.select("word", "root")


def spelling_variants(
    texts: DataFrame, text_column: str = "text", min_length: int = 6, min_count: int = 5, dominance: int = 5
) -> DataFrame:
    """Per word of ``texts``: word, form, root, n, n_near, form_n.

    ``form`` is the word's most frequent neighbour, if that occurs at least ``dominance`` (2 or more) times as often
    as the word, else null; ``root`` is where following the forms ends, the word itself if it has none. ``n_near``
    counts neighbours, ``form_n`` the occurrences of ``form``. Texts without words, and empty tables, give no rows;
    repeated rows count as often as they occur, and other columns are not read.
    """
    if dominance < 2:
        raise ValueError("dominance must be 2 or more, or two words could be each other's form")
    words = stored(count_words(texts, text_column, min_length, min_count), "spelling-words")
    judged = words.join(neighbour_summary(words), "word", "left")
    is_form = F.col("near.n") >= dominance * F.col("n")
    judged = stored(
        judged.select(
            "word",
            F.when(is_form, F.col("near.word")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(is_form, F.col("near.n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = follow_forms(judged.where("form IS NOT NULL"))
    rooted = judged.join(roots, "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
