"""String expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def portfolio_code(name: Column | str) -> Column:
    """Text strictly between the first ``(`` and the first ``)`` of a wrap fund name, spaces trimmed.

    NULL when the name is NULL, lacks either bracket, or its first ``)`` precedes its first ``(``.
    Positions count characters, so non-ASCII names are cut correctly.
    """
    name = F.col(name) if isinstance(name, str) else name
    opening = F.instr(name, "(")
    closing = F.instr(name, ")")
    inner = name.substr(opening + 1, closing - opening - 1)
    return F.when((opening > 0) & (closing > opening), F.trim(inner))


def starts_with_ignore_case(col: Column | str, prefix: str) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(col).startswith(prefix.lower())


def contains_ignore_case(col: Column | str, text: str) -> Column:
    """SQL ``LIKE '%text%'`` under a case-insensitive collation; NULL passes neither way."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(col).contains(text.lower())


def last_nonblank_line(text: Column | str) -> Column:
    """The last line of a text that is non-empty after trimming, trimmed; NULL when there is none."""
    text = F.col(text) if isinstance(text, str) else text
    lines = F.filter(
        F.transform(F.split(text, r"\r?\n"), lambda line: F.regexp_replace(line, r"^\s+|\s+$", "")),
        lambda line: line != "",
    )
    return F.when(F.size(lines) > 0, F.element_at(lines, -1))
