"""Date and time expressions."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Open ends of effective-dated rows.
MIN_DATE = dt.date(1753, 1, 1)
MAX_DATE = dt.date(9999, 12, 31)


def as_date(value) -> Column:
    """A date literal from a ``date`` or ISO text; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value) -> Column:
    """A timestamp literal from a ``datetime`` or ISO text (a trailing ``Z`` means UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def trailing_window_start(end, months: int) -> Column:
    """The first day of the trailing window of ``months`` calendar months that ends on ``end``.

    It is the day after ``end`` minus ``months`` months, so three months to 2024-04-30 start on 2024-01-31.
    """
    return F.date_add(F.add_months(as_date(end), -months), 1)


def in_trailing_months(col: Column | str, end, months: int, upper: bool = True) -> Column:
    col = F.col(col) if isinstance(col, str) else col
    lower = col >= trailing_window_start(end, months)
    return (lower & (col <= as_date(end))) if upper else lower


def for_each_window(rows: DataFrame, col: str, ends: Sequence | DataFrame, months: int, name: str) -> DataFrame:
    """Each row once for every date of ``ends`` whose trailing window holds ``col``; the date becomes column ``name``.

    ``ends`` are dates or ISO texts; then the range of all windows is also a plain filter, which reaches the scan. They may
    also be a table with one date column, small enough to broadcast: a later filter on ``name`` then reaches that table, and
    only the dates it leaves are computed.
    """
    if isinstance(ends, DataFrame):
        return rows.join(ends.toDF(name), in_trailing_months(col, F.col(name), months))
    ends = sorted({dt.date.fromisoformat(e) if isinstance(e, str) else e for e in ends})
    if ends:
        rows = rows.where((F.col(col) >= trailing_window_start(ends[0], months)) & (F.col(col) <= as_date(ends[-1])))
    held = F.filter(F.array(*map(F.lit, ends)).cast("array<date>"), lambda end: in_trailing_months(col, end, months))
    return rows.withColumn(name, F.explode(held))


def in_month_of(col: Column | str, month_end, lookback_months: int = 0) -> Column:
    """Rows dated in the calendar month of ``month_end``, optionally from ``lookback_months`` earlier."""
    col = F.col(col) if isinstance(col, str) else col
    first = F.trunc(as_date(month_end), "month")
    if lookback_months:
        first = F.add_months(first, -lookback_months)
    return (col >= first) & (col <= F.last_day(as_date(month_end)))


def valid_on(at: Column, start: Column, end: Column) -> Column:
    """``start <= at <= end``, both ends inclusive."""
    return (start <= at) & (at <= end)


# Event time texts: whole seconds, or 3 or 7 fractional digits, always in UTC ("Z").
EVENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3}|\.\d{7})?Z$"


def event_instant(text: Column | str) -> Column:
    """Read an event time text as a UTC instant; fractional digits beyond the sixth are dropped.

    NULL when the text is absent or in any other form.
    """
    text = F.col(text) if isinstance(text, str) else text
    seconds = F.try_to_timestamp(F.concat(F.substring(text, 1, 19), F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX"))
    fraction = F.regexp_extract(text, r"\.(\d+)Z$", 1)
    micros = F.when(fraction == "", F.lit(0)).otherwise(F.rpad(F.substring(fraction, 1, 6), 6, "0").cast("long"))
    return F.when(text.rlike(EVENT_TIME_PATTERN), F.timestamp_micros(F.unix_micros(seconds) + micros))


def local_time_text(ts: Column | str, tz: str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Format a UTC instant as wall-clock text in zone ``tz`` (the session time zone must be UTC)."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.from_utc_timestamp(ts, tz), pattern)


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, with microseconds, as a double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
