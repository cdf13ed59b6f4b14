"""Date, timestamp and duration helpers. Durations are integer microseconds, so comparisons are exact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
)

_DATE_PATTERN = r"\A\p{IsWhite_Space}*+((?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2})\p{IsWhite_Space}*+\z"


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-M-d`` date with optional surrounding whitespace, returning null if it is invalid.

    The format is validated first because Spark's cast also accepts ``2026`` and ``2026-03-05 junk``.
    """
    return regexp_extract(text, _DATE_PATTERN, 1).try_cast("date")


def from_epoch_nanos(nanos: Column) -> Column:
    """Convert epoch nanoseconds to a timestamp. Uses integer division because a double loses microsecond precision."""
    return timestamp_micros(call_function("div", nanos, lit(1000)))


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from ``start`` to ``end``, negative if ``end`` is earlier."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / 1e6


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add an exact duration to ``timestamp``."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    return trunc(to_date(timestamp), "week")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month containing ``timestamp``."""
    return trunc(to_date(timestamp), "month")
