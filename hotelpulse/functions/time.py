"""Event-time column functions.

Request messages carry their times as UTC text, ``yyyy-MM-dd HH:mm:ss`` with an
optional fraction of one to three digits.  Parsing appends an explicit ``Z``
offset so the result is the same instant whatever the session time zone, and
every derived value (second bucket, hour, date, window end) is computed from
the instant, never from a session-local calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTC_PATTERN = "yyyy-MM-dd HH:mm:ss[.SSS]X"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: str | Column) -> Column:
    """UTC text to a timestamp; NULL when the text does not read.

    Accepts ``yyyy-MM-dd HH:mm:ss`` with an optional 1-3 digit fraction (one
    digit means tenths).  ISO ``T``/``Z`` forms, day-first dates, blanks and
    surrounding spaces give NULL.
    """
    return F.try_to_timestamp(F.concat(_col(c), F.lit("Z")), F.lit(_UTC_PATTERN))


def epoch_second(c: str | Column) -> Column:
    """Whole epoch second (floor) of UTC text, as bigint; NULL if unreadable."""
    return F.unix_seconds(parse_event_time(c))


def latency_seconds(start: str | Column, end: str | Column) -> Column:
    """End second minus start second, each truncated to whole seconds first."""
    return epoch_second(end) - epoch_second(start)


def elapsed_ms(start: str | Column, end: str | Column) -> Column:
    """Whole milliseconds between two UTC texts (the true elapsed time)."""
    micros = F.unix_micros(parse_event_time(end)) - F.unix_micros(parse_event_time(start))
    # Both sides carry at most millisecond precision, so this division is exact.
    return F.floor(micros / F.lit(1000)).cast("bigint")


def elapsed(start: str | Column, end: str | Column, unit: str = "MILLISECOND") -> Column:
    """Whole ``unit``s (e.g. ``MILLISECOND``, ``SECOND``, ``MINUTE``) from start to end text."""
    return F.timestamp_diff(unit, parse_event_time(start), parse_event_time(end))


def window_end(ts: Column, seconds: int) -> Column:
    """End of the epoch-aligned tumbling window of ``seconds`` holding ``ts``.

    A time exactly on a boundary starts a new window (00:05:00 belongs to the
    window ending 00:10:00).  NULL times give NULL; callers decide whether such
    rows drop out.  This equals ``window(ts, ...).end`` without the implicit
    filter that ``window`` adds.
    """
    micros = F.unix_micros(ts)
    size = F.lit(seconds * 1_000_000).cast("bigint")
    return F.timestamp_micros(micros - F.pmod(micros, size) + size)


def utc_hour(ts: Column) -> Column:
    """Hour of day of an instant, in UTC, independent of the session zone."""
    return F.pmod(F.floor(F.unix_seconds(ts) / F.lit(3600)), F.lit(24)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant, in UTC, independent of the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
