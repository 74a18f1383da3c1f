"""SQL text helpers for the plain-SQL statements of what jobs compute.

Several jobs come with a SQL statement of their result, written for DuckDB
over the stored tables registered as views under their own names.  Tests run
both and compare.  These helpers spell the shared pieces once: reading UTC
text, the current row per key, and window ends.
"""

from __future__ import annotations

UTC_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?"


def ts(x: str) -> str:
    """UTC text to a timestamp, NULL unless it reads."""
    return (
        f"(CASE WHEN regexp_full_match({x}, '{UTC_TEXT}') THEN try_strptime({x}, "
        f"['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) END)"
    )


def sec(x: str) -> str:
    """Whole epoch second of UTC text."""
    return f"(epoch_us({ts(x)}) // 1000000)"


def wend(x: str, seconds: int) -> str:
    """End of the epoch-aligned window of ``seconds`` holding UTC text ``x``."""
    size = seconds * 1_000_000
    return f"make_timestamp((epoch_us({ts(x)}) // {size} + 1) * {size})"


def latest(table: str, where: str = "TRUE", key: str = "query_second, query_uuid") -> str:
    """The current row per key of a stored table, after a filter."""
    return (
        f"(SELECT * FROM {table} WHERE {where} "
        f"QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY ingest_seq DESC) = 1)"
    )


def between(lo: str, hi: str) -> str:
    return f"query_second BETWEEN {lo} AND {hi}"


def default_as_of(table: str) -> str:
    return f"(SELECT max(query_second) FROM {table})"
