"""Time slices a job reads, computed from an explicit ``as_of`` instant.

Jobs never read the clock: ``as_of`` is an epoch second passed by the caller
(or, for batch runs, derived from the stored data by :func:`latest_second`).
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hotelpulse.sources.tables import HOUR_COLUMN

_HOUR_DIR = re.compile(rf"/{HOUR_COLUMN}=(-?[0-9]+)/")

#: The metric jobs trail the clock: they read ``[as_of-600, as_of-300]``.
METRIC_LAG = 300
METRIC_SPAN = 300
#: The archive reads the last five minutes; proxy rows reach back 5 s more.
ARCHIVE_SPAN = 300
ARCHIVE_PROXY_SLACK = 5


def as_epoch(as_of: int | float | str | _dt.datetime) -> int:
    """Normalise ``as_of`` (epoch seconds, ISO text or datetime) to epoch seconds."""
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is None:
            as_of = as_of.replace(tzinfo=_dt.timezone.utc)
        return int(as_of.timestamp())
    if isinstance(as_of, str):
        text = as_of.strip().replace("T", " ").rstrip("Z")
        parsed = _dt.datetime.fromisoformat(text)
        return as_epoch(parsed)
    return int(as_of)


def metric_window(as_of: int) -> tuple[int, int]:
    """Seconds ``[as_of-600, as_of-300]``, both ends included."""
    hi = as_of - METRIC_LAG
    return hi - METRIC_SPAN, hi


#: Slack on the proxy side of an aligned slice: a proxy row's client request
#: starts a few seconds before the request it carries.
PROXY_SLACK = 60


def aligned_metric_windows(as_of: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """One whole five-minute window of requests, and the proxy seconds around it.

    The request slice is the window that starts at or before ``as_of - 600``
    (``[start, start + 300)``), so consecutive runs tile time without sharing a
    second or splitting a window; proxy rows are read with slack on both sides.
    """
    lo = (as_of - METRIC_LAG - METRIC_SPAN) // METRIC_SPAN * METRIC_SPAN
    hi = lo + METRIC_SPAN - 1
    return (lo, hi), (lo - PROXY_SLACK, hi + PROXY_SLACK)


def archive_windows(as_of: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Search seconds ``[as_of-300, as_of]`` and proxy seconds ``[as_of-305, as_of]``."""
    return (as_of - ARCHIVE_SPAN, as_of), (as_of - ARCHIVE_SPAN - ARCHIVE_PROXY_SLACK, as_of)


def latest_second(df: DataFrame, column: str = "query_second") -> int:
    """The latest stored event second of a table: the default ``as_of`` of batch runs.

    Running a job "as of the end of the stored data" reproduces what the
    five-minute schedule would have computed right after the last event.  On
    a table partitioned by event hour only the newest hour's files are read:
    the hour comes from the file listing Spark already holds.
    """
    named = [_HOUR_DIR.search(f) for f in df.inputFiles()] if HOUR_COLUMN in df.columns else []
    hours = sorted({int(m.group(1)) for m in named if m})
    if hours and all(named):
        # The hour is derived from the second, so the newest non-empty hour holds the latest second.
        for hour in reversed(hours):
            value = df.where(F.col(HOUR_COLUMN) == hour).agg(F.max(column)).first()[0]
            if value is not None:
                return int(value)
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError("table is empty; pass as_of explicitly")
    return int(value)
