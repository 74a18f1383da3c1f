"""Column functions: event-time parsing, latency, windows and label helpers."""

from hotelpulse.functions.time import (
    elapsed,
    elapsed_ms,
    epoch_second,
    latency_seconds,
    parse_event_time,
    utc_date,
    utc_hour,
    window_end,
)
from hotelpulse.functions.labels import (
    adults_total,
    children_total,
    error_flag,
    fill_null_text,
    normalize_rooms,
    processor_name,
)

__all__ = [
    "adults_total",
    "children_total",
    "elapsed",
    "elapsed_ms",
    "error_flag",
    "epoch_second",
    "fill_null_text",
    "latency_seconds",
    "normalize_rooms",
    "parse_event_time",
    "processor_name",
    "utc_date",
    "utc_hour",
    "window_end",
]
