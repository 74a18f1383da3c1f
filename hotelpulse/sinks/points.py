"""Point sinks: line-protocol text files, or a caller-supplied sender in batches.

A sender is any callable taking a list of line-protocol lines; it runs on the
executors, once per batch of at most ``batch_size`` lines.  Rerunning a job
for the same ``as_of`` produces the same points (same measurement, tags and
time), so a time-series store overwrites rather than duplicates them, and the
file sink overwrites the folder of that ``as_of``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from hotelpulse.operators.points import line_protocol

BATCH_SIZE = 1_000


def batched(lines: Iterable[str], size: int = BATCH_SIZE):
    batch: list[str] = []
    for line in lines:
        batch.append(line)
        if len(batch) == size:
            yield batch
            batch = []
    if batch:
        yield batch


class LineProtocolFiles:
    """Write points as line-protocol text under ``<path>/lines/<run key>``.

    ``keep(points, run_key)`` stores the typed points under
    ``<path>/points/<run key>`` first; a rerun of the same key overwrites both.
    """

    def __init__(self, path: str, batch_size: int = BATCH_SIZE):
        self.path = path.rstrip("/")
        self.batch_size = batch_size

    def keep(self, points: DataFrame, run_key: str) -> DataFrame:
        target = f"{self.path}/points/{run_key}"
        points.write.mode("overwrite").parquet(target)
        return points.sparkSession.read.parquet(target)

    def send(self, points: DataFrame, run_key: str) -> str:
        target = f"{self.path}/lines/{run_key}"
        # maxRecordsPerFile keeps each file at one batch of lines.
        (
            line_protocol(points).write.mode("overwrite")
            .option("maxRecordsPerFile", self.batch_size)
            .text(target)
        )
        return target


class LineProtocolSender:
    """Hand points to ``sender`` in batches of at most ``batch_size`` lines, from the executors."""

    def __init__(self, sender: Callable[[list[str]], None], batch_size: int = BATCH_SIZE):
        self.sender = sender
        self.batch_size = batch_size

    def send(self, points: DataFrame, run_key: str) -> None:
        sender, size = self.sender, self.batch_size

        def deliver(rows):
            for batch in batched((r.line for r in rows), size):
                sender(batch)

        line_protocol(points).foreachPartition(deliver)
