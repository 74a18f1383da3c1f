"""One whole five-minute cycle over live tables: store the queued messages, then monitor and archive.

The live folder starts from stored tables that stay as they are.  Ingest adds batches to it,
compaction folds them, and all jobs read it like any tables folder.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.operators.dimensions import CSV_FILES, write_dimension_csv
from hotelpulse.plans import monitoring
from hotelpulse.plans.archive import trade_search_archive_run
from hotelpulse.plans.requests import resolve_as_of
from hotelpulse.session import run_concurrently, run_dir
from hotelpulse.sinks.points import LineProtocolFiles
from hotelpulse.sources import files, store
from hotelpulse.sources.tables import HOUR_COLUMN, REQUEST_TABLES, current_table, read_table, table_path
from hotelpulse.streaming.ingest import start_ingest

RUNS = {
    "book": monitoring.book_monitoring_run,
    "pre_book": monitoring.pre_book_monitoring_run,
    "search": monitoring.search_monitoring_run,
    "supplier_search": monitoring.supplier_search_monitoring_run,
    "supplier_book": monitoring.supplier_book_monitoring_run,
    "supplier_pre_book": monitoring.supplier_pre_book_monitoring_run,
    "cmi": monitoring.cmi_monitoring_run,
    "cmi_batch": monitoring.cmi_batch_monitoring_run,
}


def open_live_tables(spark: SparkSession, tables: str, live: str) -> None:
    """Start the live folder from the stored tables; tables that it already has stay as they are.

    Dimensions are written to header CSV files there and read from them.
    """
    for name in REQUEST_TABLES:
        if store.manifest(spark, live, name) is None:
            stored = table_path(tables, name)
            store.switch(spark, live, name, stored if files.exists(spark, stored) else None, [])
    for name, file in CSV_FILES.items():
        if store.manifest(spark, live, name) is None:
            write_dimension_csv(read_table(spark, tables, name), f"{live}/{file}")
            store.switch(spark, live, name, f"{live}/{file}", [], "csv")


def fold_table(spark: SparkSession, live: str, name: str) -> None:
    """Rewrite a live table as its current state, one row per key, and let all readers switch to it at once.

    A batch that completes meanwhile is read on top of the new base.
    """
    folded = store.complete_batches(spark, live, name)
    state = store.manifest(spark, live, name)
    if state["folded"] == folded and state["base"] is not None and state["base"].startswith(f"{live.rstrip('/')}/"):
        return
    target = f"{live.rstrip('/')}/{name}/{run_dir(spark, 'base').rpartition('/')[2]}"
    rows = current_table(spark, live, name).withColumn(HOUR_COLUMN, F.floor(F.col("query_second") / 3600).cast("long"))
    (
        rows.repartitionByRange("query_second", "query_uuid").sortWithinPartitions("query_second")
        .write.partitionBy(HOUR_COLUMN).parquet(target)
    )
    store.switch(spark, live, name, target, folded)


def monitoring_cycle(spark: SparkSession, tables: str, as_of=None, live: str | None = None, compact: bool = True) -> DataFrame:
    """Store all queued messages, then compute every monitoring measurement for one ``as_of``; return all points.

    A queued message counts as if it had been stored already.  ``live`` keeps the tables, the ingest checkpoint, the
    points and the search archive between cycles; by default it is a fresh folder under the checkpoint folder.
    Running a cycle again, or without ``compact``, changes no point.
    """
    live = (live or run_dir(spark, "live")).rstrip("/")
    open_live_tables(spark, tables, live)
    start_ingest(spark, tables, live, f"{live}/checkpoint")
    if compact:
        run_concurrently([lambda n=n: fold_table(spark, live, n) for n in REQUEST_TABLES])
    as_of = resolve_as_of(spark, live, as_of, "search_request_second")
    points = run_concurrently([
        lambda n=n, job=job: job(spark, live, as_of, sink=LineProtocolFiles(f"{live}/points/{n}")) for n, job in RUNS.items()
    ])
    trade_search_archive_run(spark, live, as_of, archive=f"{live}/archive")
    return functools.reduce(DataFrame.unionByName, points)
