"""Archive tables kept by whole hours: late proxy records move searches, and none is lost.

All ids, times and arrival dates below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from builders import write_tables
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from hotelpulse.plans import archive
from hotelpulse.streaming import archive as hours
from test_cases import proxy, search

TWO = 1793584800  # 2026-11-02 02:00:00 UTC


def add_rows(spark, sf001: str, tables: str, name: str, rows: list[dict]) -> None:
    """New files of a stored table, as an ingest would add them."""
    extra = write_tables(spark, sf001, {name: rows})
    spark.read.parquet(os.path.join(extra, f"{name}.parquet")).write.mode("append").parquet(os.path.join(tables, f"{name}.parquet"))


def filed(rows) -> list[tuple[int, int]]:
    return sorted((r["search_hour"], r["search_count"]) for r in rows.collect())


def test_a_late_proxy_record_moves_a_search_and_empties_its_hour(spark, sf001):
    far = search("far", TWO + 4 * 3600, 2)
    tables = write_tables(spark, sf001, {"search_request_second": [search("a", TWO + 5, 1), far], "query_proxy_request_second": []})
    root = tempfile.mkdtemp(prefix="hotelpulse-hours-")
    out, checkpoint = os.path.join(root, "archive"), os.path.join(root, "checkpoint")
    hours.refresh_archive(spark, tables, out, checkpoint)
    assert filed(hours.read_archive_hours(spark, out)) == [(2, 1), (6, 1)]
    # One record starts two seconds before its hour, the other three hours before its search.
    add_rows(spark, sf001, tables, "query_proxy_request_second", [proxy("a", TWO - 2, 3), proxy("far", TWO + 3600, 4)])
    add_rows(spark, sf001, tables, "search_request_second", [search("b", TWO + 7200, 5)])
    hours.refresh_archive(spark, tables, out, checkpoint)
    assert filed(hours.read_archive_hours(spark, out)) == [(1, 1), (3, 1), (4, 1)]


def test_searches_with_unreadable_arrival_dates_share_one_row(spark, sf001):
    rows = [search("a", TWO + 5, 1), search("b", TWO + 5, 2, end="")]
    for row, text in zip(rows, ("soon", "later"), strict=True):
        row["request_info"]["arrival_date"] = text
    tables = write_tables(spark, sf001, {"search_request_second": rows, "query_proxy_request_second": []})
    for got in (
        archive.trade_search_archive_run(spark, tables), archive.archive_upsert(spark, tables),
        hours.stream_archive_refresh(spark, tables), hours.trade_search_archive_corrected_run(spark, tables),
    ):
        assert [(r["arrival_date"], r["search_count"], r["processing_time"]) for r in got.collect()] == [(None, 2, 1)]


def test_a_search_without_any_readable_time_is_kept(spark, sf001):
    row = search("a", TWO + 5, 1)
    row["request_info"]["start_utc_timestamp"] = None
    tables = write_tables(spark, sf001, {"search_request_second": [row, search("b", TWO, 2)], "query_proxy_request_second": []})
    got = hours.stream_archive_refresh(spark, tables).collect()
    assert sorted((r["search_date"] is None, r["search_count"]) for r in got) == [(False, 1), (True, 1)]


def test_repeated_and_earlier_runs_leave_no_trace(spark, sf001):
    searches = [search("a", TWO + 5, 1), search("b", TWO + 900, 2), search("c", TWO + 3700, 3)]
    tables = write_tables(spark, sf001, {"search_request_second": searches, "query_proxy_request_second": [proxy("c", TWO + 3599, 4)]})
    out = os.path.join(tempfile.mkdtemp(prefix="hotelpulse-hours-"), "archive")
    expected = {TWO + 600: [(2, 1)], TWO + 3599: [(2, 2)], TWO + 3800: [(2, 2), (2, 1)]}
    for as_of in (TWO + 600, TWO + 3800, TWO + 3800, TWO + 3599, TWO + 3800):
        hours.run_hourly_archive(spark, tables, as_of, out)
        assert filed(hours.read_archive_hours(spark, out, hourly=True)) == sorted(expected[as_of])


def test_corrected_run_equals_the_rollup_of_all_rows(spark, sf01):
    got = rows_of_spark(hours.trade_search_archive_corrected_run(spark, sf01))
    assert_same_rows(got, rows_of_sql(duck(sf01), archive.TRADE_SEARCH_ARCHIVE_CORRECTED_RUN_SQL))
