"""Reports over all stored requests, by hand and against SQL on the stored tables, odd ones included.

All ids, suppliers and error texts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest

from builders import utc, write_tables
from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from hotelpulse.plans import reports
from test_cases import LO, booking, search

REPORTS = {
    reports.supplier_search_holdups: reports.SUPPLIER_SEARCH_HOLDUPS_SQL,
    reports.repeated_search_load: reports.REPEATED_SEARCH_LOAD_SQL,
    reports.error_report: reports.ERROR_REPORT_SQL,
    reports.booking_funnel: reports.BOOKING_FUNNEL_SQL,
}


@pytest.mark.parametrize("job", REPORTS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reports_equal_sql(spark, data_root, job, folder):
    tables = os.path.join(data_root, folder)
    assert_same_rows(rows_of_spark(job(spark, tables)), rows_of_sql(duck(tables), REPORTS[job]))


def test_holdups_with_shared_and_unreadable_ends(spark, sf001):
    def call(search_id, source, end, seq, timeout=0):
        return {"query_second": LO, "query_uuid": search_id, "source": source, "end_utc_timestamp": end, "timeout": timeout, "ingest_seq": seq}

    calls = [
        call("a", "S", utc(LO + 1), 1), call("a", "T", utc(LO + 3, ".9"), 2, 1), call("a", None, utc(LO + 2, ".850"), 3),
        call("b", "S", utc(LO + 4), 4), call("b", "T", utc(LO + 4), 5),  # shared: nobody holds it up
        call("c", "S", "", 6), call("c", "T", utc(LO + 9), 7),  # one readable end only
    ]
    tables = write_tables(spark, sf001, {"supplier_search_request_second": calls})
    got = {r["source"]: tuple(r)[1:] for r in reports.supplier_search_holdups(spark, tables).collect()}
    assert got == {"S": (3, 3, 1, 0, 0, 0, 0), "T": (3, 3, 0, 1, 1, 1050, 1050), None: (1, 1, 0, 0, 0, 0, 0)}


def test_repeats_within_a_second_and_on_the_edge(spark, sf001):
    seconds = {"b": LO, "a": LO, "edge": LO + 300, "late": LO + 601, "other": LO + 602}
    rows = [search(u, s, i, end=utc(s + 2)) for i, (u, s) in enumerate(seconds.items())]
    rows[0]["request_info"]["property_ids"] = [7, 5, 7]
    for row in rows[1:4]:
        row["request_info"]["property_ids"] = [5, 7]
    tables = write_tables(spark, sf001, {"search_request_second": rows})
    assert [tuple(r) for r in reports.repeated_search_load(spark, tables).collect()] == [(10, 5, 2, 2, 4, 0.4)]


def test_errors_share_templates_and_the_earliest_peak_wins(spark, sf001):
    traces = ["\n \t\r\n  Timeout : call 12 of 3 \n at x", "Timeout: call 7 of 45", "Timeout: call 1 of 1", "NoColon", " \n\t", None]
    rows = [search(f"s{i}", LO + 300 * i, i, stack=text) for i, text in enumerate(traces)]
    rows[1]["host"] = None
    empty = {t: [] for t in reports.ERROR_TABLES if t != "search_request_second"}
    got = reports.error_report(spark, write_tables(spark, sf001, {**empty, "search_request_second": rows})).collect()
    peak = dt.datetime(2026, 11, 2, 2, 35)
    assert sorted(tuple(r)[1:] for r in got) == [
        ("NoColon", "", 1, 1, 1, LO + 900, LO + 900, peak + dt.timedelta(minutes=15), 1, 1 / 6),
        ("Timeout", "call # of #", 3, 3, 1, LO, LO + 600, peak, 1, 0.5),
    ]


def test_funnel_counts_a_search_once_and_unlinked_requests_apart(spark, sf001):
    def made(uuid, named, seq, success="true"):
        return {**booking(uuid, LO + 9, seq, success=success), "search_query_uuid": named}

    tables = write_tables(spark, sf001, {
        "search_request_second": [search("a", LO, 1), search("b", LO, 2), search("c", LO, 3), search("c", LO + 1, 4)],
        "pre_book_request_second": [made("p", "a", 5), made("q", "", 6), made("r", "gone", 7)],
        "book_request_second": [made("x", "a", 8, " True "), made("y", "a", 9), made("z", "b", 10, "false"), made("w", None, 11)],
    })
    assert [tuple(r) for r in reports.booking_funnel(spark, tables).collect()] == [(10, 1, 1, 3, 2, 1, 2, 1, 1 / 3)]
