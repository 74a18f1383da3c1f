"""Alerts and complete metrics on small tables with results worked out by hand.

All ids, suppliers, hosts and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import DIMENSIONS, utc, write_tables
from hotelpulse.plans import complete, watch
from test_cases import AS_OF, LO, booking, proxy, search

HOUR = AS_OF // 3600 * 3600


def call(search_id, second, seq, source="S", success="true", timeout=0):
    return {"query_second": second, "query_uuid": search_id, "source": source, "success": success, "timeout": timeout, "ingest_seq": seq,
            "start_utc_timestamp": utc(second), "end_utc_timestamp": utc(second + seq)}


def rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_second_booking_of_an_offer_names_its_suppliers(spark, sf001):
    def made(uuid, second, seq, offer, success="true"):
        return {**booking(uuid, second, seq, success=success), "pre_book_query_uuid": offer}

    tables = write_tables(spark, sf001, {
        "book_request_second": [
            made("first", LO, 1, "o"), made("again", LO + 9, 2, "o", " TRUE "), made("again", LO + 20, 3, "o"), made("failed", LO + 5, 4, "o", "false"),
            made("retry", LO + 2, 5, "p"), made("tried", LO + 1, 6, "p", None), made("x", LO, 7, ""), made("y", LO, 8, ""), made("z", LO, 9, None),
        ],
        "supplier_book_request_second": [call("again", LO, 1, "T"), call("again", LO, 2, "S"), call("again", LO + 1, 3, "S"), call("again", LO, 4, "U", "false")],
    })
    assert rows(watch.double_bookings(spark, tables)) == [("again", "o", "first", 10, 9, ["S", "T"])]


def test_load_is_clipped_to_hours_and_an_end_frees_its_instant(spark, sf001):
    def made(uuid, start, end, seq):
        return {**booking(uuid, HOUR, seq), "host": "h", "start_utc_timestamp": start, "end_utc_timestamp": end}

    tables = write_tables(spark, sf001, {
        "search_request_second": [],
        "pre_book_request_second": [made("a", utc(HOUR + 10), utc(HOUR + 20), 1), made("b", utc(HOUR + 20), utc(HOUR + 30), 2)],
        "book_request_second": [
            made("c", utc(HOUR + 25, ".5"), utc(HOUR + 3600 + 36), 3), made("none", utc(HOUR), utc(HOUR), 4), made("bad", "soon", utc(HOUR + 9), 5),
        ],
    })
    at = dt.datetime.fromtimestamp(HOUR, dt.timezone.utc).replace(tzinfo=None)
    first, second = rows(watch.host_peak_load(spark, tables).orderBy("hour"))
    assert first[:-1] == ("h", at, 3, 2, at + dt.timedelta(seconds=25.5), 3_590_000)
    assert first[-1] == pytest.approx((20_000 + 3_574_500) / 3_600_000)
    assert second == ("h", at + dt.timedelta(hours=1), 1, 1, at + dt.timedelta(hours=1), 36_000, 0.01)


def test_missing_records_count_what_nobody_stored(spark, sf001):
    asked = search("s", HOUR, 1)
    asked["response_info"]["suppliers_searched"] = ["S", "S", "T", "", None]
    tables = write_tables(spark, sf001, {
        "search_request_second": [asked, search("", HOUR, 2)], "pre_book_request_second": [],
        "book_request_second": [{**booking("b", HOUR + 3600, 3), "search_query_uuid": "s", "pre_book_query_uuid": "gone"}],
        "supplier_search_request_second": [call("s", HOUR, 1, "S")], "supplier_book_request_second": [],
        "query_proxy_request_second": [{**proxy("s", HOUR, 1), "search_query_type": 8}, {**proxy("lost", HOUR, 2), "search_query_type": 7}],
    })
    found = {(r["table_name"].split("_request")[0], r["expected_table"].split("_request")[0]): (r["expected_count"], r["missing_count"], r["missing_share"])
             for r in watch.missing_records(spark, tables).collect()}
    assert found == {
        ("search", "query_proxy"): (1, 0, 0.0), ("book", "query_proxy"): (1, 1, 1.0), ("query_proxy", "search"): (1, 0, 0.0),
        ("query_proxy", "book"): (1, 1, 1.0), ("supplier_search", "search"): (1, 0, 0.0), ("book", "search"): (1, 0, 0.0),
        ("book", "pre_book"): (1, 1, 1.0), ("search", "supplier_search"): (2, 1, 0.5),
    }


def test_missing_records_read_each_table_once_and_take_repeated_and_empty_ids(spark, sf001):
    unasked = search("s", HOUR, 1)
    unasked["response_info"]["suppliers_searched"] = None
    asked = [search("s", HOUR + second, 2 + second) for second in (1, 3600)]
    for row in asked:
        row["response_info"]["suppliers_searched"] = ["S"]
    tables = write_tables(spark, sf001, {
        "search_request_second": [unasked, *asked, search(None, HOUR, 1)], "pre_book_request_second": [], "book_request_second": [],
        "supplier_search_request_second": [call("s", HOUR, 1, None), call("s", HOUR, 2, "T"), call(None, HOUR, 3, "S"), {**call("s", LO, 4, "T"), "query_second": None}],
        "supplier_book_request_second": [], "query_proxy_request_second": [{**proxy("s", HOUR + 7200, 1), "search_query_type": 5}],
    })
    missing = watch.missing_records(spark, tables)
    plan = missing._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 6
    first = dt.datetime.fromtimestamp(HOUR, dt.timezone.utc).replace(tzinfo=None)
    second, searches, calls = first + dt.timedelta(hours=1), "search_request_second", "supplier_search_request_second"
    assert {tuple(r)[:5] for r in missing.collect()} == {
        (searches, "query_proxy_request_second", first, 2, 0), (searches, "query_proxy_request_second", second, 1, 0),
        (searches, calls, first, 1, 1), (searches, calls, second, 1, 1), (calls, searches, first, 2, 0), (calls, searches, None, 1, 0),
    }


def test_outages_run_over_quiet_stretches_and_end_with_one_success(spark, sf001):
    calls = [
        call("a", LO, 1), call("b", LO + 1, 2, success=None), call("c", LO + 900, 3, timeout=1), call("c", LO + 901, 4, success="no"),
        call("d", LO + 2000, 5), call("e", LO + 2001, 6, success="false"), call("f", LO + 2001, 7, success="false"), call("g", LO + 4000, 8, success=""),
        call("c", LO, 9, "T"), call("x", LO, 10, None, "false"), call("y", LO, 11, None, "false"), call("z", LO, 12, "T", "false"),
    ]
    tables = write_tables(spark, sf001, {"supplier_search_request_second": calls})
    assert rows(watch.supplier_outages(spark, tables)) == [
        ("S", LO + 1, "b", LO + 2000, 3, 1, 2, 1), ("S", LO + 2001, "e", None, 3, 0, 3, 3),
    ]
    assert rows(watch.supplier_outages(spark, tables, min_calls=2))[-1] == (None, LO, "x", None, 2, 0, 2, 2)


def test_silence_and_surges_are_alerts_from_the_thirteenth_window_on(spark, sf001):
    start = HOUR - 3600
    seconds = [start + 300 * w + i for w in range(12) for i in range(24)] + [start + 300 * 13 + i for i in range(44)]
    tables = write_tables(spark, sf001, {
        "search_request_second": [search(f"s{i}", s, i) for i, s in enumerate(seconds)],
        "pre_book_request_second": [], "book_request_second": [booking("b", start, 1)],
    })
    at = dt.datetime.fromtimestamp(start + 300 * 13, dt.timezone.utc).replace(tzinfo=None)
    assert {tuple(r) for r in watch.traffic_alerts(spark, tables).collect()} == {
        ("search", 10, at, "drop", 0, 24.0, -4.8), ("search", 10, at + dt.timedelta(minutes=5), "surge", 44, 24.0, 4.0),
    }
    with pytest.raises(ValueError):
        watch.traffic_alerts(spark, tables, 0)


def test_runs_within_five_minutes_count_the_same_searches(spark, sf001):
    end = AS_OF - 300
    searches = [search("a", end - 300, 1), search("b", end - 1, 2), search("late", end, 3), search("early", end - 301, 4)]
    logins = [proxy("a", end - 9000, 1, "x"), proxy("a", end + 9000, 2, "x")]
    tables = write_tables(spark, sf001, {**DIMENSIONS, "search_request_second": searches, "query_proxy_request_second": logins})
    runs = [rows(complete.search_request_count_corrected(spark, tables, as_of)) for as_of in (end + 300, end + 599)]
    assert runs[0] == runs[1]
    assert [r[-2:] for r in runs[0]] == [("stub", 1), ("x", 2)]


def test_supplier_calls_without_booking_or_login_are_counted(spark, sf001):
    calls = [call("a", LO, 2, success=" True "), call("a", LO, 4, "S2"), call("b", LO + 1, 6, success=None)]
    tables = write_tables(spark, sf001, {**DIMENSIONS, "supplier_book_request_second": calls, "query_proxy_request_second": [],
                                         "book_request_second": [booking("a", LO - 5000, 1)]})
    assert rows(complete.supplier_book_stats_corrected(spark, tables, AS_OF)) == [
        ("S", "stub", "Acct", "Brand One", "Web", 1.0, 1, 2.0, 2.0, 2.0), ("S", "stub", "stub", "stub", "stub", 0.0, 1, 6.0, 6.0, 6.0),
        ("S2", "stub", "Acct", "Brand One", "Web", 1.0, 1, 4.0, 4.0, 4.0),
    ]


def test_batches_without_a_request_keep_their_own_labels(spark, sf001):
    def batch(uuid, seq, login):
        return {"query_second": LO, "query_uuid": uuid, "ingest_seq": seq, "login": login, "property_code": "", "cmi_query_type": 1, "response_utc_timestamp": utc(LO + 9)}

    asked = {"query_second": LO - 9000, "query_uuid": "a", "ingest_seq": 1, "login": "asked", "client_request_utc_timestamp": utc(LO)}
    tables = write_tables(spark, sf001, {"cmi_batch_request_updated_second": [batch("a", 1, "own"), batch("b", 2, None)], "cmi_request_updated_second": [asked]})
    assert rows(complete.cmi_batch_response_time_corrected(spark, tables, AS_OF)) == [("asked", "", 1, 9, 9, 9.0), ("unknown", "", 1, None, None, None)]
