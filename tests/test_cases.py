"""Hand-computed cases on tables the tests build, including odd rows.

All ids, logins, labels and times below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from builders import DIMENSIONS, utc, write_tables
from hotelpulse.plans import archive, cmi, monitoring, requests, suppliers, tables

AS_OF = 1793587200  # 2026-11-02 02:40:00 UTC; the metric slice is 02:30:00-02:35:00
LO, HI = AS_OF - 600, AS_OF - 300


def search(uuid, second, seq, *, end=None, success="true", stack="", trade=10, channel=1, rooms=(), frac=""):
    return {
        "query_second": second, "query_uuid": uuid, "ingest_seq": seq, "host": "h",
        "request_info": {
            "start_utc_timestamp": utc(second, frac),
            "end_utc_timestamp": utc(second + 1) if end is None else end,
            "trade_id": trade, "brand_id": 1, "sales_channel_id": channel, "search_geo_level": 1,
            "geo_level1_id": 1, "geo_level2_id": 2, "arrival_date": "2026-12-01", "duration": 2,
            "rooms": [{"adults": a, "children": c, "child_ages": []} for a, c in rooms],
        },
        "response_info": {"property_reference_count": 1, "property_count": 2, "priced_room_count": 3,
                          "success": success, "error_stack_trace": stack},
    }


def proxy(uuid, second, seq, login="login_a", processor=2, response=None):
    return {"query_second": second, "query_uuid": uuid, "ingest_seq": seq, "xml_booking_login": login,
            "request_processor": processor, "client_request_utc_timestamp": utc(second),
            "client_response_utc_timestamp": utc(second + 2) if response is None else response}


def booking(uuid, second, seq, *, channel=1, success="true"):
    return {"query_second": second, "query_uuid": uuid, "ingest_seq": seq, "start_utc_timestamp": utc(second),
            "end_utc_timestamp": utc(second + 3), "trade_id": 10, "brand_id": 1, "sales_channel_id": channel,
            "success": success, "error_stack_trace": None}


@pytest.fixture(scope="module")
def schema_dir(sf001):
    return sf001


def test_slice_keeps_both_ends(spark, schema_dir):
    rows = [search("a", LO - 1, 1), search("b", LO, 2), search("c", HI, 3), search("d", HI + 1, 4)]
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows,
                                              "query_proxy_request_second": []})
    got = sorted((r.time, r.search_count) for r in requests.search_request_count(spark, folder, AS_OF).collect())
    assert got == [(dt.datetime(2026, 11, 2, 2, 35), 1), (dt.datetime(2026, 11, 2, 2, 40), 1)]


def test_latency_is_whole_seconds_and_median_is_a_value(spark, schema_dir):
    rows = [search("t", LO + 5, 1, frac=".900", end=utc(LO + 6, ".100"))]
    rows += [search(f"m{i}", LO + 20, 10 + i, end=utc(LO + 20 + d)) for i, d in enumerate([1, 2, 3, 10])]
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows[:1],
                                              "query_proxy_request_second": []})
    assert [r.response_time_ms for r in requests.enrich_search(spark, folder, AS_OF).collect()] == [1]
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows[1:],
                                              "query_proxy_request_second": []})
    r = requests.search_response_time(spark, folder, AS_OF).first()
    assert (r.min_response_time_ms, r.max_response_time_ms, r.perc_response_time_ms) == (1, 10, 2.0)
    hourly = archive.trade_search_archive_hourly(spark, folder).first()
    assert hourly.processing_time_p50 == 2.5 and hourly.search_count == 4


def test_search_point_writes_minimum_as_absolute_value(spark, schema_dir):
    rows = [search("a", LO + 5, 1, end=utc(LO)), search("b", LO + 5, 2, end=utc(LO + 7))]
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows,
                                              "query_proxy_request_second": []})
    points = monitoring.search_monitoring_run(spark, folder, AS_OF).where(
        "measurement = 'search_response_time'").collect()
    assert points[0].int_fields["min_response_time"] == 5 and points[0].int_fields["max_response_time"] == 2


def test_search_without_proxy_row(spark, schema_dir):
    folder = write_tables(spark, schema_dir, {
        **DIMENSIONS,
        "search_request_second": [search("a", LO + 5, 1)],
        "supplier_search_request_second": [{"query_second": LO + 5, "query_uuid": "a", "source": "S",
                                            "ingest_seq": 2, "start_utc_timestamp": utc(LO + 5),
                                            "end_utc_timestamp": utc(LO + 6), "timeout": 0,
                                            "property_count": 3, "request_count": 1}],
        "query_proxy_request_second": [],
    })
    assert suppliers.enrich_supplier_search(spark, folder, AS_OF).count() == 0
    assert [r.xml_booking_login for r in requests.search_request_count(spark, folder, AS_OF).collect()] == ["stub"]
    corrected = suppliers.supplier_search_stats_corrected(spark, folder, AS_OF).collect()
    assert [(r.xml_booking_login, r.client_search_number) for r in corrected] == [("stub", 1)]
    rows = archive.trade_search_archive(spark, folder, AS_OF - 300).collect()
    assert [(r.xml_book_login, r.request_processor, r.total_time, r.processing_time) for r in rows] == [
        (None, None, 1, 1)]


def test_supplier_booking_without_proxy_row(spark, schema_dir):
    folder = write_tables(spark, schema_dir, {
        **DIMENSIONS,
        "book_request_second": [booking("b", LO + 5, 1)],
        "supplier_book_request_second": [{"query_second": LO + 5, "query_uuid": "b", "source": "S", "ingest_seq": 2,
                                          "start_utc_timestamp": utc(LO + 5), "end_utc_timestamp": utc(LO + 9),
                                          "success": "true"}],
        "query_proxy_request_second": [],
    })
    r = suppliers.supplier_book_stats(spark, folder, AS_OF).first()
    assert (r.book_count, r.success_rate, r.processing_time_ms_50) == (0, None, 4.0)


def test_cmi_minutes_and_batches_without_request(spark, schema_dir):
    cmi_rows = [{"query_second": s, "query_uuid": u, "ingest_seq": i, "login": "L", "property_code": "P",
                 "cmi_query_type": 2, "success": "true", "client_request_utc_timestamp": utc(s),
                 "client_response_utc_timestamp": utc(s + 3)}
                for i, (u, s) in enumerate([("x", LO + 10), ("y", LO + 70)])]
    batch = [{"query_second": LO + 10, "query_uuid": "z", "ingest_seq": 9, "cmi_query_type": 3,
              "request_utc_timestamp": utc(LO + 10), "response_utc_timestamp": utc(LO + 11), "success": None,
              "login": "own", "property_code": "own"}]
    folder = write_tables(spark, schema_dir, {"cmi_request_updated_second": cmi_rows,
                                              "cmi_batch_request_updated_second": batch})
    assert cmi.cmi_request_count(spark, folder, AS_OF).count() == 2
    assert [r.cmi_success_count for r in cmi.cmi_success_count(spark, folder, AS_OF).collect()] == [2]
    assert {r.min_response_time_ms for r in cmi.cmi_response_time(spark, folder, AS_OF).collect()} == {-3}
    e = cmi.enrich_cmi_batch(spark, folder, AS_OF).first()
    assert (e.login, e.property_code, e.total_processing_time_ms) == ("unknown", "unknown", -1)
    r = cmi.cmi_batch_response_time(spark, folder, AS_OF).first()
    assert (r.min_response_time_ms, r.max_response_time_ms, r.perc_response_time_ms) == (-1, -1, 1.0)


def test_latest_version_wins_and_suppliers_of_one_second_survive(spark, schema_dir):
    calls = [{"query_second": 5, "query_uuid": "a", "source": s, "ingest_seq": i, "success": v}
             for i, (s, v) in enumerate([("S1", "old"), ("S1", "new"), ("S2", "x")])]
    folder = write_tables(spark, schema_dir, {"supplier_search_request_second": calls})
    got = sorted((r.source, r.success) for r in tables.request_table_scan(
        spark, folder, "supplier_search_request_second").collect())
    assert got == [("S1", "new"), ("S2", "x")]


def test_trade_rows_multiply_and_unknown_channel_drops(spark, schema_dir):
    trade = DIMENSIONS["trade"] + [{**DIMENSIONS["trade"][0], "booking_country_id": 2}]
    folder = write_tables(spark, schema_dir, {
        "brand": DIMENSIONS["brand"], "sales_channel": DIMENSIONS["sales_channel"], "trade": trade,
        "book_request_second": [booking("b", LO + 5, 1), booking("c", LO + 5, 2, channel=16)],
        "query_proxy_request_second": [],
    })
    assert [r.book_count for r in requests.book_request_count(spark, folder, AS_OF).collect()] == [2]
    corrected = requests.book_request_count(spark, folder, (LO + 5) // 300 * 300 + 600, corrected=True).collect()
    assert [r.book_count for r in corrected] == [1]
    outer = requests.enrich_book_outer(spark, folder).where("query_uuid = 'c'").collect()
    assert {r.sales_channel for r in outer} == {None} and len(outer) == 2


def test_archive_grain_full_timestamp_and_hourly(spark, schema_dir):
    rows = [search("a", LO + 5, 1), search("b", LO + 6, 2)]
    folder = write_tables(spark, schema_dir, {"search_request_second": rows, "query_proxy_request_second": []})
    assert archive.trade_search_archive(spark, folder, HI).count() == 2
    hourly = archive.trade_search_archive_hourly(spark, folder).collect()
    assert len(hourly) == 1 and hourly[0].xml_book_login == "unknown" and hourly[0].search_count == 2


def test_corrected_success_and_millisecond_latency(spark, schema_dir):
    rows = [search(u, LO + 10, i, success=s) for i, (u, s) in enumerate(
        [("a", "true"), ("b", "false"), ("c", ""), ("d", None), ("e", " TRUE ")])]
    rows.append(search("t", LO + 5, 9, frac=".900", end=utc(LO + 6, ".100")))
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows,
                                              "query_proxy_request_second": []})
    window_start = (AS_OF - 600) // 300 * 300
    got = requests.search_success_count(spark, folder, window_start + 600, corrected=True).collect()
    assert [r.success_count for r in got] == [3]
    latency = {r.query_uuid: r.response_time_ms
               for r in requests.enrich_search(spark, folder, window_start + 600, corrected=True).collect()}
    assert latency["t"] == 200 and latency["a"] == 1000


def test_aligned_slice_reads_one_whole_window(spark, schema_dir):
    start = (AS_OF - 600) // 300 * 300
    rows = [search("a", start - 1, 1), search("b", start, 2), search("c", start + 299, 3), search("d", start + 300, 4)]
    folder = write_tables(spark, schema_dir, {**DIMENSIONS, "search_request_second": rows,
                                              "query_proxy_request_second": [proxy("b", start - 8, 5)]})
    got = requests.enrich_search(spark, folder, AS_OF, corrected=True).collect()
    assert sorted(r.query_uuid for r in got) == ["b", "c"]
    assert {r.query_uuid: r.xml_booking_login for r in got}["b"] == "login_a"


def test_corrected_cmi_latency_and_batch_labels(spark, schema_dir):
    cmi_rows = [{"query_second": LO + 10, "query_uuid": "x", "ingest_seq": 1, "login": "L", "property_code": "P",
                 "cmi_query_type": 2, "success": "true", "client_request_utc_timestamp": utc(LO + 10),
                 "client_response_utc_timestamp": utc(LO + 13)}]
    batch = [{"query_second": LO + 10, "query_uuid": "z", "ingest_seq": 9, "cmi_query_type": 3,
              "request_utc_timestamp": utc(LO + 10), "response_utc_timestamp": utc(LO + 11), "success": None,
              "login": "own", "property_code": "code"}]
    folder = write_tables(spark, schema_dir, {"cmi_request_updated_second": cmi_rows,
                                              "cmi_batch_request_updated_second": batch})
    assert [r.min_response_time_ms for r in cmi.cmi_response_time(spark, folder, AS_OF, corrected=True).collect()] == [3]
    e = cmi.enrich_cmi_batch(spark, folder, AS_OF, corrected=True).first()
    assert (e.login, e.property_code, e.total_processing_time_ms) == ("own", "code", None)
    r = cmi.cmi_batch_response_time(spark, folder, AS_OF, corrected=True).first()
    assert (r.min_response_time_ms, r.max_response_time_ms, r.perc_response_time_ms) == (None, None, None)


def test_corrected_supplier_booking_counts_every_call(spark, schema_dir):
    calls = [{"query_second": LO + 5, "query_uuid": "b", "source": "S", "ingest_seq": i,
              "start_utc_timestamp": utc(LO + 5), "end_utc_timestamp": utc(LO + 9), "success": s}
             for i, s in [(2, "true")]]
    calls.append({**calls[0], "query_uuid": "c", "ingest_seq": 3, "success": "false"})
    folder = write_tables(spark, schema_dir, {
        **DIMENSIONS,
        "book_request_second": [booking("b", LO + 5, 1), booking("c", LO + 6, 4)],
        "supplier_book_request_second": calls,
        "query_proxy_request_second": [proxy("b", LO + 5, 5)],
    })
    rows = suppliers.supplier_book_stats(spark, folder, AS_OF, corrected=True).collect()
    assert sorted((r.xml_booking_login, r.book_count, r.success_rate) for r in rows) == [
        ("login_a", 1, 1.0), ("stub", 1, 0.0)]
