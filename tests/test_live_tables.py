"""Jobs read what ingest and compaction write.

All ids and times below are made up for the tests.
"""

from __future__ import annotations

import os
import tempfile

from builders import DIMENSIONS, utc, write_tables
from hotelpulse.decode import codec
from hotelpulse.plans import cycle, monitoring, requests, suppliers
from hotelpulse.sources import store
from hotelpulse.sources.tables import REQUEST_TABLES
from hotelpulse.streaming.ingest import start_ingest
from test_cases import AS_OF, LO, booking, proxy, search


def queued_search(uuid: str, second: int) -> bytes:
    message = codec.message_class("SearchRequest")(query_uuid=uuid, host="h")
    info = message.request_info
    info.start_utc_timestamp, info.end_utc_timestamp = utc(second), utc(second + 1)
    info.trade_id, info.brand_id, info.sales_channel_id = 10, 1, 1
    message.response_info.success = "true"
    return message.SerializeToString()


def queued_supplier_call(uuid: str, second: int) -> bytes:
    message = codec.message_class("SupplierPreBookRequest")(query_uuid=uuid, host="h", source="S", success="1")
    message.start_utc_timestamp, message.end_utc_timestamp = utc(second), utc(second + 4)
    return message.SerializeToString()


def write_all(spark, sf001: str) -> str:
    tables = write_tables(spark, sf001, {
        **DIMENSIONS, **{t: [] for t in REQUEST_TABLES if t != "supplier_pre_book_request_second"},
        "search_request_second": [search("a", LO + 5, 1)], "query_proxy_request_second": [proxy("p", LO + 5, 2)],
        "pre_book_request_second": [booking("p", LO + 5, 3)],
    })
    envelopes = [(10, "SearchRequest", queued_search("b", LO + 6)), (11, "SearchRequest", queued_search("a", LO + 5)),
                 (12, "SupplierPreBookRequest", queued_supplier_call("p", LO + 7)), (13, "SearchRequest", b"\xff")]
    rows = spark.createDataFrame(envelopes, "ingest_seq long, queue string, body binary").selectExpr("*", "timestamp_seconds(0) AS received_at")
    rows.write.parquet(os.path.join(tables, "message_envelopes.parquet"))
    return tables


def test_ingested_rows_count_before_and_after_compaction(spark, sf001):
    tables, live = write_all(spark, sf001), tempfile.mkdtemp(prefix="hotelpulse-live-")
    cycle.open_live_tables(spark, tables, live)

    def counted() -> tuple:
        searches = [r.search_count for r in requests.search_request_count(spark, live, AS_OF).collect()]
        calls = suppliers.supplier_pre_book_stats(spark, live, AS_OF)
        assert "MapInArrow" not in calls._jdf.queryExecution().toString()
        return searches, [(r.source, r.pre_book_count, r.processing_time_ms_50) for r in calls.collect()]

    assert counted() == ([1], [])
    start_ingest(spark, tables, live, f"{live}/checkpoint")
    assert counted() == ([2], [("S", 1, 4.0)])
    for name in REQUEST_TABLES:
        cycle.fold_table(spark, live, name)
    assert store.manifest(spark, live, "search_request_second")["folded"] == [0]
    assert counted() == ([2], [("S", 1, 4.0)])
    assert spark.read.parquet(f"{live}/rejects").select("ingest_seq", "reason", "body").collect()[0][:] == (13, "corrupt", b"\xff")


def test_a_cycle_counts_queued_messages_and_repeats_without_change(spark, sf001):
    tables, live = write_all(spark, sf001), tempfile.mkdtemp(prefix="hotelpulse-live-")

    def points(**options) -> list:
        found = cycle.monitoring_cycle(spark, tables, AS_OF, **options).collect()
        return sorted((r.measurement, sorted(r.tags.items()), sorted(r.int_fields.items())) for r in found)

    first = points(live=live)
    assert ("search_request_count", [("brand_name", "Brand One"), ("sales_channel", "Web"), ("trade_group", "G"), ("trade_name", "Acct"),
                                     ("trade_parent_group", "P"), ("xml_booking_login", "stub")], [("search_count", 2)]) in first
    assert {m for m, *_ in first} >= {"pre_book_request_count", "supplier_pre_book_request"}
    assert points(live=live) == first
    assert points(compact=False) == first


def test_cycle_points_are_those_of_the_single_runs(spark, sf01):
    live = tempfile.mkdtemp(prefix="hotelpulse-live-")
    got = cycle.monitoring_cycle(spark, sf01, live=live)
    alone = monitoring.cmi_monitoring_run(spark, live, requests.resolve_as_of(spark, live, None, "search_request_second"), sink=None)
    assert got.where("measurement LIKE 'cmi_request%'").count() == alone.count() > 0
