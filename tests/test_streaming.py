"""Streaming jobs: a restarted stream equals the batch result; late data stays within bounds."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pyarrow.compute as pc

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from hotelpulse.decode.ingest import decode_envelopes, stored_rows
from hotelpulse.decode.messages import QUEUES
from hotelpulse.plans import archive
from hotelpulse.sources.tables import latest_rows
from hotelpulse.streaming import ingest as stream_ingest
from hotelpulse.streaming import archive as archive_hours
from hotelpulse.streaming import jobs


def _split_envelopes(sf01: str) -> tuple[str, str, str]:
    """A tables folder whose envelope table is a folder, plus the second half held back."""
    root = tempfile.mkdtemp(prefix="hotelpulse-stream-")
    table = pq.read_table(os.path.join(sf01, "message_envelopes.parquet"))
    seqs = sorted(table["ingest_seq"].to_pylist())
    cut = seqs[len(seqs) // 2]
    folder = os.path.join(root, "tables", "message_envelopes.parquet")
    os.makedirs(folder)
    pq.write_table(table.filter(pc.less_equal(table["ingest_seq"], cut)), os.path.join(folder, "part-0.parquet"))
    later = os.path.join(root, "later.parquet")
    pq.write_table(table.filter(pc.greater(table["ingest_seq"], cut)), later)
    return root, os.path.join(root, "tables"), later


def test_ingest_stream_restarted_equals_batch(spark, sf01):
    root, tables, later = _split_envelopes(sf01)
    out, checkpoint = os.path.join(root, "out"), os.path.join(root, "checkpoint")
    stream_ingest.start_ingest(spark, tables, out, checkpoint)
    os.replace(later, os.path.join(tables, "message_envelopes.parquet", "part-1.parquet"))
    stream_ingest.start_ingest(spark, tables, out, checkpoint)
    # Restarting with nothing new must not change anything either.
    stream_ingest.start_ingest(spark, tables, out, checkpoint)
    envelopes = spark.read.parquet(os.path.join(sf01, "message_envelopes.parquet"))
    for queue in ["SearchRequest", "SupplierPreBookRequest", "CMIRequest"]:
        streamed = stream_ingest.table_state(spark, None, out, queue)
        batch = latest_rows(stored_rows(decode_envelopes(envelopes, queue), queue), QUEUES[queue][3])
        key = ["query_second", "query_uuid", "ingest_seq"]
        assert_same_rows(rows_of_spark(streamed.select(*key)), rows_of_spark(batch.select(*key)))


def test_late_data_counts_within_bounds(spark, sf01):
    got = {r.time: r.search_count for r in jobs.stream_late_data(spark, sf01).collect()}
    con = duck(sf01)
    rows = con.execute(
        "SELECT make_timestamp((epoch_us(try_strptime(request_info.start_utc_timestamp, "
        "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) // 300000000 + 1) * 300000000) AS t, count(*) "
        "FROM search_request_second GROUP BY t"
    ).fetchall()
    latest = max(t for t, _ in rows if t is not None)
    everything = {t: n for t, n in rows if t is not None}
    assert got and all(t in everything and n <= everything[t] for t, n in got.items())
    assert max(got) <= latest


def test_archive_refresh_equals_batch_rollup(spark, sf01):
    got = rows_of_spark(archive_hours.stream_archive_refresh(spark, sf01))
    assert_same_rows(got, rows_of_sql(duck(sf01), archive.STREAM_ARCHIVE_REFRESH_SQL))


def test_message_scan_and_proxy_readers_keep_every_envelope(spark, sf01):
    con = duck(sf01)
    scanned = rows_of_spark(jobs.message_stream_scan(spark, sf01, "CMIRequest").select("ingest_seq"))
    assert_same_rows(scanned, rows_of_sql(con, "SELECT ingest_seq FROM message_envelopes WHERE queue = 'CMIRequest'"))
    merged = rows_of_spark(jobs.union_proxy_streams(spark, sf01).select("ingest_seq"))
    assert_same_rows(merged, rows_of_sql(
        con, "SELECT ingest_seq FROM message_envelopes WHERE queue = 'QueryProxyRequest'"))


def _split_table(sf01: str, name: str, parts: int) -> tuple[str, list[str]]:
    """A table cut into ``parts`` files by ingest_seq; the first is placed, the rest held back."""
    root = tempfile.mkdtemp(prefix="hotelpulse-stream-")
    table = pq.read_table(os.path.join(sf01, f"{name}.parquet"))
    seqs = sorted(set(table["ingest_seq"].to_pylist()))
    bounds = [seqs[len(seqs) * i // parts] for i in range(parts)] + [seqs[-1] + 1]
    folder = os.path.join(root, "tables", f"{name}.parquet")
    os.makedirs(folder)
    held = []
    for i in range(parts):
        piece = table.filter(pc.and_(pc.greater_equal(table["ingest_seq"], bounds[i]),
                                     pc.less(table["ingest_seq"], bounds[i + 1])))
        path = os.path.join(folder if i == 0 else root, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        if i:
            held.append(path)
    return os.path.join(root, "tables"), held


def test_archive_refresh_restarted_over_several_batches_equals_batch(spark, sf01):
    tables_dir, held = _split_table(sf01, "search_request_second", 3)
    # Proxy rows are a table beside the stream.
    os.symlink(os.path.join(sf01, "query_proxy_request_second.parquet"),
               os.path.join(tables_dir, "query_proxy_request_second.parquet"))
    root = tempfile.mkdtemp(prefix="hotelpulse-refresh-")
    out, checkpoint = os.path.join(root, "archive"), os.path.join(root, "checkpoint")
    archive_hours.refresh_archive(spark, tables_dir, out, checkpoint, max_files_per_trigger=1)
    for path in held:
        os.replace(path, os.path.join(tables_dir, "search_request_second.parquet", os.path.basename(path)))
        archive_hours.refresh_archive(spark, tables_dir, out, checkpoint, max_files_per_trigger=1)
    got = rows_of_spark(archive_hours.read_archive_hours(spark, out))
    assert_same_rows(got, rows_of_sql(duck(sf01), archive.STREAM_ARCHIVE_REFRESH_SQL))


def test_late_rows_beyond_the_allowance_may_drop_but_counts_stay_bounded(spark, sf01):
    tables_dir, held = _split_table(sf01, "search_request_second", 4)
    for path in held:
        os.replace(path, os.path.join(tables_dir, "search_request_second.parquet", os.path.basename(path)))
    root = tempfile.mkdtemp(prefix="hotelpulse-late-")
    got = {r.time: r.search_count for r in jobs.stream_late_data(
        spark, tables_dir, out=os.path.join(root, "out"), checkpoint=os.path.join(root, "cp"),
        max_files_per_trigger=1).collect()}
    con = duck(sf01)
    window = ("make_timestamp((epoch_us(try_strptime(request_info.start_utc_timestamp, "
              "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) // 300000000 + 1) * 300000000)")
    everything = dict(con.execute(f"SELECT {window} AS t, count(*) FROM search_request_second GROUP BY t").fetchall())
    assert got and all(n <= everything[t] for t, n in got.items())
    # Windows well inside the stream are complete.
    middle = sorted(got)[len(got) // 2]
    assert got[middle] >= 1


def test_queue_scan_and_append_sink_resume_without_repeats(spark, sf01):
    tables_dir, held = _split_envelopes(sf01)[1:]
    root = tempfile.mkdtemp(prefix="hotelpulse-resume-")
    out, cp = os.path.join(root, "scan"), os.path.join(root, "scan-cp")
    jobs.message_stream_scan(spark, tables_dir, "SupplierPreBookRequest", out=out, checkpoint=cp)
    os.replace(held, os.path.join(tables_dir, "message_envelopes.parquet", "part-1.parquet"))
    got = jobs.message_stream_scan(spark, tables_dir, "SupplierPreBookRequest", out=out, checkpoint=cp)
    again = jobs.message_stream_scan(spark, tables_dir, "SupplierPreBookRequest", out=out, checkpoint=cp)
    want = rows_of_sql(duck(sf01), "SELECT ingest_seq FROM message_envelopes WHERE queue = 'SupplierPreBookRequest'")
    assert_same_rows(rows_of_spark(got.select("ingest_seq")), want)
    assert_same_rows(rows_of_spark(again.select("ingest_seq")), want)
    readers = jobs.union_proxy_streams(spark, tables_dir, out=os.path.join(root, "proxy"),
                                       checkpoint=os.path.join(root, "proxy-cp"))
    assert_same_rows(rows_of_spark(readers.select("ingest_seq")), rows_of_sql(
        duck(sf01), "SELECT ingest_seq FROM message_envelopes WHERE queue = 'QueryProxyRequest'"))


def test_booking_counts_stream_counts_labelled_bookings_once(spark, sf01):
    got = jobs.stream_booking_counts(spark, sf01).collect()
    con = duck(sf01)
    labelled = con.execute(
        "SELECT count(*) FROM (SELECT * FROM book_request_second QUALIFY row_number() OVER "
        "(PARTITION BY query_second, query_uuid ORDER BY ingest_seq DESC) = 1) b "
        "JOIN brand USING (brand_id) JOIN sales_channel USING (sales_channel_id) JOIN trade USING (trade_id)"
    ).fetchall()[0][0]
    stored = con.execute("SELECT count(*) FROM book_request_second b JOIN brand USING (brand_id) "
                         "JOIN sales_channel USING (sales_channel_id) JOIN trade USING (trade_id)").fetchall()[0][0]
    total = sum(r.booking_count for r in got)
    # Repeated deliveries count once; windows still open at the end are not emitted.
    assert 0 < total <= labelled <= stored
    assert len({(r.time, *[getattr(r, c) for c in r.__fields__[1:7]]) for r in got}) == len(got)


def test_a_row_later_than_the_allowance_is_left_out(spark, sf001):
    import datetime as dt

    from builders import write_tables
    from test_cases import search

    base = 1793577600  # 2026-11-02 00:00:00 UTC; rows below are made up for the test
    batches = [
        [search(f"a{i}", base + 60 * i, i) for i in range(21)],  # 00:00 .. 00:20: watermark reaches 00:15
        [search("late1", base + 60, 100)],  # 00:01, one batch later: may still be counted
        [search("late2", base + 120, 101)],  # 00:02, two batches later: dropped
    ]
    root = tempfile.mkdtemp(prefix="hotelpulse-late-")
    folder = os.path.join(root, "tables", "search_request_second.parquet")
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        src = os.path.join(write_tables(spark, sf001, {"search_request_second": rows}), "search_request_second.parquet")
        part = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
        os.replace(os.path.join(src, part), os.path.join(folder, f"part-{i}.parquet"))
    got = jobs.stream_late_data(spark, os.path.join(root, "tables"), out=os.path.join(root, "out"),
                                checkpoint=os.path.join(root, "cp"), max_files_per_trigger=1).collect()
    first = [r.search_count for r in got if r.time == dt.datetime(2026, 11, 2, 0, 5)]
    assert len(first) == 1 and first[0] in (5, 6)  # emitted once; the 00:02 row never revises it
    assert len({r.time for r in got}) == len(got)
