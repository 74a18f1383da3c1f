"""Findings that somebody has to act on: double bookings, supplier outages, traffic alerts, lost records, host load.

Each job reads the current state of its tables, whole history included.  Groups that may be large
(a busy supplier, host or account) are cut by time before rows are put in order, so no group has
to fit in one task.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse.functions.time import parse_event_time
from hotelpulse.plans import sqltext as S
from hotelpulse.sources.tables import current_table

WINDOW_SECONDS = 300
HOUR_MS = 3_600_000
#: Windows that an account's traffic is compared with.
LOOK_BACK = 12
FAMILY_TABLES = {"search": "search_request_second", "pre_book": "pre_book_request_second", "book": "book_request_second"}
#: Kind of request in a proxy record, and the table that should hold it.
PROXIED = {8: "search_request_second", 1: "pre_book_request_second", 7: "book_request_second"}


def succeeded(flag: str = "success") -> Column:
    return F.coalesce(F.lower(F.trim(flag)) == "true", F.lit(False))


def double_bookings(spark: SparkSession, tables: str) -> DataFrame:
    """Successful bookings of an offer that was booked before, with the suppliers that confirmed them.

    Bookings of one pre-booking book the same offer.  A retry after a failed booking is none of them.
    """
    booked = current_table(spark, tables, "book_request_second", ["pre_book_query_uuid", "trade_id", "success"])
    offers = booked.where(succeeded() & (F.col("pre_book_query_uuid") != "")).groupBy("pre_book_query_uuid", "query_uuid").agg(
        F.min(F.struct("query_second", "trade_id")).alias("first")
    )
    original = offers.groupBy("pre_book_query_uuid").agg(
        F.min(F.struct("first.query_second", "query_uuid")).alias("original"), F.count(F.lit(1)).alias("bookings")
    )
    again = offers.join(original.where("bookings > 1"), "pre_book_query_uuid").where("query_uuid <> original.query_uuid")
    calls = current_table(spark, tables, "supplier_book_request_second", ["success"]).where(succeeded())
    confirmed = calls.join(again.select("query_uuid").distinct(), "query_uuid", "left_semi")
    confirmed = confirmed.groupBy("query_uuid").agg(F.array_sort(F.collect_set("source")).alias("confirmed_by"))
    return again.join(confirmed, "query_uuid", "left").select(
        "query_uuid", "pre_book_query_uuid", F.col("original.query_uuid").alias("original_query_uuid"), F.col("first.trade_id").alias("trade_id"),
        (F.col("first.query_second") - F.col("original.query_second")).alias("seconds_after"),
        F.coalesce("confirmed_by", F.array().cast("array<string>")).alias("confirmed_by"),
    )


def host_peak_load(spark: SparkSession, tables: str) -> DataFrame:
    """How many requests each host handles at once, hour by hour.

    A request counts from its start up to its end, to the millisecond, in every hour it touches.  Starts and ends are
    summed per millisecond before they are put in order, so an hour of a host has a bounded number of rows.
    """
    def times(name: str) -> DataFrame:
        info = "request_info" if name == "search_request_second" else None
        rows = current_table(spark, tables, name, ["host", *([info] if info else ["start_utc_timestamp", "end_utc_timestamp"])])
        start, end = (F.unix_millis(parse_event_time(f"{info}.{c}" if info else c)) for c in ("start_utc_timestamp", "end_utc_timestamp"))
        return rows.select("host", start.alias("start"), end.alias("end")).where("end > start")

    flights = functools.reduce(DataFrame.unionByName, [times(t) for t in FAMILY_TABLES.values()])
    first, last = (F.floor(c / HOUR_MS) for c in (F.col("start"), F.col("end") - 1))
    hourly = flights.select("*", F.explode(F.sequence(first, last)).alias("hour"))
    begin = F.greatest("start", F.col("hour") * HOUR_MS)
    end = F.least("end", (F.col("hour") + 1) * HOUR_MS)
    moments = F.array(F.struct(begin.alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change")))
    changes = hourly.select("host", "hour", F.explode(moments).alias("m")).groupBy("host", "hour", "m.at").agg(
        F.sum("m.change").alias("change"), F.count_if(F.col("m.change") > 0).alias("started")
    )
    order = Window.partitionBy("host", "hour").orderBy("at")
    load = changes.select("*", F.sum("change").over(order).alias("load"), (F.lead("at").over(order) - F.col("at")).alias("ms"))
    peak = F.max(F.struct("load", (-F.col("at")).alias("before"))).alias("peak")
    totals = load.groupBy("host", "hour").agg(
        F.sum("started").alias("request_count"), peak,
        F.coalesce(F.sum(F.when(F.col("load") > 0, F.col("ms"))), F.lit(0)).alias("busy_ms"), F.sum(F.col("load") * F.col("ms")).alias("total_ms"),
    )
    return totals.select(
        "host", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "request_count", F.col("peak.load").alias("peak_count"),
        F.timestamp_millis(-F.col("peak.before")).alias("peak_time"), "busy_ms", (F.col("total_ms") / HOUR_MS).alias("mean_count"),
    )


def missing_records(spark: SparkSession, tables: str) -> DataFrame:
    """Per hour, how many records that stored records point to were never stored.

    Each table is resolved once.  Its rows give links: a link names an id, the table that should hold a record with it,
    and whether the row itself is a record with that id.  Links are counted per hour before all links of an id meet, so
    an id that many rows point to has few rows there.
    """
    search, pre_book, book = FAMILY_TABLES.values()
    proxy, search_calls, book_calls = "query_proxy_request_second", "supplier_search_request_second", "supplier_book_request_second"
    stored_tables = [search, pre_book, book, proxy, search_calls, book_calls]
    number = {name: F.lit(i) for i, name in enumerate(stored_tables)}  # links hold numbers for names, as there are many links
    none = F.lit(None).cast("string")

    def link(expected: Column, uuid: str = "query_uuid", source: Column = none, stored: bool = False) -> Column:
        return F.struct(F.col(uuid).alias("id"), source.alias("source"), expected.alias("expected"), F.lit(stored).alias("stored"))

    def record(expected: Column, source: Column = none) -> Column:
        return link(expected, source=source, stored=True)

    proxied = F.coalesce(*[F.when(F.col("search_query_type") == kind, number[name]) for kind, name in PROXIED.items()])
    suppliers = F.filter(F.array_distinct("response_info.suppliers_searched"), lambda name: name != "")
    asked = F.transform(F.coalesce(suppliers, F.array().cast("array<string>")), lambda name: link(number[search_calls], source=name))
    to_search, to_pre_book = link(number[search], "search_query_uuid"), link(number[pre_book], "pre_book_query_uuid")
    links = {
        search: (["response_info"], F.concat(F.array(record(number[proxy])), asked)),
        pre_book: (["search_query_uuid"], F.array(record(number[proxy]), to_search)),
        book: (["search_query_uuid", "pre_book_query_uuid"], F.array(record(number[proxy]), to_search, to_pre_book)),
        proxy: (["search_query_type"], F.array(record(proxied))),
        search_calls: ([], F.array(record(number[search], F.col("source")))),
        book_calls: ([], F.array(record(number[book]))),
    }
    hour = F.floor(F.col("query_second") / 3600).alias("hour")
    linked = [
        current_table(spark, tables, name, columns).select(number[name].alias("table"), hour, F.inline(found))
        for name, (columns, found) in links.items()
    ]
    key = ["table", "hour", "id", "source", "expected", "stored"]
    counted = functools.reduce(DataFrame.unionByName, linked).where("id <> ''").groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    # Only a supplier search call is expected from a certain source.
    wanted = F.struct(F.col("expected").alias("table"), F.when(F.col("expected") == number[search_calls], F.col("source")).alias("source"))
    records = F.collect_set(F.when(F.col("stored"), F.struct("table", "source"))).over(Window.partitionBy("id"))
    met = counted.withColumn("records", records).where(F.col("expected").isNotNull()).withColumn("met", F.array_contains("records", wanted))
    totals = met.groupBy("table", "expected", "hour").agg(
        F.sum("n").alias("expected_count"), F.sum(F.when(F.col("met"), 0).otherwise(F.col("n"))).alias("missing_count")
    )
    names = F.array(*[F.lit(name) for name in stored_tables])
    return totals.select(
        names[F.col("table")].alias("table_name"), names[F.col("expected")].alias("expected_table"), F.timestamp_seconds(F.col("hour") * 3600).alias("hour"),
        "expected_count", "missing_count", (F.col("missing_count") / F.col("expected_count")).alias("missing_share"),
    )


def supplier_outages(spark: SparkSession, tables: str, min_calls: int = 3) -> DataFrame:
    """Unbroken runs of at least ``min_calls`` failed calls per supplier, and the searches they left without an answer.

    A run is named by the last successful call before it, which is also what names the call that ends it.  That call
    is looked up within five minutes first and among the last successes of earlier five minutes after, so a busy
    supplier's calls are never sorted in one place.
    """
    calls = current_table(spark, tables, "supplier_search_request_second", ["timeout", "success"])
    timeout = F.coalesce(F.col("timeout") == 1, F.lit(False))
    calls = calls.select(
        "source", "query_uuid", F.struct("query_second", "query_uuid").alias("at"), timeout.alias("timeout"), (~succeeded() | timeout).alias("failed"),
        F.floor(F.col("query_second") / WINDOW_SECONDS).alias("part"),
    )
    success = F.when(~F.col("failed"), F.col("at"))
    before = Window.partitionBy("source", "part").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    near = calls.withColumn("near", F.last(success, ignorenulls=True).over(before))
    parts = calls.groupBy("source", "part").agg(F.max(success).alias("last"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("source").alias("of"), F.col("part").alias("in"), F.last("last", ignorenulls=True).over(earlier).alias("far"))
    named = near.join(parts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("in"))).withColumn("run", F.coalesce("near", "far"))
    failed = F.col("failed")
    per_search = named.groupBy("source", "run", "query_uuid").agg(
        F.min(F.when(failed, F.col("at"))).alias("first"), F.min(F.when(~failed, F.col("at.query_second"))).alias("ended"),
        F.count_if(failed).alias("failures"), F.count_if(failed & F.col("timeout")).alias("timeouts"),
    )
    answered = calls.where(~failed).select("query_uuid").distinct().withColumn("answered", F.lit(True))
    out = per_search.join(answered, "query_uuid", "left").groupBy("source", "run").agg(
        F.min("first").alias("first"), F.min("ended").alias("end_second"), F.sum("failures").alias("failed_count"), F.sum("timeouts").alias("timeout_count"),
        F.count_if(F.col("failures") > 0).alias("search_count"), F.count_if((F.col("failures") > 0) & F.col("answered").isNull()).alias("unanswered_count"),
    )
    return out.where(F.col("failed_count") >= max(min_calls, 1)).select(
        "source", F.col("first.query_second").alias("start_second"), F.col("first.query_uuid").alias("first_query_uuid"),
        "end_second", "failed_count", "timeout_count", "search_count", "unanswered_count",
    )


def traffic_alerts(spark: SparkSession, tables: str, threshold: float = 4) -> DataFrame:
    """Accounts whose searches, pre-bookings or bookings surge or fall silent against their own last hour.

    Each window's count is sent to the windows that look back on it, so silent windows are judged too and no account's
    history is sorted.  A window that neither has nor looks back on a request cannot raise an alert.
    """
    if threshold <= 0:
        raise ValueError("the threshold must be positive")

    def counts(family: str, table: str) -> DataFrame:
        nested = table == "search_request_second"
        rows = current_table(spark, tables, table, ["request_info" if nested else "trade_id"])
        trade = F.col("request_info.trade_id" if nested else "trade_id")
        return rows.groupBy(F.lit(family).alias("family"), trade.alias("trade_id"), F.floor(F.col("query_second") / WINDOW_SECONDS).alias("window")).count()

    per_window = functools.reduce(DataFrame.unionByName, [counts(*item) for item in FAMILY_TABLES.items()])
    span = per_window.groupBy("family").agg((F.min("window") + LOOK_BACK).alias("from"), F.max("window").alias("to"))
    seen = per_window.select("family", "trade_id", "window", "count", F.explode(F.sequence(F.lit(0), F.lit(LOOK_BACK))).alias("later"))
    judged = seen.groupBy("family", "trade_id", (F.col("window") + F.col("later")).alias("window")).agg(
        F.sum(F.when(F.col("later") == 0, F.col("count")).otherwise(0)).alias("request_count"),
        F.collect_list(F.when(F.col("later") > 0, F.col("count"))).alias("past"),
    ).join(F.broadcast(span), "family").where("window BETWEEN from AND to")  # one row per family
    past = F.array_sort(F.concat("past", F.array_repeat(F.lit(0).cast("bigint"), F.lit(LOOK_BACK) - F.size("past"))))
    scored = judged.withColumn("past", past).withColumn("expected_count", (F.col("past")[LOOK_BACK // 2 - 1] + F.col("past")[LOOK_BACK // 2]) / 2)
    score = (F.col("request_count") - F.col("expected_count")) / F.sqrt(F.col("expected_count") + 1)
    return scored.withColumn("score", score).where(F.abs("score") >= threshold).select(
        "family", "trade_id", F.timestamp_seconds((F.col("window") + 1) * WINDOW_SECONDS).alias("time"),
        F.when(F.col("score") > 0, "surge").otherwise("drop").alias("alert"), "request_count", "expected_count", "score",
    )


# -- the same results in SQL ------------------------------------------------

_SOURCE_KEY = "query_second, query_uuid, source"
DOUBLE_BOOKINGS_SQL = f"""
    WITH b AS (SELECT pre_book_query_uuid AS offer, query_uuid, min(query_second) AS s, arg_min(struct_pack(t := trade_id), query_second).t AS trade_id
               FROM {S.latest('book_request_second')} WHERE lower(trim(success)) = 'true' AND pre_book_query_uuid <> '' GROUP BY ALL),
    o AS (SELECT *, first_value(query_uuid) OVER w AS original, s - first_value(s) OVER w AS later, row_number() OVER w AS n
          FROM b WINDOW w AS (PARTITION BY offer ORDER BY s, query_uuid)),
    c AS (SELECT query_uuid, list_sort(list(DISTINCT source) FILTER (source IS NOT NULL)) AS sources
          FROM {S.latest('supplier_book_request_second', key=_SOURCE_KEY)} WHERE lower(trim(success)) = 'true' GROUP BY query_uuid)
    SELECT o.query_uuid, offer, original, trade_id, later, coalesce(sources, []) FROM o LEFT JOIN c USING (query_uuid) WHERE n > 1"""

_FLIGHTS = " UNION ALL ".join(
    f"SELECT host, epoch_ms({S.ts(p + 'start_utc_timestamp')}) AS s, epoch_ms({S.ts(p + 'end_utc_timestamp')}) AS e FROM {S.latest(t)}"
    for t, p in ((t, "request_info." if f == "search" else "") for f, t in FAMILY_TABLES.items())
)
HOST_PEAK_LOAD_SQL = f"""
    WITH f AS (SELECT host, s, e, unnest(range(s // {HOUR_MS}, (e - 1) // {HOUR_MS} + 1)) AS h FROM ({_FLIGHTS}) WHERE e > s),
    p AS (SELECT host, h, greatest(s, h * {HOUR_MS}) AS s, least(e, (h + 1) * {HOUR_MS}) AS e FROM f),
    m AS (SELECT host, h, ms_at, sum(d) AS d FROM (SELECT host, h, s AS ms_at, 1 AS d FROM p UNION ALL SELECT host, h, e, -1 FROM p) GROUP BY ALL),
    l AS (SELECT *, sum(d) OVER w AS load, lead(ms_at) OVER w - ms_at AS ms FROM m WINDOW w AS (PARTITION BY host, h ORDER BY ms_at)),
    k AS (SELECT host, h, load::BIGINT AS load, ms_at FROM l QUALIFY row_number() OVER (PARTITION BY host, h ORDER BY load DESC, ms_at) = 1),
    b AS (SELECT host, h, sum(ms) FILTER (load > 0)::BIGINT AS busy FROM l GROUP BY ALL),
    t AS (SELECT host, h, count(*) AS n, sum(e - s) / {HOUR_MS} AS mean FROM p GROUP BY ALL)
    SELECT t.host, make_timestamp(t.h * 3600000000), n, load, make_timestamp(ms_at * 1000), busy, mean
    FROM t JOIN k ON k.host IS NOT DISTINCT FROM t.host AND k.h = t.h JOIN b ON b.host IS NOT DISTINCT FROM t.host AND b.h = t.h"""


def _missing_sql() -> str:
    search, pre_book, book = FAMILY_TABLES.values()
    proxy, search_calls, book_calls = "query_proxy_request_second", "supplier_search_request_second", "supplier_book_request_second"

    def part(name: str, table: str, uuid: str = "query_uuid", where: str = "TRUE") -> str:
        rows = S.latest(name, key=_SOURCE_KEY if name in (search_calls, book_calls) else "query_second, query_uuid")
        return (f"SELECT '{name}' AS name, '{table}' AS expected, query_second // 3600 AS h, {uuid} IN (SELECT query_uuid FROM {table}) AS met "
                f"FROM {rows} WHERE {uuid} <> '' AND {where}")

    parts = [part(name, proxy) for name in (search, pre_book, book)]
    parts += [part(proxy, name, where=f"search_query_type = {kind}") for kind, name in PROXIED.items()]
    parts += [part(search_calls, search), part(book_calls, book), part(book, pre_book, "pre_book_query_uuid")]
    parts += [part(name, search, "search_query_uuid") for name in (pre_book, book)]
    parts.append(f"""SELECT '{search}', '{search_calls}', query_second // 3600, (query_uuid, name) IN (SELECT (query_uuid, source) FROM {search_calls} WHERE source IS NOT NULL)
        FROM (SELECT query_second, query_uuid, unnest(list_distinct(response_info.suppliers_searched)) AS name FROM {S.latest(search)})
        WHERE query_uuid <> '' AND name <> ''""")
    return f"""SELECT name, expected, make_timestamp(h * 3600000000), count(*), count(*) FILTER (NOT met), count(*) FILTER (NOT met) / count(*)
        FROM ({' UNION ALL '.join(parts)}) GROUP BY name, expected, h"""


MISSING_RECORDS_SQL = _missing_sql()

SUPPLIER_OUTAGES_SQL = f"""
    WITH c AS (SELECT source, query_second AS s, query_uuid AS u, coalesce(timeout = 1, false) AS late,
                      late OR coalesce(lower(trim(success)) <> 'true', true) AS failed
               FROM {S.latest('supplier_search_request_second', key=_SOURCE_KEY)}),
    r AS (SELECT *, count(*) FILTER (NOT failed) OVER w AS run, min(s) FILTER (NOT failed) OVER (w ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ended
          FROM c WINDOW w AS (PARTITION BY source ORDER BY s, u))
    SELECT source, min(s), arg_min(u, (s, u)), any_value(ended), count(*), count(*) FILTER (late), count(DISTINCT u),
           count(DISTINCT u) FILTER (u NOT IN (SELECT u FROM c WHERE NOT failed))
    FROM r WHERE failed GROUP BY source, run HAVING count(*) >= 3"""

_COUNTED = " UNION ALL ".join(
    f"SELECT '{f}' AS family, {'request_info.' if f == 'search' else ''}trade_id AS trade_id, query_second // 300 AS w FROM {S.latest(t)}"
    for f, t in FAMILY_TABLES.items()
)
TRAFFIC_ALERTS_SQL = f"""
    WITH r AS ({_COUNTED}),
    grid AS (SELECT family, trade_id, w FROM (SELECT DISTINCT family, trade_id FROM r)
             JOIN (SELECT family, unnest(range(min(w), max(w) + 1)) AS w FROM r GROUP BY family) USING (family)),
    n AS (SELECT g.family, g.trade_id, g.w, count(r.family) AS n FROM grid g
          LEFT JOIN r ON r.family = g.family AND r.trade_id IS NOT DISTINCT FROM g.trade_id AND r.w = g.w GROUP BY ALL),
    e AS (SELECT *, median(n) OVER p AS expected, count(*) OVER p AS before FROM n
          WINDOW p AS (PARTITION BY family, trade_id ORDER BY w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING)),
    s AS (SELECT *, (n - expected) / sqrt(expected + 1) AS score FROM e WHERE before = 12)
    SELECT family, trade_id, make_timestamp((w + 1) * 300000000), CASE WHEN score > 0 THEN 'surge' ELSE 'drop' END, n, expected, score
    FROM s WHERE abs(score) >= 4"""
