"""Reports over all stored requests: holdups by suppliers, repeated searches, errors and the booking funnel.

Each reads the current state of its tables.  Frequent keys never meet in one task as rows: what
a report needs of a group is aggregated before the shuffle, or the group is split by time.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hotelpulse.functions.labels import adults_total, children_total
from hotelpulse.functions.time import latency_seconds, parse_event_time, window_end
from hotelpulse.plans import sqltext as S
from hotelpulse.sources.tables import REQUEST_TABLES, current_table, key_of

#: Tables whose rows carry errors, and where each keeps its stack trace.
ERROR_TABLES = {
    t: "response_info.error_stack_trace" if t == "search_request_second" else "error_stack_trace"
    for t in REQUEST_TABLES if t != "supplier_pre_book_request_second"
}
TRIP = ["trade_id", "brand_id", "sales_channel_id", "search_geo_level", "geo_level1_id", "geo_level2_id", "arrival_date", "duration"]


def supplier_search_holdups(spark: SparkSession, tables: str) -> DataFrame:
    """How often each supplier answers a search last, and how long the search waits for it alone.

    A supplier's end in a search is its latest readable one.  The last supplier held the search up by the time since
    the next one's end; none did where the latest end is shared or only one supplier has an end.
    """
    calls = current_table(spark, tables, "supplier_search_request_second", ["end_utc_timestamp", "timeout"])
    end = F.unix_millis(parse_event_time("end_utc_timestamp"))
    per_search = calls.groupBy("query_uuid", "source").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(end.isNull()).alias("unread"),
        F.sum(F.coalesce("timeout", F.lit(0))).cast("bigint").alias("timeouts"),
        F.max(end).alias("end"),
    )
    # The two latest ends come from two mergeable aggregates, so a search's calls are never sorted together.
    ended = per_search.where("end IS NOT NULL")
    latest = ended.groupBy("query_uuid").agg(F.max(F.struct("end", "source")).alias("latest"))
    others = ended.join(latest, "query_uuid").where(~F.col("source").eqNullSafe(F.col("latest.source")))
    held = others.groupBy("query_uuid", "latest").agg(F.max("end").alias("next")).where("next < latest.end")
    held = held.groupBy("latest.source").agg(
        F.count(F.lit(1)).alias("held_up_count"),
        F.sum(F.col("latest.end") - F.col("next")).alias("held_up_ms"),
        F.max(F.col("latest.end") - F.col("next")).alias("max_held_up_ms"),
    )
    totals = per_search.groupBy("source").agg(
        F.sum("calls").alias("call_count"), F.count(F.lit(1)).alias("search_count"),
        F.sum("unread").alias("unread_end_count"), F.sum("timeouts").alias("timeout_count"),
    )
    joined = totals.join(held.withColumnRenamed("source", "held_by"), F.col("source").eqNullSafe(F.col("held_by")), "left")
    measures = ["held_up_count", "held_up_ms", "max_held_up_ms"]
    return joined.select(*totals.columns, *[F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures])


def repeated_search_load(spark: SparkSession, tables: str, max_age: int = 300) -> DataFrame:
    """How much of each account's searches asks again for the same trip within ``max_age`` seconds, and its cost.

    Only the search just before matters: if it is too old, so are all earlier ones.  Trips are therefore cut into
    stretches of time, and a stretch's first search is compared with the last one of the stretch before, which keeps
    a trip that is asked for all day from filling one task.
    """
    info = F.col("request_info")

    def as_set(c: str) -> Column:
        return F.array_sort(F.array_distinct(F.coalesce(info[c], F.array().cast("array<int>"))))

    trip = F.struct(*[info[c].alias(c) for c in TRIP], adults_total("request_info.rooms"), children_total("request_info.rooms"),
                    as_set("property_reference_ids"), as_set("property_ids"))
    searches = current_table(spark, tables, "search_request_second", ["request_info"]).select(
        "query_second", "query_uuid", info["trade_id"].alias("trade_id"),
        F.sha2(F.to_json(trip, {"ignoreNullFields": "false"}), 256).alias("trip"),  # ids may be hundreds long
        F.coalesce(latency_seconds("request_info.start_utc_timestamp", "request_info.end_utc_timestamp"), F.lit(0)).alias("seconds"),
    )
    stretch = max(max_age, 1)
    searches = searches.withColumn("stretch", F.floor(F.col("query_second") / stretch))
    order = Window.partitionBy("trip", "stretch").orderBy("query_second", "query_uuid")
    before = searches.withColumn("before", F.lag("query_second").over(order))
    # A search up to `max_age` older lies in the same stretch or in the one before.
    ends = searches.groupBy("trip", (F.col("stretch") + 1).alias("stretch")).agg(F.max("query_second").alias("last"))
    judged = before.join(ends, ["trip", "stretch"], "left").withColumn("before", F.coalesce("before", "last"))
    repeat = F.coalesce(F.col("query_second") - F.col("before") <= max_age, F.lit(False))
    per_trip = judged.groupBy("trade_id", "trip").agg(
        F.count(F.lit(1)).alias("searches"), F.count_if(repeat).alias("repeats"),
        F.sum(F.when(repeat, F.col("seconds")).otherwise(0)).alias("seconds"),
    )
    totals = per_trip.groupBy("trade_id").agg(
        F.sum("searches").alias("search_count"), F.count(F.lit(1)).alias("trip_count"),
        F.sum("repeats").alias("repeat_count"), F.sum("seconds").alias("repeat_seconds"),
    )
    return totals.withColumn("repeat_share", F.col("repeat_count") / F.col("search_count"))


def error_report(spark: SparkSession, tables: str) -> DataFrame:
    """Which errors occur in each kind of request, how often, on how many hosts, since when, and when they peaked.

    An error is a stack trace with more than white space.  Its first such line gives the class (before the first
    colon) and a message template in which numbers are ``#``.
    """
    def rows_of(table: str) -> DataFrame:
        trace = ERROR_TABLES[table]
        columns = ["response_info" if "." in trace else trace, "host"]
        return current_table(spark, tables, table, columns).select(
            F.lit(table).alias("table_name"), "query_second", "query_uuid", "host",
            F.regexp_extract(F.coalesce(trace, F.lit("")), r"[^ \t\r\n][^\r\n]*", 0).alias("line"),
        )

    rows = functools.reduce(DataFrame.unionByName, [rows_of(t) for t in ERROR_TABLES])
    errors = rows.where("line <> ''").withColumn("colon", F.locate(":", "line"))
    error_class = F.when(F.col("colon") > 0, F.expr("substring(line, 1, colon - 1)")).otherwise(F.col("line"))
    text = F.when(F.col("colon") > 0, F.expr("substring(line, colon + 1)")).otherwise("")
    errors = errors.select(
        "table_name", _trimmed(error_class).alias("error_class"),
        F.regexp_replace(_trimmed(text), "[0-9]+", "#").alias("error_text"), "query_second", "query_uuid", "host",
        window_end(F.timestamp_seconds("query_second"), 300).alias("window"),
    )
    key = ["table_name", "error_class", "error_text"]
    windows = errors.groupBy(*key, "window").agg(
        F.count(F.lit(1)).alias("errors"), F.min("query_second").alias("first"), F.max("query_second").alias("last")
    )
    peak = F.max_by(F.struct("window", "errors"), F.struct("errors", -F.unix_seconds("window")))
    totals = windows.groupBy(*key).agg(
        F.sum("errors").alias("error_count"), F.min("first").alias("first_second"), F.max("last").alias("last_second"), peak.alias("peak")
    )
    counted = errors.groupBy(*key).agg(
        F.count_distinct("query_uuid").alias("request_count"), F.count_distinct("host").alias("host_count")
    )
    stored = rows.groupBy("table_name").count()
    return totals.join(counted, key).join(stored, "table_name").select(
        *key, "error_count", "request_count", "host_count", "first_second", "last_second",
        F.col("peak.window").alias("peak_time"), F.col("peak.errors").alias("peak_count"),
        (F.col("error_count") / F.col("count")).alias("error_share"),
    )


def _trimmed(text: Column) -> Column:
    return F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def booking_funnel(spark: SparkSession, tables: str) -> DataFrame:
    """How many searches lead to a pre-booking and to a successful booking, per account, brand and channel.

    Pre-bookings and bookings count for the search they name; those that name no stored search are counted apart,
    by their own ids.
    """
    ids = ["trade_id", "brand_id", "sales_channel_id"]
    searches = current_table(spark, tables, "search_request_second", ["request_info"]).select(
        "query_uuid", *[F.col(f"request_info.{c}").alias(c) for c in ids]
    ).groupBy("query_uuid", *ids).agg(F.lit(0).alias("kind"))

    def requests(table: str, kind: int) -> DataFrame:
        booked = F.coalesce(F.lower(F.trim("success")) == "true", F.lit(False))
        named = F.when(F.col("search_query_uuid") != "", F.col("search_query_uuid"))
        rows = current_table(spark, tables, table, [*ids, "search_query_uuid", "success"])
        return rows.select(named.alias("search"), *ids, F.lit(kind).alias("kind"), (booked & F.lit(kind == 2)).alias("booked"))

    made = requests("pre_book_request_second", 1).unionByName(requests("book_request_second", 2))
    outcome = made.where("search IS NOT NULL").groupBy("search").agg(F.max("booked").alias("booked"))
    linked = searches.join(outcome, F.col("query_uuid") == F.col("search"), "left").groupBy(*ids).agg(
        F.count_distinct("query_uuid").alias("search_count"),
        F.count_distinct(F.when(F.col("search").isNotNull(), F.col("query_uuid"))).alias("pre_booked_count"),
        F.count_distinct(F.when(F.col("booked"), F.col("query_uuid"))).alias("booked_count"),
    )
    known = searches.select("query_uuid").distinct()
    unlinked = made.join(known, F.col("search") == F.col("query_uuid"), "left_anti").groupBy(*ids).agg(
        F.count_if(F.col("kind") == 1).alias("unlinked_pre_book_count"), F.count_if(F.col("kind") == 2).alias("unlinked_book_count")
    )
    counts = ["search_count", "pre_booked_count", "booked_count", "unlinked_pre_book_count", "unlinked_book_count"]
    both = linked.unionByName(unlinked, allowMissingColumns=True)
    merged = both.groupBy(*ids).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts])
    return merged.withColumn("booking_rate", F.when(F.col("search_count") > 0, F.col("booked_count") / F.col("search_count")))


# -- the same results in SQL ------------------------------------------------

SUPPLIER_SEARCH_HOLDUPS_SQL = f"""
    WITH c AS (SELECT *, epoch_ms({S.ts('end_utc_timestamp')}) AS e
               FROM {S.latest('supplier_search_request_second', key='query_second, query_uuid, source')}),
    s AS (SELECT query_uuid, source, max(e) AS e FROM c GROUP BY ALL),
    r AS (SELECT *, e - lead(e) OVER w AS held, row_number() OVER w AS n FROM s WHERE e IS NOT NULL
          WINDOW w AS (PARTITION BY query_uuid ORDER BY e DESC)),
    h AS (SELECT source, count(*) AS n, sum(held) AS ms, max(held) AS most FROM r WHERE n = 1 AND held > 0 GROUP BY source),
    t AS (SELECT source, count(*) AS calls, count(DISTINCT query_uuid) AS searches, count(*) FILTER (e IS NULL) AS unread,
                 coalesce(sum(timeout), 0)::BIGINT AS timeouts FROM c GROUP BY source)
    SELECT t.*, coalesce(n, 0), coalesce(ms, 0)::BIGINT, coalesce(most, 0) FROM t LEFT JOIN h ON t.source IS NOT DISTINCT FROM h.source"""

_SET = "list_sort(list_distinct(coalesce([x FOR x IN request_info.{0}], []::INT[])))"
REPEATED_SEARCH_LOAD_SQL = f"""
    WITH s AS (
      SELECT query_second, query_uuid, request_info.trade_id AS trade_id,
             coalesce({S.sec('request_info.end_utc_timestamp')} - {S.sec('request_info.start_utc_timestamp')}, 0) AS seconds,
             [{', '.join(f"coalesce(request_info.{c}::VARCHAR, 'NULL')" for c in TRIP)},
              coalesce(list_sum([x.adults FOR x IN request_info.rooms]), 0)::VARCHAR,
              coalesce(list_sum([x.children FOR x IN request_info.rooms]), 0)::VARCHAR,
              {_SET.format('property_reference_ids')}::VARCHAR, {_SET.format('property_ids')}::VARCHAR] AS trip
      FROM {S.latest('search_request_second')}),
    r AS (SELECT *, coalesce(query_second - lag(query_second) OVER (PARTITION BY trip ORDER BY query_second, query_uuid) <= 300, false) AS again FROM s)
    SELECT trade_id, count(*), count(DISTINCT trip), count(*) FILTER (again), coalesce(sum(seconds) FILTER (again), 0)::BIGINT,
           count(*) FILTER (again) / count(*)
    FROM r GROUP BY trade_id"""

_ROWS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, query_second, query_uuid, host, "
    f"regexp_extract(coalesce({trace}, ''), '[^ \\t\\r\\n][^\\r\\n]*') AS line FROM {S.latest(t, key=', '.join(key_of(t)))}"
    for t, trace in ERROR_TABLES.items()
)
_TRIM = "trim({0}, E' \\t\\r\\n')"
ERROR_REPORT_SQL = f"""
    WITH a AS ({_ROWS}),
    e AS (SELECT table_name, {_TRIM.format("split_part(line, ':', 1)")} AS error_class,
                 CASE WHEN contains(line, ':') THEN regexp_replace({_TRIM.format("line[strpos(line, ':') + 1:]")}, '[0-9]+', '#', 'g') ELSE '' END AS error_text,
                 query_second, query_uuid, host, (query_second // 300 + 1) * 300 AS w FROM a WHERE line <> ''),
    p AS (SELECT table_name, error_class, error_text, w, count(*) AS n FROM e
          GROUP BY table_name, error_class, error_text, w
          QUALIFY row_number() OVER (PARTITION BY table_name, error_class, error_text ORDER BY n DESC, w) = 1),
    n AS (SELECT table_name, count(*) AS stored FROM a GROUP BY table_name)
    SELECT table_name, error_class, error_text, count(*), count(DISTINCT query_uuid), count(DISTINCT host), min(query_second),
           max(query_second), make_timestamp(any_value(p.w) * 1000000), any_value(p.n), count(*) / any_value(stored)
    FROM e JOIN p USING (table_name, error_class, error_text) JOIN n USING (table_name)
    GROUP BY table_name, error_class, error_text"""

_MADE = " UNION ALL ".join(
    f"SELECT nullif(search_query_uuid, '') AS search, trade_id, brand_id, sales_channel_id, {kind} AS kind, "
    f"{kind} = 2 AND coalesce(lower(trim(success)) = 'true', false) AS booked FROM {S.latest(t)}"
    for t, kind in (("pre_book_request_second", 1), ("book_request_second", 2))
)
BOOKING_FUNNEL_SQL = f"""
    WITH s AS (SELECT DISTINCT query_uuid, request_info.trade_id AS trade_id, request_info.brand_id AS brand_id,
                      request_info.sales_channel_id AS sales_channel_id FROM {S.latest('search_request_second')}),
    m AS ({_MADE}),
    c AS (SELECT trade_id, brand_id, sales_channel_id, query_uuid AS s,
                 CASE WHEN query_uuid IN (SELECT search FROM m WHERE search IS NOT NULL) THEN query_uuid END AS p,
                 CASE WHEN query_uuid IN (SELECT search FROM m WHERE booked AND search IS NOT NULL) THEN query_uuid END AS b, 0 AS kind FROM s
          UNION ALL
          SELECT trade_id, brand_id, sales_channel_id, NULL, NULL, NULL, kind FROM m
          WHERE search IS NULL OR search NOT IN (SELECT query_uuid FROM s))
    SELECT trade_id, brand_id, sales_channel_id, count(DISTINCT s), count(DISTINCT p), count(DISTINCT b),
           count(*) FILTER (kind = 1), count(*) FILTER (kind = 2),
           CASE WHEN count(DISTINCT s) > 0 THEN count(DISTINCT b) / count(DISTINCT s) END
    FROM c GROUP BY ALL"""
