"""Jobs that write metric rows to simple sinks: text lines and a keyed count table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hotelpulse.functions.time import utc_date
from hotelpulse.operators.metrics import K7
from hotelpulse.plans import sqltext as S
from hotelpulse.plans.requests import BOOK_REQUEST_COUNT_SQL, book_request_count, resolve_as_of
from hotelpulse.session import run_dir
from hotelpulse.sinks import keyed


def utc_text(ts) -> F.Column:
    """A timestamp as UTC ``yyyy-MM-dd HH:mm:ss`` text, whatever the session zone."""
    second = F.pmod(F.unix_seconds(ts), F.lit(86400))
    parts = second / 3600, second % 3600 / 60, second % 60
    return F.format_string("%s %02d:%02d:%02d", utc_date(ts).cast("string"), *[F.floor(x) for x in parts])


def count_lines(counts: DataFrame) -> DataFrame:
    """Booking count rows as comma-joined text lines."""
    return counts.select(
        F.concat_ws(",", F.col("book_count").cast("string"), utc_text(F.col("time")), "brand_name",
                    "sales_channel", "trade_group", "trade_name", "trade_parent_group",
                    "xml_booking_login").alias("value")
    )


def text_file_sink(spark: SparkSession, tables: str, as_of=None, folder: str | None = None) -> DataFrame:
    """Write the booking counts of ``as_of`` as text lines; returns the lines read back."""
    folder = folder or run_dir(spark, "booking_count_text")
    count_lines(book_request_count(spark, tables, as_of)).write.mode("overwrite").text(folder)
    return spark.read.text(folder)


COUNT_TABLE_PARTITION = "day"


def write_counts(counts: DataFrame, path: str) -> DataFrame:
    """Upsert booking counts into a table keyed on window and labels, stored by UTC day; return them as written."""
    return keyed.upsert(counts, path, K7, COUNT_TABLE_PARTITION, utc_date(F.col("time")).cast("string"))


def count_table_sink(spark: SparkSession, tables: str, as_of=None, table: str | None = None) -> DataFrame:
    """Store booking counts for ``as_of`` and ``as_of + 300 s`` in a keyed table; return it.

    Where both runs produce a key, the second run's count replaces the first.
    """
    as_of = resolve_as_of(spark, tables, as_of, "book_request_second")
    table = table or run_dir(spark, "booking_counts")
    for when in (as_of, as_of + 300):
        written = write_counts(book_request_count(spark, tables, when), table)
    return keyed.read_keyed(spark, table, COUNT_TABLE_PARTITION, written.schema)


# -- the same results in SQL ------------------------------------------------

def _counts_sql(as_of: str) -> str:
    return BOOK_REQUEST_COUNT_SQL.replace(S.default_as_of("book_request_second"), as_of)


def _sql() -> tuple[str, str]:
    as_of = S.default_as_of("book_request_second")
    first, second = _counts_sql(as_of), _counts_sql(f"({as_of} + 300)")
    key = ["time", "brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group",
           "xml_booking_login"]
    same = " AND ".join(f"f.{k} IS NOT DISTINCT FROM s.{k}" for k in key)
    table = f"""
    SELECT * FROM ({second})
    UNION ALL
    SELECT * FROM ({first}) f WHERE NOT EXISTS (SELECT 1 FROM ({second}) s WHERE {same})"""
    lines = f"""
    SELECT concat_ws(',', book_count::VARCHAR, strftime(time, '%Y-%m-%d %H:%M:%S'), brand_name, sales_channel,
                     trade_group, trade_name, trade_parent_group, xml_booking_login) AS value
    FROM ({first})"""
    return table, lines


COUNT_TABLE_SINK_SQL, TEXT_FILE_SINK_SQL = _sql()
