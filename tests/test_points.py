"""Time-series points and their line-protocol text."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hotelpulse.operators.points import line_protocol, to_points
from hotelpulse.sinks.points import batched


def test_points_leave_out_null_tags_and_fields_and_empty_points(spark):
    rows = spark.createDataFrame(
        [("a b,c=d", None, 3, 2.5), ("x", "y", None, None)], "t1 string, t2 string, n bigint, f double"
    )
    points = to_points(rows, "m", ["t1", "t2"], {"n": F.col("n")}, {"f": F.col("f")},
                       F.lit(dt.datetime(2026, 11, 2)).cast("timestamp"))
    got = points.collect()
    assert len(got) == 1
    assert got[0].tags == {"t1": "a b,c=d"} and got[0].int_fields == {"n": 3} and got[0].float_fields == {"f": 2.5}


def test_line_protocol_escapes_sorts_and_suffixes(spark):
    rows = spark.createDataFrame([("a b,c=d", "", 7, 1.5)], "zeta string, alpha string, n bigint, f double")
    points = to_points(rows, "my m", ["zeta", "alpha"], {"n": F.col("n")}, {"f": F.col("f")},
                       F.timestamp_seconds(F.lit(1)))
    assert line_protocol(points).first().line == r"my\ m,zeta=a\ b\,c\=d f=1.5,n=7i 1000000000"


def test_integer_fields_truncate_toward_zero(spark):
    rows = spark.createDataFrame([(2.7, -2.7)], "a double, b double")
    point = to_points(rows, "m", [], {"a": F.col("a"), "b": F.col("b")}, {}, F.timestamp_seconds(F.lit(0))).first()
    assert point.int_fields == {"a": 2, "b": -2}


def test_batches_of_at_most_the_given_size():
    sizes = [len(b) for b in batched((str(i) for i in range(2500)), 1000)]
    assert sizes == [1000, 1000, 500]


def test_sender_gets_every_line_in_batches(spark, sf01, tmp_path):
    import glob
    import uuid

    from hotelpulse.plans import monitoring
    from hotelpulse.sinks.points import LineProtocolSender

    folder = str(tmp_path)

    def sender(lines):
        with open(f"{folder}/{uuid.uuid4().hex}.txt", "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines))

    points = monitoring.search_monitoring_run(spark, sf01, 1793587200, sink=LineProtocolSender(sender, batch_size=7))
    batches = [open(p, encoding="utf-8").read().split("\n") for p in glob.glob(f"{folder}/*.txt")]
    assert all(1 <= len(b) <= 7 for b in batches)
    sent = sorted(line for b in batches for line in b)
    assert sent == sorted(r.line for r in line_protocol(points).collect())


def test_rerunning_an_as_of_rewrites_the_same_points(spark, sf01, tmp_path):
    from hotelpulse.plans import monitoring
    from hotelpulse.sinks.points import LineProtocolFiles

    sink = LineProtocolFiles(str(tmp_path))
    first = sorted(r.line for r in line_protocol(monitoring.search_monitoring_run(spark, sf01, 1793587200, sink=sink)).collect())
    monitoring.search_monitoring_run(spark, sf01, 1793587200, sink=sink)
    lines = sorted(r.value for r in spark.read.text(f"{tmp_path}/lines/as_of=1793587200").collect())
    assert lines == first
    assert spark.read.parquet(f"{tmp_path}/points/as_of=1793587200").count() == len(first)
