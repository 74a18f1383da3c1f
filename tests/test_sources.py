"""Sources: the broadcast size check and partition pruning of slices."""

from __future__ import annotations

import contextlib
import io
import os
import tempfile

from hotelpulse.plans import tables
from hotelpulse.sources.dimensions import bounded_broadcast
from hotelpulse.sources.tables import second_slice


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_broadcast_only_within_the_bound(spark, sf01):
    brand = spark.read.parquet(os.path.join(sf01, "brand.parquet"))
    assert bounded_broadcast(brand, max_rows=1) is brand
    hinted = bounded_broadcast(brand, max_rows=100)
    assert hinted is not brand
    assert "BroadcastHashJoin" in _plan(spark.range(3).withColumnRenamed("id", "brand_id").join(hinted, "brand_id"))


def test_slice_of_an_hour_partitioned_table_prunes_partitions(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(), "compacted")
    tables.compact_table(spark, sf01, "search_request_second", out)
    compacted = spark.read.parquet(tables.current_version(spark, f"{out}/search_request_second"))
    lo, hi = 1793586600, 1793586900
    plan = _plan(second_slice(compacted, lo, hi))
    assert "PartitionFilters: [isnotnull(event_hour" in plan and str(lo // 3600) in plan
    assert "GreaterThanOrEqual(query_second,1793586600)" in plan
