"""Physical plans: filters reach the scan, dimensions broadcast, no cartesian product, no Python."""

from __future__ import annotations

import contextlib
import io

from hotelpulse.plans import archive, requests, suppliers


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_metric_slice_is_pushed_down_and_pruned(spark, sf01):
    plan = _plan(requests.search_request_count(spark, sf01, 1793587200))
    assert "GreaterThanOrEqual(query_second,1793586600)" in plan
    assert "LessThanOrEqual(query_second,1793586900)" in plan
    assert "request_xml" not in plan and "error_stack_trace" not in plan
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_repeated_keys_collapse_before_the_shuffle(spark, sf01):
    plan = _plan(requests.search_request_count(spark, sf01, 1793587200))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_archive_and_supplier_plans_stay_in_the_jvm(spark, sf01):
    for df in (archive.trade_search_archive(spark, sf01, 1793587200),
               suppliers.supplier_search_stats(spark, sf01, 1793587200)):
        plan = _plan(df)
        assert "Python" not in plan and "CartesianProduct" not in plan
