"""Each query against its SQL statement, at the default as_of and at a mid-morning burst."""

from __future__ import annotations

import os

import pytest

from compare import assert_same_rows, duck, rows_of_spark, rows_of_sql
from hotelpulse.plans import archive, cmi, complete, monitoring, requests, suppliers, tables
from hotelpulse.plans import sqltext as S

# 2026-11-02 02:40:00 UTC: the lagged slice covers a traffic burst and two windows.
BURST = 1793587200

WITH_AS_OF = {
    "search_request_count": (requests, "search_request_second"),
    "search_success_count": (requests, "search_request_second"),
    "search_errors_count": (requests, "search_request_second"),
    "search_response_time": (requests, "search_request_second"),
    "book_request_count": (requests, "book_request_second"),
    "book_success_count": (requests, "book_request_second"),
    "book_errors_count": (requests, "book_request_second"),
    "book_response_time": (requests, "book_request_second"),
    "pre_book_request_count": (requests, "pre_book_request_second"),
    "pre_book_success_count": (requests, "pre_book_request_second"),
    "pre_book_errors_count": (requests, "pre_book_request_second"),
    "pre_book_response_time": (requests, "pre_book_request_second"),
    "enrich_book": (requests, "book_request_second"),
    "enrich_pre_book": (requests, "pre_book_request_second"),
    "enrich_search": (requests, "search_request_second"),
    "search_request_count_corrected": (complete, "search_request_second"),
    "supplier_book_stats_corrected": (complete, "book_request_second"),
    "cmi_batch_response_time_corrected": (complete, "cmi_batch_request_updated_second"),
    "enrich_supplier_search_corrected": (suppliers, "search_request_second"),
    "supplier_search_stats": (suppliers, "search_request_second"),
    "supplier_search_stats_corrected": (suppliers, "search_request_second"),
    "enrich_supplier_book": (suppliers, "book_request_second"),
    "supplier_book_stats": (suppliers, "book_request_second"),
    "enrich_cmi_batch": (cmi, "cmi_batch_request_updated_second"),
    "cmi_request_count": (cmi, "cmi_request_updated_second"),
    "cmi_success_count": (cmi, "cmi_request_updated_second"),
    "cmi_response_time": (cmi, "cmi_request_updated_second"),
    "cmi_batch_request_count": (cmi, "cmi_batch_request_updated_second"),
    "cmi_batch_success_count": (cmi, "cmi_batch_request_updated_second"),
    "cmi_batch_response_time": (cmi, "cmi_batch_request_updated_second"),
    "trade_search_archive": (archive, "search_request_second"),
    "metric_point_sink": (monitoring, "search_request_second"),
}


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", sorted(WITH_AS_OF))
@pytest.mark.parametrize("as_of", [None, BURST])
def test_sliced_query_matches_sql(spark, sf01, con01, name, as_of):
    module, table = WITH_AS_OF[name]
    sql = getattr(module, name.upper() + "_SQL")
    if as_of is not None:
        sql = sql.replace(S.default_as_of(table), str(as_of))
    got = rows_of_spark(getattr(module, name)(spark, sf01, as_of))
    assert_same_rows(got, rows_of_sql(con01, sql))


@pytest.fixture(scope="module")
def odd(data_root):
    folder = os.path.join(data_root, "odd")
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    return folder


@pytest.fixture(scope="module")
def con_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(WITH_AS_OF))
@pytest.mark.parametrize("as_of", [None, BURST])
def test_sliced_query_on_odd_tables(spark, odd, con_odd, name, as_of):
    """The small tables with NULLs, repeated rows and repeated keys."""
    module, table = WITH_AS_OF[name]
    sql = getattr(module, name.upper() + "_SQL")
    if as_of is not None:
        sql = sql.replace(S.default_as_of(table), str(as_of))
    got = rows_of_spark(getattr(module, name)(spark, odd, as_of))
    assert_same_rows(got, rows_of_sql(con_odd, sql))


@pytest.mark.parametrize("family", ["search", "pre_book", "book"])
@pytest.mark.parametrize("measure", ["request_count", "success_count", "errors_count", "response_time"])
@pytest.mark.parametrize("as_of", [None, BURST])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corrected_metrics_match_sql(spark, data_root, family, measure, as_of, folder):
    base = os.path.join(data_root, folder)
    if not os.path.isdir(base):
        pytest.skip("no such tables")
    table = {"search": "search_request_second", "pre_book": "pre_book_request_second",
             "book": "book_request_second"}[family]
    sql = requests.corrected_metric_sql(family, measure)
    if as_of is not None:
        sql = sql.replace(S.default_as_of(table), str(as_of))
    got = rows_of_spark(getattr(requests, f"{family}_{measure}")(spark, base, as_of, corrected=True))
    assert_same_rows(got, rows_of_sql(duck(base), sql))
