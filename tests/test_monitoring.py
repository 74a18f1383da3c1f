"""Monitoring points agree with the metric queries they are made from."""

from __future__ import annotations

from collections import Counter

import pytest

from hotelpulse.plans import cmi, monitoring, requests, suppliers

AS_OF = 1793587200
LABELS = ["brand_name", "sales_channel", "trade_group", "trade_name", "trade_parent_group", "xml_booking_login"]


def _points(df):
    return Counter(
        (r.measurement, r.time, tuple(sorted(r.tags.items())), tuple(sorted(r.int_fields.items())),
         tuple(sorted((k, round(v, 6)) for k, v in r.float_fields.items())))
        for r in df.collect()
    )


def _expected(rows, measurement, tags, ints, floats=(), time=None, abs_min=False):
    out = Counter()
    for r in rows:
        d = r.asDict()
        t = tuple(sorted((k, str(d[k])) for k in tags if d[k] is not None))
        fi = {}
        for name, col in ints:
            v = d[col]
            if v is not None:
                v = int(v)
                fi[name] = abs(v) if abs_min and name == "min_response_time" else v
        ff = {name: round(float(d[col]), 6) for name, col in floats if d[col] is not None}
        if fi or ff:
            out[(measurement, time or d["time"], t, tuple(sorted(fi.items())), tuple(sorted(ff.items())))] += 1
    return out


@pytest.mark.parametrize("family,prefix,count_field,abs_min", [
    ("search", "search", "search_count", True),
    ("book", "book", "book_count", False),
    ("pre_book", "pre_book", "pre_book_count", False),
])
def test_family_points_match_queries(spark, sf01, family, prefix, count_field, abs_min):
    run = getattr(monitoring, f"{prefix}_monitoring_run")
    got = _points(run(spark, sf01, AS_OF))

    def q(name):
        return getattr(requests, f"{prefix}_{name}")(spark, sf01, AS_OF).collect()

    want = _expected(q("request_count"), f"{prefix}_request_count", LABELS, [(count_field, count_field)])
    want += _expected(q("success_count"), f"{prefix}_success_count", LABELS, [("success_count", "success_count")])
    want += _expected(q("errors_count"), f"{prefix}_errors_count", LABELS, [("errors_count", "errors_count")])
    want += _expected(q("response_time"), f"{prefix}_response_time", LABELS,
                      [("min_response_time", "min_response_time_ms"), ("max_response_time", "max_response_time_ms"),
                       ("perc_response_time", "perc_response_time_ms")], abs_min=abs_min)
    assert got == want


def test_supplier_book_points_match_stats(spark, sf01):
    import datetime as dt

    got = _points(monitoring.supplier_book_monitoring_run(spark, sf01, AS_OF))
    rows = suppliers.supplier_book_stats(spark, sf01, AS_OF).collect()
    when = dt.datetime(2026, 11, 2, 2, 35)
    want = _expected(rows, "supplier_book_request", ["source", "xml_booking_login", "trade_name", "brand_name",
                                                     "sales_channel"], [("book_count", "book_count")],
                     [(f"processing_time_ms_{p}", f"processing_time_ms_{p}") for p in (50, 95, 99)], time=when)
    assert got == want


def test_cmi_points_write_empty_property_code_as_no(spark, sf01):
    points = monitoring.cmi_monitoring_run(spark, sf01, AS_OF).collect()
    counts = cmi.cmi_request_count(spark, sf01, AS_OF).collect()
    assert sum(p.int_fields.get("cmi_count", 0) for p in points) == sum(r.cmi_count for r in counts)
    assert all(p.tags.get("property_code") != "" for p in points)
    assert all(p.tags["cmi_query_type"].isdigit() for p in points)


@pytest.mark.parametrize("kind", ["cmi", "cmi_batch"])
def test_cmi_points_match_queries(spark, sf01, kind):
    import datetime as dt

    run = getattr(monitoring, f"{kind}_monitoring_run")
    prefix = "cmi_request" if kind == "cmi" else "cmi_batch_request"
    got = _points(run(spark, sf01, AS_OF))
    when = dt.datetime(2026, 11, 2, 2, 35)

    def rows(name):
        out = []
        for r in getattr(cmi, f"{kind}_{name}")(spark, sf01, AS_OF).collect():
            d = r.asDict()
            d["property_code"] = "no" if d["property_code"] == "" else d["property_code"]
            out.append(type("R", (), {"asDict": lambda self, d=d: d})())
        return out

    tags = ["login", "property_code", "cmi_query_type"]
    want = _expected(rows("request_count"), f"{prefix}_count", tags, [("cmi_count", "cmi_count")])
    want += _expected(rows("success_count"), f"{prefix}_success_count", tags,
                      [("cmi_success_count", "cmi_success_count")], time=when)
    want += _expected(rows("response_time"), f"{prefix}_response_time", tags,
                      [("min_response_time", "min_response_time_ms"), ("max_response_time", "max_response_time_ms")],
                      [("perc_response_time", "perc_response_time_ms")], time=when)
    assert got == want


def test_corrected_points_match_corrected_queries(spark, sf01):
    got = _points(monitoring.search_monitoring_run(spark, sf01, AS_OF, sink=None, corrected=True))

    def q(name):
        return getattr(requests, f"search_{name}")(spark, sf01, AS_OF, corrected=True).collect()

    want = _expected(q("request_count"), "search_request_count", LABELS, [("search_count", "search_count")])
    want += _expected(q("success_count"), "search_success_count", LABELS, [("success_count", "success_count")])
    want += _expected(q("errors_count"), "search_errors_count", LABELS, [("errors_count", "errors_count")])
    want += _expected(q("response_time"), "search_response_time", LABELS,
                      [("min_response_time", "min_response_time_ms"), ("max_response_time", "max_response_time_ms"),
                       ("perc_response_time", "perc_response_time_ms")], abs_min=True)
    assert got == want
