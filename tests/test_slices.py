"""as_of parsing and the slices each schedule reads."""

from __future__ import annotations

import datetime as dt

from hotelpulse.operators.slices import aligned_metric_windows, archive_windows, as_epoch, metric_window

AS_OF = 1793587200  # 2026-11-02 02:40:00 UTC


def test_as_of_forms_agree():
    forms = [AS_OF, float(AS_OF), "2026-11-02 02:40:00", "2026-11-02T02:40:00Z",
             dt.datetime(2026, 11, 2, 2, 40), dt.datetime(2026, 11, 2, 3, 40, tzinfo=dt.timezone(dt.timedelta(hours=1)))]
    assert {as_epoch(f) for f in forms} == {AS_OF}


def test_metric_slice_is_301_seconds_lagged_by_five_minutes():
    assert metric_window(AS_OF) == (AS_OF - 600, AS_OF - 300)


def test_aligned_slices_tile_time():
    windows = [aligned_metric_windows(AS_OF + k)[0] for k in range(0, 900, 1)]
    for lo, hi in windows:
        assert lo % 300 == 0 and hi - lo == 299
    starts = sorted({w[0] for w in windows})
    assert all(b - a == 300 for a, b in zip(starts, starts[1:]))
    requests, proxies = aligned_metric_windows(AS_OF)
    assert proxies[0] < requests[0] and proxies[1] > requests[1]


def test_archive_slices():
    searches, proxies = archive_windows(AS_OF)
    assert searches == (AS_OF - 300, AS_OF) and proxies == (AS_OF - 305, AS_OF)
