"""The command line lists jobs and runs one."""

from __future__ import annotations

import os
import tempfile

from hotelpulse import cli


def test_lists_the_jobs(capsys):
    assert cli.main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert {"search_request_count", "stream_ingest", "trade_search_archive_run", "ingest_rejects"} <= set(names)


def test_runs_a_job_with_as_of(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(), "counts")
    assert cli.main(["search_request_count", sf01, "--as-of", "2026-11-02 02:40:00", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0


def test_corrected_flag(spark, sf01):
    out = os.path.join(tempfile.mkdtemp(), "counts")
    assert cli.main(["search_success_count", sf01, "--as-of", "1793587200", "--corrected", "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
