"""Command line: run one job and write its result.

    python -m hotelpulse JOB TABLES [--as-of TIME] [--corrected] [--out PATH] [--format parquet]
    spark-submit --py-files hotelpulse.zip hotelpulse/cli.py JOB TABLES [...]

``JOB`` is a job name (``python -m hotelpulse --list`` prints them).  Jobs run
on the session ``spark-submit`` creates; scheduled jobs take ``--as-of`` so a
scheduler can replay any slice.  Without ``--out`` the row count is printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from hotelpulse.decode import ingest
from hotelpulse.plans import archive, backfill, cmi, complete, cycle, dimensions, monitoring, reports, requests, sinks, suppliers, tables, watch
from hotelpulse.streaming import archive as archive_hours
from hotelpulse.streaming import ingest as stream_ingest
from hotelpulse.streaming import jobs as streams

_MODULES = [requests, suppliers, cmi, monitoring, archive, ingest, dimensions, tables, backfill, sinks,
            stream_ingest, streams, archive_hours, cycle, reports, complete, watch]


def jobs() -> dict:
    """Every public job: takes ``spark`` and ``tables``, every other parameter optional."""
    found = {}
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables"] and optional_rest:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="hotelpulse", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", choices=sorted(registry), metavar="JOB")
    parser.add_argument("tables", nargs="?", help="folder holding <table>.parquet for each table")
    parser.add_argument("--as-of", help="epoch seconds or UTC 'yyyy-MM-dd HH:mm:ss' for scheduled jobs")
    parser.add_argument("--corrected", action="store_true", help="corrected metric definitions, where a job has them")
    parser.add_argument("--out", help="write the result here instead of printing its row count")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(sorted(registry)))
        return 0
    if not args.tables:
        parser.error("TABLES is required")
    fn = registry[args.job]
    kwargs = {}
    if args.as_of is not None and "as_of" in inspect.signature(fn).parameters:
        kwargs["as_of"] = int(args.as_of) if args.as_of.isdigit() else args.as_of
    if args.corrected:
        if "corrected" not in inspect.signature(fn).parameters:
            parser.error(f"{args.job} has no corrected form")
        kwargs["corrected"] = True
    spark = SparkSession.builder.appName(f"hotelpulse-{args.job}").getOrCreate()
    result = fn(spark, args.tables, **kwargs)
    if args.out:
        result.write.mode("overwrite").format(args.format).save(args.out)
    else:
        print(result.count())
    return 0


if __name__ == "__main__":
    sys.exit(main())
