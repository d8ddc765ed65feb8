"""Run one job from the command line.

    python -m reachlens geo.poi_category_reach_report --root /warehouse \\
        --param periods='["202401"]' --param precision=7 --write /reports/poi --format csv

A job is ``<module>.<function>`` of ``reachlens.plans``; parameters are JSON
values (plain text when they are not valid JSON).  Without ``--write`` the
first rows are printed.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import json
import sys

from reachlens.session import build_session
from reachlens.sources.tables import Tables


def _value(text: str):
    try:
        return json.loads(text)
    except json.JSONDecodeError:
        return text


def resolve(job: str):
    module, _, name = job.rpartition(".")
    if not module:
        raise SystemExit("job must be <module>.<function>, e.g. geo.poi_census")
    fn = getattr(importlib.import_module(f"reachlens.plans.{module}"), name, None)
    params = list(inspect.signature(fn).parameters) if callable(fn) else []
    if params[:2] != ["spark", "root"]:
        raise SystemExit(f"{job} is not a job taking (spark, root, ...)")
    return fn


def main(argv: list[str] | None = None) -> int:
    ap = argparse.ArgumentParser(prog="python -m reachlens", description="Run one reachlens job.")
    ap.add_argument("job", help="<module>.<function> of reachlens.plans")
    ap.add_argument("--root", required=True, help="warehouse folder holding <table>.parquet datasets")
    ap.add_argument("--audience", help="exported id list (CSV) to limit snapshots and geofence hits to")
    ap.add_argument("--param", action="append", default=[], metavar="NAME=VALUE")
    ap.add_argument("--write", help="new folder to write the result to (an existing one is refused)")
    ap.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    ap.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    ap.add_argument("--shuffle-partitions", type=int)
    args = ap.parse_args(argv)

    fn = resolve(args.job)
    kwargs = {}
    for p in args.param:
        k, sep, v = p.partition("=")
        if not sep:
            raise SystemExit(f"--param needs NAME=VALUE, got {p!r}")
        kwargs[k] = _value(v)
    spark = build_session(f"reachlens {args.job}", args.shuffle_partitions)
    df = fn(spark, Tables(spark, args.root, audience=args.audience), **kwargs)
    if args.write:
        writer = df.write.mode("errorifexists")
        (writer.option("header", True).csv(args.write) if args.format == "csv" else writer.parquet(args.write))
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
