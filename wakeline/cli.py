"""Command-line runner for the wakeline jobs.

    python -m wakeline.cli list
    python -m wakeline.cli run final_odds --data /data/racing --out /data/out/final_odds
    python -m wakeline.cli run lane_win_rates --data /data/racing --show 20

Jobs are the public functions of the plan and streaming modules that take
``(spark, root)`` and return a DataFrame.  ``run`` writes the result as
Parquet, partitioned by ``race_date`` when the result has that column, or
prints the first rows with ``--show``.
"""

from __future__ import annotations

import argparse
import inspect
import sys
import typing
from collections.abc import Callable

from pyspark.sql import DataFrame

from .plans import (betting, dossiers, facts, field, form, lanes, loading, meetings, models, network, odds, parts,
                    payouts, quality, racers, ratings, reports, shifts)
from .session import build_session
from .streaming import jobs as streaming_jobs
from .streaming import live

MODULES = [loading, payouts, reports, facts, dossiers, odds, shifts, betting, form, parts, lanes, racers, field,
           network, meetings, quality, ratings, models, streaming_jobs, live]


def _is_job(fn) -> bool:
    try:
        sig = inspect.signature(fn)
        hints = typing.get_type_hints(fn)
    except (TypeError, ValueError, NameError):
        return False
    params = list(sig.parameters.values())
    if [p.name for p in params[:2]] != ["spark", "root"]:
        return False
    if any(p.default is inspect.Parameter.empty for p in params[2:]):
        return False
    return hints.get("return") is DataFrame


def available_jobs() -> dict[str, Callable]:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and not name.startswith("_") and _is_job(fn):
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="wakeline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding <feed>.parquet")
    run.add_argument("--out", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name, fn in jobs.items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        print(f"unknown job {args.job!r}; see 'list'", file=sys.stderr)
        return 2
    spark = build_session(args.master)
    df = jobs[args.job](spark, args.data)
    if args.out:
        writer = df.write.mode("overwrite")
        if "race_date" in df.columns:
            writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("race_date")
        writer.parquet(args.out)
    if args.show or not args.out:
        df.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
