"""Run a ready-made job from the command line.

    python -m ledgerline JOB TABLES [--out PATH] [--show N]

JOB is the name of a job in :mod:`ledgerline.plans` (``--list`` prints them),
TABLES the folder holding the ``<name>.parquet`` tables. The result is
written as Parquet to ``--out`` or printed. The session comes from
spark-submit or the environment; ``spark.checkpoint.dir`` must name a folder
every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from ledgerline.plans import activity, loading, reporting, streams


def jobs() -> dict:
    found = {}
    for module in (reporting, loading, activity, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            names = [p.name for p in params]
            rest_have_defaults = all(p.default is not inspect.Parameter.empty for p in params[2:])
            if names[:2] == ["spark", "tables"] and rest_have_defaults:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m ledgerline", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("--out", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    known = jobs()
    if args.list or not args.job:
        for name in sorted(known):
            doc = (known[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:40s} {doc}")
        return 0
    if args.job not in known or not args.tables:
        parser.error(f"unknown job {args.job!r} or missing TABLES; use --list")
    spark = SparkSession.builder.appName(f"ledgerline-{args.job}").getOrCreate()
    result = known[args.job](spark, args.tables)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
