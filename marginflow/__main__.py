"""Run one job from a shell.

    python -m marginflow <job> <tables_dir> [--out PATH] [--show N] [--master URL]

Without ``--out`` the first rows are printed; with it the whole result is
written as Parquet to PATH (replacing an earlier output of this library).
``python -m marginflow --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from marginflow import jobs
from marginflow.session import local_session, tune


def job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__
        and not name.startswith("_")
        and list(inspect.signature(fn).parameters) == ["spark", "tables_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m marginflow", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", help="run locally on this master, e.g. local[8]; default: the cluster's session")
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables_dir:
        parser.print_usage(sys.stderr)
        print(f"unknown or missing job; choose one of: {', '.join(job_names())}", file=sys.stderr)
        return 2
    if args.master and args.master.startswith("local"):
        cores = args.master[len("local["):-1] if args.master.startswith("local[") else "1"
        spark = local_session(cores=int(cores) if cores.isdigit() else 8)
    else:
        spark = tune(SparkSession.builder.getOrCreate())
    result = getattr(jobs, args.job)(spark, args.tables_dir)
    if args.out:
        from marginflow.sources.ingest import write_parquet

        write_parquet(result, args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
