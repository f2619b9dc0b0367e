"""Run one job from the command line and write its result as Parquet.

    python -m tractflow <job> <source folder> <output folder> [--master local[8]]
    python -m tractflow --list
"""

from __future__ import annotations

import argparse
import inspect
import sys

from tractflow import jobs
from tractflow.session import build_session


def job_names() -> list[str]:
    return sorted(name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
                  if not name.startswith("_") and fn.__module__ == jobs.__name__)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m tractflow", description=__doc__)
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("source", nargs="?", help="folder with <table>.parquet files")
    parser.add_argument("output", nargs="?", help="folder to write the result to")
    parser.add_argument("--master", default=None, help="Spark master; omit on a cluster")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list:
        for name in job_names():
            doc = (inspect.getdoc(getattr(jobs, name)) or "").splitlines()
            print(f"{name:45s} {doc[0] if doc else ''}")
        return 0
    if not (args.job and args.source and args.output):
        parser.error("job, source and output are required")
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    spark = build_session(args.master)
    getattr(jobs, args.job)(spark, args.source).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
