"""Run one claimwise job from the command line.

    python -m claimwise <job> <table-folder> <output-folder> [--master local[8]]
    python -m claimwise --list

The job's result is written as Parquet to the output folder (which must not
exist).  Under spark-submit, leave out --master.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from claimwise.plans import jobs
from claimwise.session import build_session
from claimwise.streaming import jobs as streams


def runnable() -> dict[str, object]:
    """Jobs that need only a session and a table folder."""
    found = {}
    for module in (jobs, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "path"]:
                found[name.removesuffix("_job")] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m claimwise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    available = runnable()
    if args.list or not args.job:
        print("\n".join(sorted(available)))
        return 0
    if args.job not in available or not args.tables or not args.output:
        parser.error(f"unknown job or missing folders; jobs: {', '.join(sorted(available))}")
    spark = build_session(args.master)
    available[args.job](spark, args.tables).write.parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
