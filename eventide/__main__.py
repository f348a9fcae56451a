"""Run one job from the command line and write its result as Parquet.

    python -m eventide list
    python -m eventide run hot_items /data/events /data/out/hot_items \\
        --master local[8] --partitions 8 --checkpoint-dir /shared/eventide

A job is any function ``(spark, root)`` in :mod:`eventide.plans` or
:mod:`eventide.streaming`; ``root`` holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

import argparse
import inspect

from eventide.plans import (
    clickstream, connectors, logins, marketing, orders, sensors, text, ticks, watermarks, weblog,
)
from eventide.session import build_session
from eventide.streaming import jobs as streaming_jobs, replay

MODULES = [clickstream, watermarks, weblog, ticks, sensors, orders, logins, marketing, text,
           connectors, streaming_jobs, replay]


def available_jobs() -> dict:
    """Every public ``(spark, root, ...)`` function of the job modules, by name."""
    found = {}
    for module in MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn):
                continue
            if fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="eventide")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("root", help="folder holding <table>.parquet")
    run.add_argument("out", help="where to write the result as Parquet")
    run.add_argument("--master")
    run.add_argument("--partitions", type=int)
    run.add_argument("--checkpoint-dir", help="shared folder for state and job outputs")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m eventide list'")
    spark = build_session(args.master, f"eventide-{args.job}", args.partitions,
                          args.checkpoint_dir)
    jobs[args.job](spark, args.root).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
