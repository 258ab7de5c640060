"""Command line: run one job over a folder of tables and write or show its result.

    python -m mailsieve JOB ROOT [--output PATH] [--format parquet|json] [--show N]
    python -m mailsieve --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

from mailsieve.session import build_session

PLAN_MODULES = ["corpus", "mailbox", "logs", "training_data", "ingest", "features",
                "evaluation", "models", "streams", "store_stats", "experiments"]


def available_jobs() -> dict:
    jobs = {}
    for name in PLAN_MODULES:
        module = importlib.import_module(f"mailsieve.plans.{name}")
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not attr.startswith("_") \
                    and params[:2] == ["spark", "root"]:
                jobs[attr] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="mailsieve", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", nargs="?")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("--output", help="write the result here instead of showing it")
    parser.add_argument("--format", default="parquet")
    parser.add_argument("--show", type=int, default=20)
    parser.add_argument("--master", default=None)
    parser.add_argument("--list", action="store_true")
    args = parser.parse_args(argv)
    jobs = available_jobs()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs or not args.root:
        parser.error(f"unknown job {args.job!r} or missing ROOT; see --list")
    spark = build_session(args.master, f"mailsieve-{args.job}")
    result = jobs[args.job](spark, args.root)
    if args.output:
        result.write.mode("overwrite").format(args.format).save(args.output)
    else:
        result.show(args.show, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
