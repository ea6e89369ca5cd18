"""Run one shoplake job from the command line.

    python -m shoplake list
    python -m shoplake run stockout_risk --root /data/shop --output /out/stockout_risk
    spark-submit --py-files shoplake.zip shoplake/__main__.py run revenue_by_month --root ... --show 20

``--root`` is the folder holding one ``<table>.parquet`` per shop table. Results are
written as Parquet to ``--output`` (refusing to overwrite) or printed with ``--show``.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

JOB_MODULES = (
    "shoplake.plans.reports",
    "shoplake.plans.sales",
    "shoplake.plans.customers",
    "shoplake.plans.baskets",
    "shoplake.plans.approx",
    "shoplake.plans.ml",
    "shoplake.plans.relational",
    "shoplake.plans.pipeline",
    "shoplake.operators.quality",
    "shoplake.operators.details",
    "shoplake.operators.load",
    "shoplake.sources.feed",
    "shoplake.streaming.jobs",
)


def available_jobs() -> dict:
    """Every ``<name>_job(spark, root)`` function of the job modules, by name."""
    jobs = {}
    for module_name in JOB_MODULES:
        module = importlib.import_module(module_name)
        for attr, fn in inspect.getmembers(module, inspect.isfunction):
            if attr.endswith("_job") and fn.__module__ == module_name:
                jobs[attr[: -len("_job")]] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="shoplake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list job names")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder with one <table>.parquet per shop table")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    run.add_argument("--master", help="Spark master, e.g. local[*]; default from spark-submit")
    run.add_argument("--input-bytes", type=int, help="approximate input size, to size shuffles (see sizing_conf)")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            print(name)
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see `python -m shoplake list`")

    from shoplake.session import build_session

    spark = build_session(args.master, input_bytes=args.input_bytes)
    result = jobs[args.job](spark, args.root)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    if args.show or not args.output:
        result.show(args.show or 20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
