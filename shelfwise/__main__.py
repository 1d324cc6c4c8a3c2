"""Command line: run one report over a folder of tables and write it as Parquet.

    python -m shelfwise search_term_weekly /data/seller /out/weekly
    python -m shelfwise --list
"""

from __future__ import annotations

import argparse
import importlib
import inspect

from pyspark.sql import DataFrame

JOB_MODULES = [
    "shelfwise.plans.advertising",
    "shelfwise.plans.keywords",
    "shelfwise.plans.ledgers",
    "shelfwise.plans.orders",
    "shelfwise.plans.inventory",
    "shelfwise.plans.ingest",
    "shelfwise.plans.transactions",
    "shelfwise.plans.downloads",
    "shelfwise.plans.publish",
    "shelfwise.streaming.daily_units",
    "shelfwise.streaming.rules",
    "shelfwise.streaming.term_deltas",
    "shelfwise.streaming.ledgers",
]


def jobs() -> dict:
    """Report jobs by name: public functions of the plan and stream modules taking (spark, root) and returning a DataFrame."""
    found = {}
    for name in JOB_MODULES:
        module = importlib.import_module(name)
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != name:
                continue
            signature = inspect.signature(fn)
            if list(signature.parameters)[:2] == ["spark", "root"] and signature.return_annotation in ("DataFrame", DataFrame):
                found[attr] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m shelfwise", description="Run a seller report on Spark.")
    parser.add_argument("report", nargs="?", help="report name, e.g. search_term_weekly")
    parser.add_argument("root", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the report as Parquet")
    parser.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default from the environment")
    parser.add_argument("--list", action="store_true", help="list the reports and exit")
    args = parser.parse_args(argv)
    available = jobs()
    if args.list:
        print("\n".join(sorted(available)))
        return 0
    if not (args.report and args.root and args.output):
        parser.error("report, root and output are required")
    if args.report not in available:
        parser.error(f"unknown report {args.report!r}; see --list")
    from shelfwise.session import build_session

    spark = build_session(args.master)
    available[args.report](spark, args.root).write.mode("overwrite").parquet(args.output)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
