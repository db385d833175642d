"""Command line: ``python -m shopstar refresh RAW WAREHOUSE`` or ``python -m shopstar report
NAME RAW [--out FOLDER]``.

``refresh`` loads the raw folder into the stored warehouse (insert-only dimensions and fact,
gold tables rewritten, audits stored) and prints the per-table counts.  ``report`` runs one
job by name over a raw folder and prints it, or writes it as Parquet with ``--out``.
"""

from __future__ import annotations

import argparse

from shopstar.plans import (analytics, approx, audits, breakdowns, cleaning_queries, gold, insights, load,
                            master, reports, star, warehouse)
from shopstar.sources import raw

MODULES = [reports, breakdowns, gold, analytics, insights, cleaning_queries, audits, approx, star, load, master, raw]


def find_job(name: str):
    for module in MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.endswith("_from"):
            return job
    raise SystemExit(f"unknown report: {name}")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shopstar")
    sub = parser.add_subparsers(dest="command", required=True)
    refresh = sub.add_parser("refresh", help="load a raw folder into a stored warehouse")
    refresh.add_argument("raw")
    refresh.add_argument("warehouse")
    refresh.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    report = sub.add_parser("report", help="run one report over a raw folder")
    report.add_argument("name")
    report.add_argument("raw")
    report.add_argument("--out")
    args = parser.parse_args(argv)

    from shopstar.session import build_session

    spark = build_session()
    if args.command == "refresh":
        warehouse.refresh_warehouse(spark, args.raw, args.warehouse, args.format).show(truncate=False)
    else:
        result = find_job(args.name)(spark, args.raw)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(50, truncate=False)


if __name__ == "__main__":
    main()
