"""Command-line entry for the operational jobs.

    python -m closingbell.plans.cli ingest      EXPORT --root WAREHOUSE [--today D] [--lookback 7]
    python -m closingbell.plans.cli backfill    EXPORT --root WAREHOUSE [--lookback 90]
    python -m closingbell.plans.cli daily       EXPORT --root WAREHOUSE [--today D]
    python -m closingbell.plans.cli maintenance EXPORT --root WAREHOUSE [--as-of D] [--retention 90]
    python -m closingbell.plans.cli setup       EXPORT --root WAREHOUSE
    python -m closingbell.plans.cli gate        EXPORT --root WAREHOUSE

``EXPORT`` is a folder of exported tables and landed bars; ``WAREHOUSE`` is
where new table versions are written (seeded from the export). The result
row is printed; a FAILED run or a gate that refuses gives exit code 1.
"""

from __future__ import annotations

import argparse
import logging
import sys

from closingbell.plans import loading, reports
from closingbell.plans.common import writable


def parse(argv: list[str] | None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="closingbell", description="Run a warehouse job.")
    parser.add_argument("job", choices=["ingest", "backfill", "daily", "maintenance", "setup", "gate"])
    parser.add_argument("tables_dir")
    parser.add_argument("--root", required=True, help="warehouse location for new table versions")
    parser.add_argument("--today", default=None)
    parser.add_argument("--as-of", default=None)
    parser.add_argument("--lookback", type=int, default=None)
    parser.add_argument("--ticker", action="append", help="ingest only this ticker; may be repeated")
    parser.add_argument("--retention", type=int, default=90)
    parser.add_argument("--master", default="local[*]")
    return parser.parse_args(argv)


def run(spark, args: argparse.Namespace):
    if args.job == "ingest":
        return loading.ingest_run(spark, args.tables_dir, args.today, args.lookback or 7, args.root, tickers=args.ticker)
    if args.job == "backfill":
        return loading.backfill(spark, args.tables_dir, args.today,
                                args.lookback or loading.DEFAULT_BACKFILL_DAYS, args.root)
    if args.job == "daily":
        return loading.daily_job(spark, args.tables_dir, args.today, args.lookback or 7, args.root)
    if args.job == "maintenance":
        return loading.maintenance_run(spark, args.tables_dir, args.as_of, None, args.retention, args.root)
    if args.job == "gate":
        return reports.quality_gate(spark, writable(spark, args.tables_dir, args.root), strict=True)
    return loading.warehouse_setup(spark, args.tables_dir, args.root)


def main(argv: list[str] | None = None, spark=None) -> int:
    args = parse(argv)
    if spark is None:
        from closingbell.session import build_session
        spark = build_session(args.master)
    try:
        row = run(spark, args).first()
    except RuntimeError as exc:
        logging.getLogger(__name__).error("%s", exc)
        return 1
    print(row.asDict())
    return 1 if row.asDict().get("status") == "FAILED" else 0


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    sys.exit(main())
