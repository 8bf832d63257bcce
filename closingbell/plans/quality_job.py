"""The health-check job: run the six checks, log them, alert on FAIL, exit non-zero.

Run it as ``python -m closingbell.plans.quality_job TABLES_DIR [--root WAREHOUSE] [--today D]``;
the process exit code is 1 when any check FAILs.
"""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closingbell.plans.common import read_only, writable
from closingbell.plans.loading import run_quality

log = logging.getLogger(__name__)


def quality_run(spark: SparkSession, tables_dir: str, today=None, alert: Callable[[str], None] | None = None,
                max_staleness_days: int = 5, min_rows: int = 100, error_warn_threshold: int = 100) -> DataFrame:
    """One row: worst status, failed check names and the exit code."""
    summary = run_quality(read_only(spark, tables_dir), today, alert, max_staleness_days=max_staleness_days,
                          min_rows=min_rows, error_warn_threshold=error_warn_threshold)
    return spark.createDataFrame(
        [(summary["worst_status"], list(summary["failed_checks"]), int(summary["exit_code"]))],
        "worst_status string, failed_checks array<string>, exit_code int")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the warehouse health checks.")
    parser.add_argument("tables_dir")
    parser.add_argument("--today", default=None)
    parser.add_argument("--root", default=None, help="live warehouse to check instead of the export alone")
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    from closingbell.session import build_session
    spark = build_session(args.master)
    tables = writable(spark, args.tables_dir, args.root) if args.root else args.tables_dir
    row = quality_run(spark, tables, args.today).first()
    log.info("quality %s, failed: %s", row["worst_status"], row["failed_checks"])
    return int(row["exit_code"])


if __name__ == "__main__":
    logging.basicConfig(level=logging.INFO)
    sys.exit(main())
