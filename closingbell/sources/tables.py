"""Exported warehouse tables: one parquet file per table in a folder.

An export holds ``feed_bars``, ``stock_master``, ``watchlist``,
``trade_calendar``, ``price_facts``, ``error_log`` and ``run_ledger`` as
``<folder>/<name>.parquet``. Each is read with its explicit schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from closingbell import schemas
from closingbell.sources.feed import read_landed

EXPORT_SCHEMAS = {
    "stock_master": schemas.DIM_STOCK,
    "watchlist": schemas.WATCHLIST,
    "trade_calendar": schemas.DIM_DATE,
    "price_facts": schemas.FACT_PRICES,
    "error_log": schemas.ERROR_LOG,
    "run_ledger": schemas.PIPELINE_RUNS,
}


def export_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_export(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One exported table with its schema."""
    if name == "feed_bars":
        return read_landed(spark, export_path(tables_dir, name))
    return spark.read.schema(EXPORT_SCHEMAS[name]).parquet(export_path(tables_dir, name))


def feed(spark: SparkSession, tables_dir: str, skip_unreadable: bool = False) -> DataFrame:
    return read_landed(spark, export_path(tables_dir, "feed_bars"), skip_unreadable=skip_unreadable)


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_export(spark, tables_dir, "watchlist")
