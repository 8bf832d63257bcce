"""Shared plumbing for jobs: opening the warehouse and default dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from closingbell.session import fresh_location
from closingbell.sources.warehouse import Warehouse


def read_only(spark: SparkSession, tables_dir: str | Warehouse) -> Warehouse:
    """A read-only view of an exported warehouse folder.

    Every report that takes a folder also takes an open :class:`Warehouse`, and then sees what ingests wrote.
    """
    if isinstance(tables_dir, Warehouse):
        return tables_dir
    return Warehouse(spark, root=None, seed=tables_dir)


def writable(spark: SparkSession, tables_dir: str | None, warehouse_root: str | None = None) -> Warehouse:
    """A warehouse at ``warehouse_root`` (fresh when omitted) seeded from ``tables_dir``."""
    root = warehouse_root or fresh_location(spark, "warehouse")
    return Warehouse(spark, root=root, seed=tables_dir)


def today_or(value) -> dt.date:
    """``value`` as a date, or today's date when it is None."""
    if value is None:
        return dt.date.today()
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def now_or(value) -> dt.datetime:
    """``value`` as a datetime, or the current wall clock when it is None."""
    if value is None:
        return dt.datetime.now().replace(microsecond=0)
    if isinstance(value, dt.datetime):
        return value
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value))
