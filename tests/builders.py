"""Small hand-made exports for unit tests.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from closingbell import schemas
from closingbell.plans.ledger import LEDGER_COLUMNS
from closingbell.sources.tables import EXPORT_SCHEMAS

D = dt.date
T = dt.datetime


SAME = object()  # stands for "equal to the close"


def feed_row(symbol="TCS", day=D(2026, 1, 15), open=SAME, high=SAME, low=SAME, close=40.0, prev_close=SAME,
             vwap=SAME, volume=1000, series="EQ", fetched_at=T(2026, 1, 15, 20, 0), batch_file="b1", stamp=None):
    """A landed bar of a day without any trading range: every price not given equals the close.

    By default it is stamped the way the exchange does (18:30 of the day before).
    """
    ts = stamp or (T(day.year, day.month, day.day) - dt.timedelta(hours=5, minutes=30))
    open, high, low, prev_close, vwap = (close if x is SAME else x for x in (open, high, low, prev_close, vwap))
    return (symbol, series, ts, open, high, low, close, prev_close, None, vwap, volume, None, None,
            fetched_at, batch_file)


def stock_row(stock_id, ticker, sector="IT", active=True, name=None):
    return (stock_id, ticker, name or f"{ticker} Ltd", sector, "NSE", active, T(2025, 1, 1))


def _price(x):
    return None if x is None else decimal.Decimal(str(x)).quantize(decimal.Decimal("0.0001"))


def fact_row(price_id, stock_id, day, close, open=SAME, high=SAME, low=SAME, vwap=None, volume=1000):
    """A stored fact; open, high and low default to the close, None makes them null."""
    key = day.year * 10000 + day.month * 100 + day.day
    pick = lambda x: close if x is SAME else x
    return (price_id, stock_id, key, _price(pick(open)), _price(pick(high)), _price(pick(low)), _price(close),
            _price(vwap), volume, T(2026, 1, 1))


def write_export(spark: SparkSession, folder: str, feed=None, stocks=None, facts=None, errors=None, runs=None,
                 watchlist=None, calendar=(D(2025, 1, 1), D(2026, 12, 31))) -> str:
    """Writes an export folder with the given rows; absent tables are written empty."""
    from closingbell.operators.dimensions import calendar_rows
    spark.createDataFrame(feed or [], schemas.FEED).write.parquet(f"{folder}/feed_bars.parquet")
    tables = {"stock_master": stocks, "price_facts": facts, "error_log": errors, "watchlist": watchlist}
    for name, rows in tables.items():
        spark.createDataFrame(rows or [], EXPORT_SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    ledger = StructType([f for f in schemas.PIPELINE_RUNS.fields if f.name in LEDGER_COLUMNS])
    spark.createDataFrame(runs or [], ledger).write.parquet(f"{folder}/run_ledger.parquet")
    if calendar is not None:
        calendar_rows(spark, *calendar).write.parquet(f"{folder}/trade_calendar.parquet")
    return folder
