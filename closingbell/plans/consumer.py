"""Per-ticker reads for downstream consumers.

Each call is the whole-universe job with the stock dimension cut to the
requested ticker, so only that stock's facts reach the aggregates and
windows. Tickers are upper-cased; an unknown ticker gives an empty frame
with the full schema.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import indicators, market
from closingbell.plans.common import read_only, today_or


def _tables(spark: SparkSession, tables_dir: str, ticker: str | None):
    wh = read_only(spark, tables_dir)
    stocks = wh.table("dim_stock")
    if ticker is not None:
        stocks = stocks.filter(F.col("ticker") == ticker.upper())
    return wh.table("fact_prices"), stocks, wh.table("dim_date")


def quote(spark: SparkSession, tables_dir: str, ticker: str, as_of=None) -> DataFrame:
    """The snapshot row of one ticker, without the 30-day volume.

    Without ``as_of``, a warehouse that stores its snapshot answers from it; otherwise it is computed.
    """
    wh = read_only(spark, tables_dir)
    if as_of is None and wh.exists("stock_snapshot"):
        return wh.table("stock_snapshot").filter(F.col("ticker") == ticker.upper()).drop("avg_vol_30d")
    f, s, c = _tables(spark, tables_dir, ticker)
    return market.stock_snapshot(f, s, c, today_or(as_of)).drop("avg_vol_30d")


def history(spark: SparkSession, tables_dir: str, ticker: str, from_date=None, to_date=None) -> DataFrame:
    """Prices with 7- and 30-row moving averages; the range defaults to the last 90 days."""
    end = today_or(to_date)
    start = today_or(from_date) if from_date is not None else end - dt.timedelta(days=90)
    f, s, c = _tables(spark, tables_dir, ticker)
    return market.moving_averages(f, s, c, start, end)


def technicals(spark: SparkSession, tables_dir: str, ticker: str, lookback_days: int = 400,
               as_of=None) -> DataFrame:
    """The indicator record of one ticker; no history gives no row."""
    f, s, c = _tables(spark, tables_dir, ticker)
    return indicators.technicals_for(f, s, c, today_or(as_of), lookback_days)


def top_movers(spark: SparkSession, tables_dir: str, limit: int = 10, as_of=None) -> DataFrame:
    """The best 30-day returns, null returns first."""
    f, s, c = _tables(spark, tables_dir, None)
    return market.rank_movers(market.movers_30d(f, s, c, today_or(as_of)), limit)


def sector_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector weeks, newest week first."""
    f, s, c = _tables(spark, tables_dir, None)
    return market.sector_performance_report(market.sector_weekly_performance(f, s, c)).orderBy("position")
