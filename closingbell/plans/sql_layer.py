"""The SQL surface: stable view names and a price-report table function.

``register_tables`` exposes the warehouse tables as temporary views,
``register_views`` adds the analytics under stable names, and
``register_ticker_report`` defines ``price_report(symbol, first_day, last_day)``,
callable from SQL (also per ticker through ``LATERAL``, which Spark
decorrelates into one join plan rather than one query per ticker).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.operators import facts as factops
from closingbell.operators import market
from closingbell.plans.common import read_only, today_or
from closingbell.sources.warehouse import Warehouse

TABLE_VIEWS = ("dim_stock", "dim_date", "fact_prices")
ANALYTIC_VIEWS = ("sector_weekly_performance", "top_movers_30d", "volume_anomalies", "stock_snapshot")

# The range restricts the rows before the averages are taken, so these restart on its first day. The date
# key carries the same range into the fact scan. The last part yields no row, but raises for an unknown symbol.
PRICE_REPORT_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION price_report(symbol STRING, first_day DATE, last_day DATE)
RETURNS TABLE (price_id BIGINT, ticker STRING, trade_date DATE, open DECIMAL(12,4), high DECIMAL(12,4),
               low DECIMAL(12,4), close DECIMAL(12,4), vwap DECIMAL(12,4), volume BIGINT, ma_7d DOUBLE, ma_30d DOUBLE)
RETURN
  SELECT price_id, ticker, trade_date, open, high, low, close, vwap, volume,
         double(round(avg(close) OVER (PARTITION BY ticker ORDER BY trade_date, price_id ROWS 6 PRECEDING), 2)),
         double(round(avg(close) OVER (PARTITION BY ticker ORDER BY trade_date, price_id ROWS 29 PRECEDING), 2))
  FROM stock_days
  WHERE ticker = symbol AND trade_date BETWEEN first_day AND last_day
    AND date_id BETWEEN bigint(date_format(first_day, 'yyyyMMdd')) AND bigint(date_format(last_day, 'yyyyMMdd'))
  UNION ALL
  SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL
  FROM (SELECT count(*) AS listed FROM dim_stock WHERE ticker = symbol)
  WHERE if(listed = 0, raise_error('unknown ticker: ' || symbol), false)
"""

ALL_TICKERS_REPORT = "SELECT r.* FROM dim_stock s, LATERAL price_report(s.ticker, :first_day, :last_day) r"


def register_tables(wh: Warehouse) -> None:
    """Temporary views over the warehouse's star tables."""
    for name in TABLE_VIEWS:
        wh.table(name).createOrReplaceTempView(name)


def register_views(wh: Warehouse, as_of: dt.date | str) -> list[str]:
    """Registers the four analytics under their stable names; returns the names."""
    f, s, c = wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date")
    frames = {
        "sector_weekly_performance": market.sector_weekly_performance(f, s, c),
        "top_movers_30d": market.movers_30d(f, s, c, as_of),
        "volume_anomalies": market.volume_anomalies(f, s, c, as_of),
        "stock_snapshot": market.stock_snapshot(f, s, c, as_of),
    }
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return list(frames)


def register_ticker_report(wh: Warehouse) -> None:
    """Defines ``price_report`` over the warehouse's tables."""
    register_tables(wh)
    days = factops.star_join(wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date"))
    days.withColumnRenamed("full_date", "trade_date").createOrReplaceTempView("stock_days")
    wh.spark.sql(PRICE_REPORT_FUNCTION)


def ticker_report(spark: SparkSession, ticker: str, start, end) -> DataFrame:
    """One call of the registered table function (raises for an unknown ticker)."""
    return spark.sql("SELECT * FROM price_report(:symbol, :first_day, :last_day)",
                     args={"symbol": ticker, "first_day": as_date(start), "last_day": as_date(end)})


def ticker_report_sql(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """The table function called once per listed ticker, as one SQL query."""
    register_ticker_report(read_only(spark, tables_dir))
    return spark.sql(ALL_TICKERS_REPORT, args={"first_day": as_date(start), "last_day": as_date(end)})


def sql_view_layer(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Registers the stable views and reports each one's row count from SQL."""
    names = register_views(read_only(spark, tables_dir), today_or(as_of))
    union = " UNION ALL ".join(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)
    return spark.sql(union).select("view_name", F.col("row_count").cast("long"))
