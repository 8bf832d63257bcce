"""Technical indicators for every stock at once.

Each stock's series is its fact closes dated from ``as_of - lookback_days``
to ``as_of``, null closes removed, oldest first (ties by price_id). ``n`` is
the series length and a row's *age* counts back from the newest close
(age 0). Indicators count rows; the lookback counts calendar days.

Plan: one window pass partitioned by stock (row numbers, previous close,
running peak), then a ``groupBy`` on the same key, which reuses the window's
exchange: one shuffle in all. A stock's series is bounded by the lookback,
so no task holds more than a few hundred rows per stock.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import window_start
from closingbell.operators.facts import dated_facts
from closingbell.operators.joins import fits, per_stock

SMA_WINDOWS = (20, 50, 200)
# Sessions back for the 1-, 3- and 6-month returns.
RETURN_PERIODS = {"return_1m_pct": 21, "return_3m_pct": 63, "return_6m_pct": 126}
TRADING_DAYS_PER_YEAR = 252
DEFAULT_LOOKBACK_DAYS = 400

TECHNICAL_COLUMNS = ["ticker", "as_of", "lookback_days", "data_points", "latest_close",
                     "sma_20", "sma_50", "sma_200", "trend_vs_sma_50",
                     "return_1m_pct", "return_3m_pct", "return_6m_pct",
                     "annualized_volatility_pct", "max_drawdown_pct"]


def close_series(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                 as_of: dt.date | str, lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per-stock close series rows: stock_id, ticker, full_date, price_id, close."""
    d = dated_facts(facts, calendar, window_start(as_of, lookback_days), as_of)
    return (d.filter(F.col("close").isNotNull())
            .join(per_stock(stocks.select("stock_id", "ticker"), fits(stocks)), "stock_id", "inner")
            .select("stock_id", "ticker", "full_date", "price_id", "close"))


def technicals(series: DataFrame, lookback_days: int = DEFAULT_LOOKBACK_DAYS,
               sma_windows=SMA_WINDOWS, return_periods=None) -> DataFrame:
    """One indicator record per stock with at least one close.

    * ``sma_k``: mean of the last k closes, 4 places, null while ``n < k``
    * ``trend_vs_sma_50``: ``above`` when the latest close is at least the
      rounded SMA-50, ``below`` otherwise, null without an SMA-50
    * returns: ``(latest / close k rows back - 1) * 100``, 2 places, null
      when ``n <= k`` or that close is 0
    * ``annualized_volatility_pct``: sample deviation of daily simple
      returns (zero bases skipped) times ``sqrt(252) * 100``, null under two
    * ``max_drawdown_pct``: worst ``close / running peak - 1`` over rows
      whose peak is above 0, in %, never above 0
    """
    periods = RETURN_PERIODS if return_periods is None else return_periods
    ordered = Window.partitionBy("stock_id").orderBy("full_date", "price_id")
    whole = Window.partitionBy("stock_id")
    close_d = F.col("close").cast("double")
    prev = F.lag(close_d).over(ordered)
    peak = F.max(close_d).over(ordered.rowsBetween(Window.unboundedPreceding, 0))
    rows = series.select(
        "stock_id", "ticker", "full_date", "close",
        (F.count(F.lit(1)).over(whole) - F.row_number().over(ordered)).alias("age"),
        (F.try_divide(close_d, F.when(prev != 0, prev)) - 1).alias("daily_ret"),
        F.when(peak > 0, F.try_divide(close_d, peak) - 1).alias("dd"),
    )
    age, close = F.col("age"), F.col("close")
    aggs = [
        F.count(F.lit(1)).cast("int").alias("data_points"),
        F.max(F.when(age == 0, F.col("full_date"))).alias("as_of"),
        F.max(F.when(age == 0, close)).alias("latest"),
        F.stddev_samp("daily_ret").alias("vol"),
        F.min("dd").alias("min_dd"),
    ]
    for k in sma_windows:
        aggs.append(F.avg(F.when(age < k, close)).alias(f"avg_{k}"))
    for name, k in periods.items():
        aggs.append(F.max(F.when(age == k, close)).alias(f"base_{name}"))
    per = rows.groupBy("stock_id", "ticker").agg(*aggs)

    n = F.col("data_points")
    latest = F.col("latest").cast("double")
    out = [
        "ticker", "as_of", F.lit(lookback_days).cast("int").alias("lookback_days"), "data_points",
        latest.alias("latest_close"),
    ]
    for k in sma_windows:
        out.append(F.when(n >= k, F.round(F.col(f"avg_{k}"), 4)).cast("double").alias(f"sma_{k}"))
    sma50 = F.when(n >= 50, F.round(F.col("avg_50"), 4))
    out.append(F.when(sma50.isNull(), F.lit(None).cast("string"))
               .when(F.col("latest") >= sma50, "above").otherwise("below").alias("trend_vs_sma_50"))
    for name, k in periods.items():
        base = F.col(f"base_{name}")
        out.append(F.when(n > k, F.round((F.try_divide(F.col("latest"), F.when(base != 0, base)) - 1) * 100, 2))
                   .cast("double").alias(name))
    out.append(F.round(F.col("vol") * math.sqrt(TRADING_DAYS_PER_YEAR) * 100, 2).alias("annualized_volatility_pct"))
    out.append((F.round(F.least(F.coalesce(F.col("min_dd"), F.lit(0.0)), F.lit(0.0)) * 100, 2) + 0.0)
               .alias("max_drawdown_pct"))
    return per.select(*out)


def technicals_for(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, as_of: dt.date | str,
                   lookback_days: int = DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Indicator records for every stock over ``lookback_days`` ending ``as_of``."""
    return technicals(close_series(facts, stocks, calendar, as_of, lookback_days), lookback_days)
