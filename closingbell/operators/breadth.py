"""Market breadth: how many stocks rose, fell or set new yearly extremes on each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closingbell.operators.joins import fits, only_listed

DAYS_52W = 365


def market_breadth(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, days: int = DAYS_52W) -> DataFrame:
    """One row per trade date over the whole history.

    A fact with a close of zero or less, or a high below its low, is left out; of repeated stock and date keys the
    smallest ``price_id`` counts. A stock rises or falls against its preceding fact, however old, and sets a new
    high (low) when it beats every known high (low) of its earlier facts of the last ``days`` days. Values that are
    missing, or have nothing to be compared with, are not counted.

    Copies of a key collapse before the shuffle, so a stock's window never holds more rows than there are days.
    """
    usable = (F.col("close") > 0) & ~F.coalesce(F.col("high") < F.col("low"), F.lit(False))
    daily = (only_listed(facts.filter(usable), stocks, fits(stocks)).groupBy("stock_id", "date_id")
             .agg(F.min(F.struct("price_id", "close", "high", "low")).alias("f"))
             .join(F.broadcast(calendar.select("date_id", "full_date")), "date_id")
             .select("stock_id", F.col("full_date").alias("trade_date"), F.unix_date("full_date").alias("day"), "f.close", "f.high", "f.low"))
    by_stock = Window.partitionBy("stock_id").orderBy("day")
    year = by_stock.rangeBetween(-days, -1)
    moves = daily.select("trade_date", F.signum(F.col("close") - F.lag("close").over(by_stock)).alias("move"),
                         (F.col("high") > F.max("high").over(year)).alias("new_high"),
                         (F.col("low") < F.min("low").over(year)).alias("new_low"))
    return moves.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("stocks"),
        F.count_if(F.col("move") > 0).alias("advancers"),
        F.count_if(F.col("move") < 0).alias("decliners"),
        F.count_if(F.col("move") == 0).alias("unchanged"),
        F.count_if("new_high").alias("new_highs_52w"),
        F.count_if("new_low").alias("new_lows_52w"))
