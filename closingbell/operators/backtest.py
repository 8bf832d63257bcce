"""What a list of top movers would have earned."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.operators.joins import fits, per_stock
from closingbell.operators.validation import validate_split


def monthly_closes(bars: DataFrame) -> DataFrame:
    """Each ticker's close at the end of each month: that of its newest valid bar.

    Of the copies of that day the last one counts: latest ``fetched_at``, then largest ``batch_file``, then highest close.
    """
    valid, _ = validate_split(bars)
    newest = F.max(F.struct("trade_date", "fetched_at", "batch_file", "close")).alias("last")
    return (valid.groupBy("ticker", F.trunc("trade_date", "month").alias("month")).agg(newest)
            .select("ticker", "month", F.col("last.close").alias("close")))


def top_movers_backtest(bars: DataFrame, stocks: DataFrame, last_month: dt.date | str, size: int = 10) -> DataFrame:
    """Per month, the mean return of the ``size`` stocks that rose most in the month before, and of all stocks.

    Stocks are ranked by their closes of the two preceding months, ties by ticker. One that has no close in the month
    itself counts with 0%. Months up to ``last_month`` (any day of it) that have ranked stocks give a row.
    """
    tracked = bars.join(per_stock(stocks.select("ticker"), fits(stocks)), "ticker", "left_semi")
    of_ticker = W.partitionBy("ticker").orderBy("month")
    close_at = lambda neighbour, months: F.when(neighbour("month").over(of_ticker) == F.add_months("month", months), neighbour("close").over(of_ticker))
    ranked = (monthly_closes(tracked)
              .select("ticker", F.add_months("month", 1).alias("month"), "close",
                      close_at(F.lag, -1).alias("earlier"), close_at(F.lead, 1).alias("later"))
              .filter(F.col("earlier").isNotNull() & (F.col("month") <= F.lit(as_date(last_month))))
              .select("month", "ticker", (F.col("close") / F.col("earlier")).alias("rise"),
                      F.coalesce((F.col("later") / F.col("close") - 1) * 100, F.lit(0.0)).alias("earned")))
    universe = ranked.groupBy("month").agg(F.count(F.lit(1)).alias("ranked"), F.avg("earned").alias("universe_return_pct"))
    place = F.row_number().over(W.partitionBy("month").orderBy(F.desc("rise"), "ticker"))
    held = (ranked.withColumn("place", place).filter(F.col("place") <= size)
            .groupBy("month").agg(F.count(F.lit(1)).alias("held"), F.avg("earned").alias("return_pct")))
    return universe.join(held, "month").select("month", "ranked", "held", "return_pct", "universe_return_pct")
