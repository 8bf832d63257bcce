"""Gaps in the stored price history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.operators.joins import fits, per_stock
from closingbell.operators.validation import validate_split


def coverage_gaps(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Each run of sessions that a stock misses between its first and its last fact, one row per run.

    A session is a calendar date on which any stock has a fact or any symbol a valid bar. ``fillable`` counts the
    missed sessions for which a valid bar of the stock has landed, so a load would fill them. Repeated facts and
    bars count once; facts of unknown stocks or dates and bars without a calendar date play no part.
    """
    small = fits(stocks)
    named = per_stock(stocks.select("stock_id", "ticker"), small)
    days = F.broadcast(calendar.select("date_id", F.col("full_date").alias("trade_date")))
    valid, _ = validate_split(bars)
    stored = facts.select("stock_id", "date_id").join(named, "stock_id").join(days, "date_id").select("stock_id", "ticker", "trade_date")
    landed = valid.select("ticker", "trade_date").join(days, "trade_date", "left_semi")

    # One row per session, at most one per calendar day, with its neighbours.
    in_order = W.orderBy("trade_date")
    sessions = (landed.select("trade_date").unionByName(stored.select("trade_date")).distinct()
                .select("trade_date", F.row_number().over(in_order).cast("long").alias("session"),
                        F.lag("trade_date").over(in_order).alias("session_before"),
                        F.lead("trade_date").over(in_order).alias("session_after")))

    offered = landed.join(named, "ticker").select("stock_id", "ticker", "trade_date", F.lit(0).alias("held"))
    seen = (stored.withColumn("held", F.lit(1)).unionByName(offered)
            .groupBy("stock_id", "ticker", "trade_date").agg(F.max("held").alias("held"))
            .join(F.broadcast(sessions), "trade_date"))
    of_stock = W.partitionBy("stock_id").orderBy("session")
    held = seen.withColumn("offers", F.sum(1 - F.col("held")).over(of_stock)).filter("held = 1")
    return held.select(
        "stock_id", "ticker",
        F.lag("session_after").over(of_stock).alias("first_missing"),
        F.col("session_before").alias("last_missing"),
        (F.col("session") - F.lag("session").over(of_stock) - 1).alias("sessions"),
        (F.col("offers") - F.lag("offers").over(of_stock)).alias("fillable")).filter("sessions > 0")
