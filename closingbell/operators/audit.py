"""Comparisons of what the warehouse stores with what the exchange landed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.operators.joins import fits, per_stock
from closingbell.operators.validation import validate_split
from closingbell.schemas import PRICE

RESTATED, UNSOURCED = "restated", "unsourced"
LOADED, REPAIRABLE, OPEN = "loaded", "repairable", "open"


def latest_closes(bars: DataFrame) -> DataFrame:
    """The close of each ticker and trade date in its last valid copy: latest ``fetched_at``, then largest
    ``batch_file``, then highest close."""
    clean, _ = validate_split(bars)
    return (clean.groupBy("ticker", "trade_date").agg(F.max(F.struct("fetched_at", "batch_file", "close")).alias("last"))
            .select("ticker", "trade_date", F.col("last.close").try_cast(PRICE).alias("landed_close"), F.lit(True).alias("landed")))


def fact_audit(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Stored facts that disagree with the feed.

    ``restated``: the exchange's last valid close differs from the stored one. ``unsourced``: no valid bar
    supports the fact, or its stock or date is unknown. Every stored row is judged by itself; facts that agree
    give no row.
    """
    named = (facts.select("price_id", "stock_id", "date_id", F.col("close").alias("stored_close"))
             .join(per_stock(stocks.select("stock_id", "ticker"), fits(stocks)), "stock_id", "left")
             .join(F.broadcast(calendar.select("date_id", F.col("full_date").alias("trade_date"))), "date_id", "left"))
    compared = named.join(latest_closes(bars), ["ticker", "trade_date"], "left")
    differs = F.col("landed").isNull() | ~F.col("stored_close").eqNullSafe(F.col("landed_close"))
    return compared.filter(differs).select(
        "price_id", "ticker", "trade_date", "stored_close", "landed_close",
        F.when(F.col("landed").isNull(), UNSOURCED).otherwise(RESTATED).alias("finding"))


def quarantine_review(errors: DataFrame, facts: DataFrame, stocks: DataFrame, calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """Each quarantined ticker and trade date, with what became of it.

    ``loaded``: the warehouse has its price by now. ``repairable``: a valid bar has landed and the dimensions know
    the stock and the date, so a load would bring it in. ``open``: neither.

    Facts and bars are cut to the quarantined tickers and dates where they are read, after a size check by broadcast.
    Errors, facts and bars then meet in one aggregate, not in joins: repeated rows of a busy ticker collapse before
    the shuffle.
    """
    key = ["ticker", "trade_date"]
    small = fits(stocks)
    asked = errors.select(*key).distinct()
    asked = per_stock(asked, fits(asked))
    days = calendar.select("date_id", F.col("full_date").alias("trade_date"))
    nothing = {"error_type": F.lit(None).cast("string"), "logged_at": F.lit(None).cast("timestamp_ntz")}
    logged = errors.select(*key, "error_type", "logged_at", F.lit("error").alias("seen"))
    stored = (facts.select("stock_id", "date_id").join(per_stock(stocks.select("stock_id", "ticker"), small), "stock_id")
              .join(F.broadcast(days), "date_id").join(asked, key, "left_semi").select(*key).withColumns(nothing).withColumn("seen", F.lit("fact")))
    valid, _ = validate_split(bars.join(asked, key, "left_semi"))
    landed = (valid.join(per_stock(stocks.select("ticker"), small), "ticker", "left_semi")
              .join(F.broadcast(days), "trade_date", "left_semi").select(*key).withColumns(nothing).withColumn("seen", F.lit("bar")))
    seen = F.col("seen")
    state = F.when(F.count_if(seen == "fact") > 0, LOADED).when(F.count_if(seen == "bar") > 0, REPAIRABLE).otherwise(OPEN)
    return (logged.unionByName(stored).unionByName(landed).groupBy(*key).agg(
                F.count_if(seen == "error").alias("times_logged"),
                F.sort_array(F.collect_set("error_type")).alias("error_types"),
                F.max("logged_at").alias("last_logged_at"),
                state.alias("state"))
            .filter("times_logged > 0"))
