"""The names and sectors that stocks had over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.operators.dimensions import rejected_versions
from closingbell.operators.joins import fits, per_stock


def listing_history(revisions: DataFrame) -> DataFrame:
    """Watchlist revisions as periods: one row per symbol and unbroken stretch of the same name and sector.

    A revision that lists a symbol twice is left out whole. One that does not list a symbol leaves it as it was. The
    period runs from the edit that began it to the edit that began the next one, which is null for the last period.
    """
    # One row per revision of the list.
    rejected = F.broadcast(rejected_versions(revisions))
    edits = F.broadcast(revisions.groupBy("list_version").agg(F.min("edited_at").alias("valid_from")))
    of_symbol = W.partitionBy("symbol").orderBy("list_version")
    listed = F.struct("company_name", "sector")
    begins = (revisions.join(rejected, "list_version", "left_anti")
              .withColumn("goes_on", listed.eqNullSafe(F.lag(listed).over(of_symbol)))
              .filter("not goes_on").join(edits, "list_version"))
    return begins.select(F.col("symbol").alias("ticker"), "list_version", "company_name", "sector", "valid_from",
                         F.lead("valid_from").over(of_symbol).alias("valid_to"))


def with_listing_of_day(dated: DataFrame, history: DataFrame) -> DataFrame:
    """Rows with ``ticker`` and ``trade_date``, joined to the period of the history that holds their day.

    A period holds the day of its first edit and ends before the day of the next one. Rows outside all periods of
    their ticker are left out.
    """
    day = F.col("trade_date")
    periods = per_stock(history, fits(history)).alias("h")
    holds = ((dated["ticker"] == F.col("h.ticker")) & (day >= F.to_date("h.valid_from"))
             & (F.col("h.valid_to").isNull() | (day < F.to_date("h.valid_to"))))
    return dated.join(periods, holds).drop(dated["ticker"])
