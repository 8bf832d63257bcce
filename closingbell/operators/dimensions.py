"""Dimension operators: the calendar, the stock upsert and key resolution."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date, date_key, wall_clock
from closingbell.operators.joins import fits, per_stock
from closingbell.schemas import DIM_DATE

# Exchange code written on every stock row.
EXCHANGE = "NSE"


def calendar_rows(spark: SparkSession, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """One date-dimension row per calendar day in ``[start, end]``.

    ``week_number`` is the ISO week and ``year`` the calendar year, so
    2024-12-30 is (2024, week 1). Days are generated with ``spark.range`` so
    the rows are spread over tasks.
    """
    first, last = as_date(start), as_date(end)
    n_days = (last - first).days + 1
    if n_days <= 0:
        return spark.createDataFrame([], DIM_DATE)
    day = F.date_add(F.lit(first), F.col("id").cast("int"))
    days = spark.range(0, n_days).select(day.alias("full_date"))
    return days.select(
        date_key("full_date").alias("date_id"),
        "full_date",
        F.date_format("full_date", "EEEE").alias("day_of_week"),
        F.weekofyear("full_date").alias("week_number"),
        F.month("full_date").alias("month"),
        F.quarter("full_date").alias("quarter"),
        F.year("full_date").alias("year"),
        F.dayofweek("full_date").isin(1, 7).alias("is_weekend"),
        F.lit(False).alias("is_holiday"),
    )


def calendar_dimension(existing: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """The calendar extended to ``[start, end]``; existing rows are kept untouched."""
    spark = existing.sparkSession
    new = calendar_rows(spark, start, end).join(existing.select("full_date"), "full_date", "left_anti")
    return existing.select(*DIM_DATE.fieldNames()).unionByName(new.select(*DIM_DATE.fieldNames()))


def rejected_versions(revisions: DataFrame) -> DataFrame:
    """The ``list_version`` of each watchlist revision that lists some symbol more than once."""
    return (revisions.groupBy("list_version", "symbol").count().filter(F.col("count") > 1)
            .select("list_version").distinct())


def latest_listing(revisions: DataFrame) -> DataFrame:
    """Each symbol's name and sector as its newest accepted revision states them.

    A revision that lists a symbol twice is rejected whole. Applying the accepted revisions one after another
    ends in these same values, as a later revision overwrites an earlier one.
    """
    accepted = revisions.join(F.broadcast(rejected_versions(revisions)), "list_version", "left_anti")
    return (accepted.groupBy("symbol").agg(F.max(F.struct("list_version", "company_name", "sector")).alias("last"))
            .select("symbol", "last.company_name", "last.sector"))


def stock_rows(listed: DataFrame, top_id: int, now: dt.datetime) -> DataFrame:
    """New active stocks for ``(symbol, company_name, sector)`` rows, with ids above ``top_id`` (unique, not dense)."""
    return listed.select(
        (F.lit(top_id) + 1 + F.monotonically_increasing_id()).alias("stock_id"),
        F.col("symbol").alias("ticker"), "company_name", "sector", F.lit(EXCHANGE).alias("exchange"),
        F.lit(True).alias("is_active"), wall_clock(now).alias("created_at"))


def upsert_stocks(dim: DataFrame, listed: DataFrame, now: dt.datetime) -> DataFrame:
    """Type-1 upsert of ``(symbol, company_name, sector)`` rows, each symbol once, on ticker.

    A known ticker takes the listed name and sector (a null sector too) and exchange; its stock_id, is_active and
    created_at survive. A new symbol becomes a new stock. Tickers that are not listed are kept as they are.
    """
    top_id = int(dim.agg(F.max("stock_id")).first()[0] or 0)
    incoming = listed.select(F.col("symbol").alias("ticker"), F.struct("company_name", "sector").alias("new"))
    given = lambda name, value: F.when(F.col("new").isNotNull(), value).otherwise(F.col(name)).alias(name)
    known = dim.join(incoming, "ticker", "left").select(
        "stock_id", "ticker", given("company_name", F.col("new.company_name")), given("sector", F.col("new.sector")),
        given("exchange", F.lit(EXCHANGE)), "is_active", "created_at")
    fresh = listed.join(dim.select("ticker"), F.col("symbol") == F.col("ticker"), "left_anti")
    return known.unionByName(stock_rows(fresh, top_id, now))


def unique_dim(dim: DataFrame, key: str, value: str) -> DataFrame:
    """``key -> value`` pairs, one per key (the smallest value wins)."""
    return dim.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min(value).alias(value))


def resolve_keys(bars: DataFrame, stocks: DataFrame, calendar: DataFrame,
                 small_stocks: bool | None = None) -> DataFrame:
    """Adds ``stock_id`` (exact ticker match) and ``date_id`` (trade date), null when unknown.

    Both dimensions are reduced to one row per lookup value first, so a bar is
    never repeated. The calendar has one row per day and is broadcast; the
    stock side is broadcast after a size check, else joined by shuffle.
    """
    stock_ids = unique_dim(stocks, "ticker", "stock_id")
    date_ids = unique_dim(calendar, "full_date", "date_id").withColumnRenamed("full_date", "trade_date")
    small = fits(stocks) if small_stocks is None else small_stocks
    return (bars.join(per_stock(stock_ids, small), "ticker", "left")
            .join(F.broadcast(date_ids), "trade_date", "left"))


def unresolved_keys(resolved: DataFrame) -> DataFrame:
    """Resolved bars missing a stock, a date or both, with ``missing`` saying which."""
    no_stock, no_date = F.col("stock_id").isNull(), F.col("date_id").isNull()
    return (resolved.filter(no_stock | no_date)
            .withColumn("missing", F.when(no_stock & no_date, "both")
                        .when(no_stock, "stock").otherwise("date")))
