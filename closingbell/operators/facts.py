"""Fact operators: shaping, de-duplicating and joining the price facts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date, key_of, wall_clock
from closingbell.functions.numeric import to_price
from closingbell.operators.joins import fits, per_stock

FACT_VALUE_COLUMNS = ["open", "high", "low", "close", "vwap", "volume"]


def fact_projection(resolved_clean: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Clean bars with both keys resolved, shaped as fact rows.

    Prices become ``decimal(12,4)`` rounded half up with NaN as null; volume
    keeps its nulls. Copies are kept; de-duplication is the loader's job.
    """
    cols = [F.col("stock_id").cast("long").alias("stock_id"), F.col("date_id").cast("long").alias("date_id")]
    cols += [to_price(c).alias(c) for c in ("open", "high", "low", "close", "vwap")]
    cols.append(F.col("volume").cast("long").alias("volume"))
    if keep_lineage:
        cols += ["fetched_at", "batch_file", F.col("close").alias("raw_close")]
    return (resolved_clean.filter(F.col("stock_id").isNotNull() & F.col("date_id").isNotNull())
            .select(*cols))


def first_copy_per_key(projected: DataFrame) -> DataFrame:
    """One row per ``(stock_id, date_id)``: earliest fetched_at, then smallest
    batch_file, then lowest close, then the copy with the fewest missing
    values (compared column by column, nulls last).

    A ``min`` over a struct is an aggregate, so copies collapse map-side
    before the shuffle; a hot key (a benchmark fund in every landed file)
    costs no more than its number of map tasks.
    """
    # Remaining ties prefer the more complete copy: each value sorts nulls last.
    values = [x for c in FACT_VALUE_COLUMNS for x in (F.col(c).isNull().alias(f"{c}_missing"), F.col(c))]
    order = F.struct("fetched_at", "batch_file", "raw_close", *values)
    return (projected.groupBy("stock_id", "date_id").agg(F.min(order).alias("w"))
            .select("stock_id", "date_id", *[F.col(f"w.{c}").alias(c) for c in FACT_VALUE_COLUMNS]))


def unseen_keys(candidates: DataFrame, facts: DataFrame, first_day: int | None = None,
                last_day: int | None = None) -> DataFrame:
    """Candidates whose ``(stock_id, date_id)`` is not yet in ``facts``.

    ``first_day`` and ``last_day`` are date keys that bound the candidates. They cut the fact side too,
    which the parquet scan prunes by row-group statistics.
    """
    existing = facts.select("stock_id", "date_id")
    if first_day is not None:
        existing = existing.filter(F.col("date_id") >= first_day)
    if last_day is not None:
        existing = existing.filter(F.col("date_id") <= last_day)
    return candidates.join(existing, ["stock_id", "date_id"], "left_anti")


def new_fact_rows(projected: DataFrame, facts: DataFrame, first_day: int | None = None,
                  last_day: int | None = None) -> DataFrame:
    """The rows an idempotent load inserts: first copy of each key the table lacks."""
    return unseen_keys(first_copy_per_key(projected), facts, first_day, last_day)


def with_fact_ids(rows: DataFrame, base_id: int, loaded_at: dt.datetime) -> DataFrame:
    """Adds ``price_id`` above ``base_id`` (unique, not dense) and ``created_at``."""
    return rows.select(
        (F.lit(base_id) + 1 + F.monotonically_increasing_id()).alias("price_id"),
        "stock_id", "date_id", *FACT_VALUE_COLUMNS,
        wall_clock(loaded_at).alias("created_at"),
    )


def dated_facts(facts: DataFrame, calendar: DataFrame, start: dt.date | str | None = None,
                end: dt.date | str | None = None) -> DataFrame:
    """Facts joined to the calendar (inner), with ``full_date`` and the week keys.

    Date bounds filter both the calendar's ``full_date`` and the facts'
    ``yyyymmdd`` date keys, so the fact scan skips row groups outside the
    range. The calendar holds one row per day and is broadcast.
    """
    cal = calendar.select("date_id", "full_date", "year", "week_number")
    f = facts
    if start is not None:
        s = as_date(start)
        cal = cal.filter(F.col("full_date") >= F.lit(s))
        f = f.filter(F.col("date_id") >= key_of(s))
    if end is not None:
        e = as_date(end)
        cal = cal.filter(F.col("full_date") <= F.lit(e))
        f = f.filter(F.col("date_id") <= key_of(e))
    return f.join(F.broadcast(cal), "date_id", "inner")


def star_join(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, start=None, end=None,
              small_stocks: bool | None = None) -> DataFrame:
    """Every fact joined to its stock and date (inner on both): the base of the analytics.

    The stock dimension is broadcast when it passes the size check
    (``small_stocks``; checked here when None), else joined by shuffle.
    """
    small = fits(stocks) if small_stocks is None else small_stocks
    dims = per_stock(stocks.select("stock_id", "ticker", "company_name", "sector"), small)
    return dated_facts(facts, calendar, start, end).join(dims, "stock_id", "inner")


def star_columns() -> list:
    """Output columns of the star join, ``full_date`` shown as ``trade_date``."""
    return ["price_id", "ticker", "company_name", "sector", F.col("full_date").alias("trade_date"),
            "year", "week_number", "open", "high", "low", "close", "vwap", "volume"]
