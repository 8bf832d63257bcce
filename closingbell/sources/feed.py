"""Scans of landed exchange bars.

Landed files are read with an explicit schema, corrupt or vanished files are
skipped, and the exchange columns are renamed to the canonical bar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import IST_OFFSET_MINUTES, as_date, trade_date_from_stamp, wall_clock
from closingbell.operators.joins import fits, per_stock
from closingbell.schemas import BAR_COLUMNS, FEED

# The only series the warehouse tracks: the exchange's rolling-settlement equity segment.
EQUITY_SERIES = "EQ"


def read_landed(spark: SparkSession, *paths: str, skip_unreadable: bool = False) -> DataFrame:
    """Landed bars from parquet files or folders, with the feed schema.

    An unreadable file fails the job, and the error names it. ``skip_unreadable`` passes over such files
    instead; Spark logs a warning for each.
    """
    skip = str(skip_unreadable).lower()
    return spark.read.schema(FEED).option("ignoreCorruptFiles", skip).option("ignoreMissingFiles", skip).parquet(*paths)


def canonical_columns(feed: DataFrame) -> DataFrame:
    """Feed columns renamed to bar names; the stamp is kept as ``date``."""
    return feed.select(
        F.col("symbol").alias("ticker"),
        F.col("feed_ts").alias("date"),
        "open", "high", "low", "close", "prev_close", "vwap", "volume",
    )


def with_trade_date(feed: DataFrame) -> DataFrame:
    """Adds ``trade_date`` recovered from the exchange stamp."""
    return feed.withColumn("trade_date", trade_date_from_stamp("feed_ts"))


def trade_date_correction(feed: DataFrame) -> DataFrame:
    """Each feed row's symbol, stamp and recovered trade date."""
    return feed.select("symbol", "feed_ts", trade_date_from_stamp("feed_ts").alias("trade_date"))


def equity_bars(feed: DataFrame, keep_lineage: bool = True) -> DataFrame:
    """EQ-series rows as canonical bars, every landed copy kept.

    With ``keep_lineage`` the landing columns ``batch_file`` and
    ``fetched_at`` ride along, so later steps can pick a winner among copies.
    """
    cols = [F.col("symbol").alias("ticker"), trade_date_from_stamp("feed_ts").alias("trade_date"),
            "open", "high", "low", "close", "prev_close", "vwap", "volume"]
    if keep_lineage:
        cols += ["batch_file", "fetched_at"]
    return feed.filter(F.col("series") == EQUITY_SERIES).select(*cols)


def landed_between(feed: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Feed rows whose recovered trade date lies in ``[start, end]``, filtered on the raw stamp.

    ``trade_date = date(feed_ts + 5:30)``, so the range is the half-open stamp
    interval ``[start - 5:30, end + 1 day - 5:30)``. Written on ``feed_ts``
    itself, the filter reaches the Parquet reader and skips row groups.
    """
    offset = dt.timedelta(minutes=IST_OFFSET_MINUTES)
    out = feed
    if start is not None:
        s = as_date(start)
        out = out.filter(F.col("feed_ts") >= wall_clock(dt.datetime(s.year, s.month, s.day) - offset))
    if end is not None:
        e = as_date(end) + dt.timedelta(days=1)
        out = out.filter(F.col("feed_ts") < wall_clock(dt.datetime(e.year, e.month, e.day) - offset))
    return out


def between_dates(bars: DataFrame, start: dt.date | str | None, end: dt.date | str | None) -> DataFrame:
    """Bars with ``start <= trade_date <= end``; a missing bound is open."""
    out = bars
    if start is not None:
        out = out.filter(F.col("trade_date") >= F.lit(as_date(start)))
    if end is not None:
        out = out.filter(F.col("trade_date") <= F.lit(as_date(end)))
    return out


def raw_price_scan(feed: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """EQ bars of every symbol whose trade date lies in ``[start, end]``.

    An empty range gives zero rows with the nine bar columns.
    """
    landed = landed_between(feed, start, end)
    return between_dates(equity_bars(landed, keep_lineage=False), start, end).select(*BAR_COLUMNS)


def tracked_bars(feed: DataFrame, stocks: DataFrame, keep_lineage: bool = True,
                 small_stocks: bool | None = None) -> DataFrame:
    """EQ bars whose symbol equals a tracked ticker exactly (a semi join).

    The stock side is a dimension: one row per listed ticker. It is broadcast
    after a size check, so the feed is never shuffled by ticker (a benchmark
    fund present in every landed file would otherwise load one task); beyond
    the limit the semi join is a shuffle join. ``small_stocks`` passes an
    earlier size check; None runs it here.
    """
    tickers = stocks.select("ticker").where(F.col("ticker").isNotNull())
    small = fits(stocks) if small_stocks is None else small_stocks
    return equity_bars(feed, keep_lineage).join(per_stock(tickers, small), "ticker", "left_semi")


def watchlist_scan(feed: DataFrame, stocks: DataFrame, today: dt.date | str,
                   lookback_days: int = 7, keep_lineage: bool = False) -> DataFrame:
    """Tracked tickers' EQ bars from ``today - lookback_days`` to ``today``.

    A ticker without bars contributes nothing; untracked symbols are ignored.
    """
    end = as_date(today)
    start = end - dt.timedelta(days=lookback_days)
    bars = between_dates(tracked_bars(landed_between(feed, start, end), stocks, keep_lineage=True), start, end)
    return bars if keep_lineage else bars.select(*BAR_COLUMNS)


def union_batches(*frames: DataFrame) -> DataFrame:
    """Bag union of bar frames by column name, duplicates kept."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
