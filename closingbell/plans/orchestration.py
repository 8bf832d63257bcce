"""Jobs that chain several warehouse steps: bootstrap, onboarding of new symbols, and the gated daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date
from closingbell.operators import dimensions, market, validation
from closingbell.operators.joins import fits, per_stock
from closingbell.plans.common import now_or, today_or, writable
from closingbell.plans.loading import CALENDAR_END, CALENDAR_START, MAX_BACKFILL_DAYS, run_ingest, setup_tables
from closingbell.plans.reports import quality_gate
from closingbell.session import fresh_location
from closingbell.sources import feed as feedsrc
from closingbell.sources.tables import feed as read_feed
from closingbell.sources.tables import watchlist as read_watchlist
from closingbell.sources.warehouse import Warehouse


def _require_success(result: dict) -> None:
    """Raises when a run FAILED or could not store the snapshot that the caller is about to read."""
    if result["status"] == "FAILED":
        raise RuntimeError(f"ingest run {result['run_id']} FAILED")
    if result["snapshot_rows"] is None:
        raise RuntimeError(f"ingest run {result['run_id']} could not refresh the stock snapshot")


def add_new_stocks(wh: Warehouse, revisions: DataFrame, now=None) -> DataFrame:
    """Appends the watchlist symbols that the stock dimension lacks; returns the new stocks as stored.

    Ids start above every id that a stock or a fact uses, so a fact whose stock is missing never gains one.
    """
    dim = wh.table("dim_stock")
    ids = dim.select("stock_id").unionByName(wh.table("fact_prices").select("stock_id"))
    top = int(ids.agg(F.max("stock_id")).first()[0] or 0)
    fresh = dimensions.latest_listing(revisions).join(dim, F.col("symbol") == F.col("ticker"), "left_anti")
    wh.append("dim_stock", dimensions.stock_rows(fresh, top, now_or(now)))
    return wh.read_version(wh.last_written, "dim_stock")


def bootstrap_warehouse(spark: SparkSession, tables_dir: str, today=None, start=CALENDAR_START, end=CALENDAR_END,
                        warehouse_root: str | None = None, now=None) -> DataFrame:
    """Builds a warehouse from landed bars and the watchlist alone, then serves each stock's figures from it.

    Creates the tables, seeds calendar and stocks, and ingests every landed bar in one run. Repeating it on the
    same ``warehouse_root`` adds no stock, date or fact. Raises when the load or the snapshot fails.
    """
    wh = Warehouse(spark, root=warehouse_root or fresh_location(spark, "warehouse"), seed=None)
    setup_tables(wh, as_date(start), as_date(end))
    add_new_stocks(wh, read_watchlist(spark, tables_dir), now)
    _require_success(run_ingest(wh, read_feed(spark, tables_dir), today=today, lookback_days=None, now=now))

    stocks = wh.table("dim_stock")
    small = fits(stocks)
    loaded = wh.table("fact_prices").groupBy("stock_id").agg(F.count(F.lit(1)).alias("facts"), F.min("date_id").alias("date_id"))
    first_days = F.broadcast(wh.table("dim_date").select("date_id", F.col("full_date").alias("first_date")))
    return (stocks.select("stock_id", "ticker").join(per_stock(loaded, small), "stock_id", "left").join(first_days, "date_id", "left")
            .join(per_stock(wh.table("stock_snapshot").select("ticker", "latest_date", "latest_close", "return_30d_pct"), small), "ticker", "left")
            .select("ticker", F.coalesce("facts", F.lit(0)).alias("facts"), "first_date", "latest_date", "latest_close", "return_30d_pct"))


ONBOARDED = ("ticker string, rows_fetched bigint, rows_rejected bigint, rows_inserted bigint, "
             "first_date date, last_date date, latest_close decimal(12,4)")


def onboard_symbols(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = MAX_BACKFILL_DAYS,
                    warehouse_root: str | None = None, now=None) -> DataFrame:
    """Adds newly watched symbols to the stock dimension and ingests their landed history, and only theirs.

    One row per new symbol, also without bars; none when every symbol is known, and then no run is recorded.
    Raises when the run fails; the stocks are known by then, so a backfill brings in their history.
    """
    wh = writable(spark, tables_dir, warehouse_root)
    stocks = add_new_stocks(wh, read_watchlist(spark, tables_dir), now)
    if stocks.isEmpty():
        return spark.createDataFrame([], ONBOARDED)
    feed, day = read_feed(spark, tables_dir), today_or(today)
    result = run_ingest(wh, feed, today=day, lookback_days=lookback_days, now=now, stocks=stocks)
    _require_success(result)

    small = fits(stocks)
    bars = validation.classify(feedsrc.watchlist_scan(feed, stocks, day, lookback_days, keep_lineage=True))
    fetched = bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("rows_fetched"), F.count("error_type").alias("rows_rejected"))
    # No earlier fact uses the new ids, so all facts under them are this run's.
    facts = wh.table("fact_prices").join(per_stock(stocks.select("stock_id"), small), "stock_id", "left_semi")
    dated = facts.join(F.broadcast(wh.table("dim_date").select("date_id", "full_date")), "date_id")
    inserted = dated.groupBy("stock_id").agg(
        F.count(F.lit(1)).alias("rows_inserted"), F.min("full_date").alias("first_date"), F.max(F.struct("full_date", "close")).alias("last"))
    return (stocks.select("stock_id", "ticker").join(per_stock(fetched, small), "ticker", "left").join(per_stock(inserted, small), "stock_id", "left")
            .select("ticker", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows_fetched", "rows_rejected", "rows_inserted")],
                    "first_date", F.col("last.full_date").alias("last_date"), F.col("last.close").alias("latest_close")))


def gated_daily_report(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = 7, limit: int = 5,
                       warehouse_root: str | None = None, now=None) -> DataFrame:
    """Ingests the last days, stops with the gate's reason if it refuses, else reports the stored snapshot's leaders."""
    wh = writable(spark, tables_dir, warehouse_root)
    result = run_ingest(wh, read_feed(spark, tables_dir), today=today, lookback_days=lookback_days, now=now)
    quality_gate(spark, wh, strict=True)
    _require_success(result)
    return market.snapshot_leaders(wh.table("stock_snapshot"), limit)
