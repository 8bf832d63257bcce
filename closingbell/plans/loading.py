"""Jobs that write the warehouse: ingest, loads, quarantine, upkeep and export.

The ingest run follows the warehouse's order of effects: open the run in the
ledger, quarantine rejected bars, load unseen facts, refresh the snapshot
(best effort) and close the run. Errors are committed before facts, so they
survive a failed load; a failure is recorded in the ledger and returned, not
raised. Only counters come back to the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.functions.dates import as_date, as_timestamp, date_key, wall_clock, window_start
from closingbell.operators import dimensions, facts as factops, joins, market, quality, validation
from closingbell.plans.common import now_or, today_or, writable
from closingbell.plans.ledger import close_run, ledger_state, open_run
from closingbell.sources import feed as feedsrc
from closingbell.sources.tables import feed as read_feed
from closingbell.sources.tables import watchlist as read_watchlist
from closingbell.sources.warehouse import ROW_IDS, Warehouse, month_of, months_between

log = logging.getLogger(__name__)

RESULT_SCHEMA = ("run_id bigint, status string, rows_fetched bigint, rows_inserted bigint, "
                 "rows_rejected bigint, duration_seconds double")
MAX_BACKFILL_DAYS = 3650
DEFAULT_BACKFILL_DAYS = 90
FACT_ORDER = ["date_id", "stock_id"]
# Months (or a ledger) spread over more appended versions than this are merged by the nightly upkeep.
MAX_DELTAS = 30


def _ids_to_check(wh: Warehouse, name: str, marks: dict) -> DataFrame:
    """Row ids that the ledger's notes do not cover yet: those of later versions, or all if there is no note."""
    rows = wh.rows_since(name, marks[name][0]) if name in marks else wh.table(name)
    return rows.select(F.lit(name).alias("k"), F.col(ROW_IDS[name]).alias("v"))


def last_row_id(wh: Warehouse, name: str) -> int:
    """The largest id in use in a table of numbered rows."""
    marks = ledger_state(wh)[1]
    top = _ids_to_check(wh, name, marks).agg(F.max("v")).first()[0]
    return max(top or 0, marks.get(name, (0, 0))[1])


def warehouse_marks(wh: Warehouse, noted: dict[str, tuple[int, int]]) -> dict:
    """Largest error and price ids and the stock count, in one job.

    The ledger notes the ids after every run (``noted``), so only versions written since, by loads outside a run,
    are read.
    """
    union = wh.table("dim_stock").select(F.lit("stock").alias("k"), F.col("stock_id").alias("v"))
    for name in ROW_IDS:
        if name not in noted or wh.last_version(name) > noted[name][0]:
            union = union.unionByName(_ids_to_check(wh, name, noted))
    got = {r["k"]: r for r in union.groupBy("k").agg(F.max("v").alias("top"), F.count(F.lit(1)).alias("n")).collect()}
    top = lambda name: max((got[name]["top"] or 0) if name in got else 0, noted.get(name, (0, 0))[1])
    return {"error": top("error_log"), "price": top("fact_prices"), "stocks": int(got["stock"]["n"]) if "stock" in got else 0}


def append_errors(wh: Warehouse, records: DataFrame, logged_at: dt.datetime, base: int | None = None) -> int:
    """Appends quarantine records with fresh ``error_id`` values above ``base``
    (the current maximum when omitted).

    Nothing is de-duplicated against earlier runs: a bar rejected again is
    logged again.
    """
    base = last_row_id(wh, "error_log") if base is None else base
    rows = records.select((F.lit(base) + 1 + F.monotonically_increasing_id()).alias("error_id"), "*",
                          wall_clock(logged_at).alias("logged_at"))
    return wh.append("error_log", rows)


def drop_run_errors(wh: Warehouse, run_id: int, logged_at: dt.datetime) -> int:
    """Removes the quarantine rows that a run logged at the given time (used when a stream replays a batch)."""
    month = months_between(logged_at, logged_at)
    errors = wh.table("error_log", month)
    mine = F.coalesce(F.col("pipeline_run_id") == run_id, F.lit(False))
    gone = errors.filter(mine).count()
    if gone:
        wh.replace_months("error_log", errors.filter(~mine), month)
    return gone


def load_facts(wh: Warehouse, clean: DataFrame, loaded_at: dt.datetime, first_day: int | None = None,
               last_day: int | None = None, base: int | None = None, small_stocks: bool | None = None) -> int:
    """Idempotent load: inserts the first copy of each (stock_id, date_id) the
    fact table lacks and returns how many rows were inserted.

    ``first_day``/``last_day`` are date keys that bound the trade dates of
    ``clean``; only the months between them are read for the anti join. Each file written
    covers a narrow range of dates, so date-window scans skip the others.
    """
    resolved = dimensions.resolve_keys(clean, wh.table("dim_stock"), wh.table("dim_date"), small_stocks)
    projected = factops.fact_projection(resolved, keep_lineage=True)
    existing = wh.table("fact_prices", months_between(first_day, last_day) if first_day and last_day else None)
    rows = factops.new_fact_rows(projected, existing, first_day, last_day).repartitionByRange(*FACT_ORDER)
    base = last_row_id(wh, "fact_prices") if base is None else base
    return wh.append("fact_prices", factops.with_fact_ids(rows, base, loaded_at), sort_by=FACT_ORDER)


def _current_figures(wh: Warehouse, day: dt.date, rebuild: bool = False) -> DataFrame:
    """Every stock's figures as of a date, from the stored ones and what they do not cover where that is possible.

    All history is read if there are none, if they are of a later date, if the calendar or the whole fact table
    was replaced since, or if ``rebuild`` asks for it.
    """
    calendar, known = wh.table("dim_date"), wh.table("stock_figures")
    stored_day = None
    if wh.exists("stock_figures"):
        stored_day, fact_version, calendar_version = known.select("as_of", "fact_version", "calendar_version").first() or (None, 0, 0)
    if rebuild or stored_day is None or stored_day > day or wh.last_version("dim_date") != calendar_version or any(
            v.kind == "full" and v.number > fact_version for v in wh.current("fact_prices")):
        return market.stock_figures(factops.dated_facts(wh.table("fact_prices"), calendar, None, day), day)
    since = min(stored_day, window_start(day, market.DAYS_52W))
    recent = wh.table("fact_prices", months_between(since, day))
    return market.renewed_figures(recent, wh.rows_since("fact_prices", fact_version), calendar, known, since, day)


def refresh_snapshot(wh: Warehouse, as_of: dt.date | str, rebuild: bool = False) -> int:
    """Brings the stock snapshot up to a date and stores it as a new full version.

    Readers keep the old version until the new one is committed. What is known of each stock is stored beside it,
    so the next refresh reads the last 365 days and newly stored facts only. After stored facts were changed or
    removed, ``rebuild`` forgets those figures.
    """
    day = as_date(as_of)
    covers = {"as_of": F.lit(day), "fact_version": F.lit(wh.last_version("fact_prices")),
              "calendar_version": F.lit(wh.last_version("dim_date"))}
    wh.replace("stock_figures", _current_figures(wh, day, rebuild).withColumns(covers))
    return wh.replace("stock_snapshot", market.snapshot_of(wh.table("dim_stock"), wh.table("stock_figures")))


def run_ingest(wh: Warehouse, feed: DataFrame, *, today=None, lookback_days: int | None = 7,
               now: dt.datetime | None = None, run_id: int | None = None, replay: bool = False,
               stocks: DataFrame | None = None) -> dict:
    """One ingest run over landed bars; returns the run's counters.

    ``stocks`` are the rows of the stock dimension whose bars are taken, all when omitted. ``snapshot_rows`` in the
    result is None when the snapshot could not be refreshed, which does not fail the run.

    With ``lookback_days`` the run takes trade dates from ``today - lookback``
    to ``today``; with ``None`` it takes every date in ``feed`` (a stream's
    micro-batch). ``replay`` repeats a run that stopped half-way, under its old
    ``run_id`` and ``now``: quarantine rows it already logged are replaced, and
    facts it already stored (they carry ``now``) count as inserted.
    """
    started = now_or(now)
    clock = time.monotonic()
    day = today_or(today)
    free_id, noted = ledger_state(wh)
    run_id = run_id if run_id is not None else free_id
    open_run(wh, run_id, started)
    tickers = fetched = rejected = inserted = 0
    snapshot_rows = None
    status, message, used = "SUCCESS", None, None
    try:
        marks = warehouse_marks(wh, noted)
        small = marks["stocks"] <= joins.BROADCAST_MAX_ROWS
        tickers = marks["stocks"] if stocks is None else stocks.count()
        stocks = wh.table("dim_stock") if stocks is None else stocks
        if lookback_days is None:
            bars = feedsrc.tracked_bars(feed, stocks, small_stocks=small)
        else:
            start, end = day - dt.timedelta(days=lookback_days), day
            landed = feedsrc.landed_between(feed, start, end)
            bars = feedsrc.between_dates(feedsrc.tracked_bars(landed, stocks, small_stocks=small), start, end)
        # The quarantine write also counts every fetched and rejected bar on its
        # way through, so the batch is read once per output and never cached.
        tagged = validation.classify(bars)
        counts = Observation(f"ingest_run_{run_id}")
        observed = tagged.observe(counts, F.count(F.lit(1)).alias("fetched"),
                                  F.count("error_type").alias("rejected"),
                                  F.min(date_key("trade_date")).alias("first_day"),
                                  F.max(date_key("trade_date")).alias("last_day"))
        if replay:
            drop_run_errors(wh, run_id, started)
        bad = observed.filter(F.col("error_type").isNotNull())
        append_errors(wh, validation.error_records(bad, run_id), started, None if replay else marks["error"])
        fetched, rejected = int(counts.get["fetched"]), int(counts.get["rejected"])
        clean = tagged.filter(F.col("error_type").isNull()).drop("error_type")
        inserted = load_facts(wh, clean, started, counts.get["first_day"], counts.get["last_day"], marks["price"], small)
        used = {name: (wh.last_ids[name][0], max(wh.last_ids[name][1] or 0, marks[k]))
                for name, k in (("fact_prices", "price"), ("error_log", "error"))}
        if replay:  # the first attempt may have stored its facts before it stopped
            inserted = wh.table("fact_prices").filter(F.col("created_at") == wall_clock(started)).count()
        try:
            snapshot_rows = refresh_snapshot(wh, day)
        except Exception as exc:
            log.warning("snapshot refresh skipped: %s", exc)
        status = "PARTIAL" if rejected else "SUCCESS"
    except Exception as exc:
        log.exception("ingest run %s failed", run_id)
        status, message = "FAILED", str(exc)
        fetched = rejected = inserted = 0
    duration = round(time.monotonic() - clock, 2)
    close_run(wh, run_id, started, started + dt.timedelta(seconds=duration), tickers_fetched=tickers,
              rows_fetched=fetched, rows_inserted=inserted, rows_rejected=rejected,
              duration_seconds=duration, status=status, error_message=message, marks=used)
    return {"run_id": run_id, "status": status, "rows_fetched": fetched, "rows_inserted": inserted,
            "rows_rejected": rejected, "duration_seconds": duration, "snapshot_rows": snapshot_rows}


def _result_frame(spark: SparkSession, result: dict) -> DataFrame:
    cols = ["run_id", "status", "rows_fetched", "rows_inserted", "rows_rejected", "duration_seconds"]
    return spark.createDataFrame([tuple(result[c] for c in cols)], RESULT_SCHEMA)


# -- jobs over an exported folder ---------------------------------------------------

def ingest_run(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = 7,
               warehouse_root: str | None = None, now=None, tickers: list[str] | None = None) -> DataFrame:
    """One ingest of the last ``lookback_days`` of landed bars, of the given ``tickers`` only if there are any."""
    wh = writable(spark, tables_dir, warehouse_root)
    chosen = wh.table("dim_stock").filter(F.col("ticker").isin(tickers)) if tickers else None
    result = run_ingest(wh, read_feed(spark, tables_dir), today=today, lookback_days=lookback_days, now=now, stocks=chosen)
    return _result_frame(spark, result)


def backfill(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = DEFAULT_BACKFILL_DAYS,
             warehouse_root: str | None = None, now=None) -> DataFrame:
    """An ingest over a long range (1 to 3,650 days) that fills gaps without duplicates.

    Raises when the run FAILED, after recording it, so a scheduler marks the
    task failed.
    """
    if not 1 <= int(lookback_days) <= MAX_BACKFILL_DAYS:
        raise ValueError(f"lookback_days must be 1..{MAX_BACKFILL_DAYS}, got {lookback_days}")
    wh = writable(spark, tables_dir, warehouse_root)
    result = run_ingest(wh, read_feed(spark, tables_dir), today=today, lookback_days=int(lookback_days), now=now)
    if result["status"] == "FAILED":
        raise RuntimeError(f"backfill run {result['run_id']} FAILED")
    return _result_frame(spark, result)


def default_alert(text: str) -> None:
    """Where a failing report goes when no alert hook is given: the log."""
    log.error("%s", text)


def run_quality(wh: Warehouse, today=None, alert: Callable[[str], None] | None = None, **thresholds) -> dict:
    """Runs the six checks on a warehouse, logs each, alerts on FAIL; returns the summary."""
    report = quality.quality_report(wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date"),
                                    wh.table("error_log"), today_or(today), **thresholds)
    rows = report.orderBy("position").collect()
    for r in rows:
        log.info("check %s %s: %s", r["name"], r["status"], r["detail"])
    summary = quality.quality_summary(report.sparkSession.createDataFrame(rows, report.schema)).first()
    if summary["exit_code"]:
        (alert or default_alert)(summary["report_text"])
    return summary.asDict()


def daily_job(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = 7,
              warehouse_root: str | None = None, now=None, alert=None, **thresholds) -> DataFrame:
    """The scheduled day: one ingest, then the health checks; a bad or failing
    quality step is reported, never raised."""
    wh = writable(spark, tables_dir, warehouse_root)
    result = run_ingest(wh, read_feed(spark, tables_dir), today=today, lookback_days=lookback_days, now=now)
    quality_status = None
    try:
        quality_status = run_quality(wh, today, alert, **thresholds)["worst_status"]
    except Exception as exc:
        log.warning("quality step failed: %s", exc)
    return spark.createDataFrame(
        [(result["run_id"], result["status"], result["rows_inserted"], result["rows_rejected"], quality_status)],
        "run_id bigint, status string, rows_inserted bigint, rows_rejected bigint, quality_status string")


def idempotent_load(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                    now=None) -> DataFrame:
    """Loads every clean, resolvable landed EQ bar whose key the fact table lacks;
    returns the inserted rows. A second load of the same input inserts none."""
    wh = writable(spark, tables_dir, warehouse_root)
    clean, _ = validation.validate_split(feedsrc.equity_bars(read_feed(spark, tables_dir)))
    load_facts(wh, clean, now_or(now))
    return wh.read_version(wh.last_written, "fact_prices").select(
        "stock_id", "date_id", "open", "high", "low", "close", "vwap", "volume")


def quarantine_sink(spark: SparkSession, tables_dir: str, run_id: int, logged_at=None,
                    warehouse_root: str | None = None) -> DataFrame:
    """Appends every rejected landed EQ bar as a quarantine row of ``run_id``."""
    wh = writable(spark, tables_dir, warehouse_root)
    _, rejected = validation.validate_split(feedsrc.equity_bars(read_feed(spark, tables_dir)))
    appended = append_errors(wh, validation.error_records(rejected, run_id), now_or(logged_at))
    total = wh.table("error_log").count()
    return spark.createDataFrame([(appended, total)], "appended bigint, total bigint")


def purge_errors(wh: Warehouse, now: dt.datetime, retention_days: int = 90) -> tuple[int, int]:
    """Deletes quarantine rows logged strictly before ``now - retention_days``.

    Rows with no ``logged_at`` stay. Returns (purged, kept). Months that lie wholly before the cutoff are
    counted and dropped; only the month of the cutoff is rewritten, and only if some of its rows go.
    """
    cutoff = as_timestamp(now) - dt.timedelta(days=retention_days)
    last = months_between(cutoff, cutoff)
    past = [m for m in wh.months("error_log") if m < last[0]]
    purged = wh.table("error_log", past).count() if past else 0
    errors = wh.table("error_log", last)
    old = F.col("logged_at") < wall_clock(cutoff)
    split = errors.filter(old).count()
    if purged or split:
        wh.replace_months("error_log", errors.filter(~old) if split else errors.limit(0), past + last if split else past)
    return purged + split, wh.table("error_log").count()


def error_retention(spark: SparkSession, tables_dir: str, now=None, retention_days: int = 90,
                    warehouse_root: str | None = None) -> DataFrame:
    """Purges old quarantine rows; one row of (purged, kept)."""
    wh = writable(spark, tables_dir, warehouse_root)
    purged, kept = purge_errors(wh, now_or(now), retention_days)
    return spark.createDataFrame([(purged, kept)], "purged bigint, kept bigint")


def snapshot_refresh(spark: SparkSession, tables_dir: str, as_of=None,
                     warehouse_root: str | None = None) -> DataFrame:
    """Rebuilds and stores the stock snapshot; one row with the rows written."""
    wh = writable(spark, tables_dir, warehouse_root)
    return spark.createDataFrame([(refresh_snapshot(wh, today_or(as_of)),)], "rows_written bigint")


def merge_versions(wh: Warehouse, max_deltas: int = MAX_DELTAS) -> dict[str, list]:
    """Merges what is spread over more than ``max_deltas`` appended versions; returns the months merged per table.

    Facts and quarantined rows are merged by month, so the files of other months stay as they are; the small run
    ledger is merged whole. The threshold spreads the cost of a rewrite over that many appends.
    """
    merged = {}
    for name, order in (("fact_prices", FACT_ORDER), ("error_log", None)):
        months = wh.crowded_months(name, max_deltas)
        if months:
            rows = wh.table(name, months)
            wh.replace_months(name, rows.repartitionByRange(*(order or [month_of(name)])), months, sort_by=order)
            merged[name] = months
    if wh.delta_count("pipeline_runs") > max_deltas:
        wh.replace("pipeline_runs", wh.table("pipeline_runs"))
        merged["pipeline_runs"] = []
    return merged


def maintenance_run(spark: SparkSession, tables_dir: str, as_of=None, now=None, retention_days: int = 90,
                    warehouse_root: str | None = None, max_deltas: int = MAX_DELTAS) -> DataFrame:
    """Nightly upkeep: snapshot rebuild, quarantine purge and merging of many small versions."""
    wh = writable(spark, tables_dir, warehouse_root)
    rows = refresh_snapshot(wh, today_or(as_of))
    purged, _ = purge_errors(wh, now_or(now), retention_days)
    merge_versions(wh, max_deltas)
    return spark.createDataFrame([(rows, purged)], "snapshot_rows bigint, errors_purged bigint")


SNAPSHOT_KEYS = [f.name for f in schemas.STOCK_SNAPSHOT.fields]


def snapshot_records(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows as JSON objects: every key present, nulls as null,
    decimals as numbers, dates as ``YYYY-MM-DD``."""
    record = F.to_json(F.struct(*SNAPSHOT_KEYS), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})
    return snapshot.select("ticker", record.alias("record"))


def json_export(spark: SparkSession, tables_dir: str, as_of=None, out_dir: str | None = None) -> DataFrame:
    """Writes the stock snapshot as JSON lines files and returns what was written."""
    from closingbell.session import fresh_location
    target = out_dir or fresh_location(spark, "snapshot-json")
    wh = Warehouse(spark, root=None, seed=tables_dir)
    snap = market.stock_snapshot(wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date"),
                                 today_or(as_of))
    snapshot_records(snap).select("record").write.text(target)
    back = spark.read.text(target)
    return back.select(F.get_json_object("value", "$.ticker").alias("ticker"), F.col("value").alias("record"))


def stock_upsert(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None, now=None) -> DataFrame:
    """Brings the stock dimension up to the watchlist's revisions in one write.

    The result is that of applying the revisions in order; a revision listing a symbol twice is logged and skipped.
    """
    wh = writable(spark, tables_dir, warehouse_root)
    revisions = read_watchlist(spark, tables_dir)
    for row in dimensions.rejected_versions(revisions).toLocalIterator():
        log.warning("watchlist version %s rejected: a symbol is listed twice", row["list_version"])
    wh.replace("dim_stock", dimensions.upsert_stocks(wh.table("dim_stock"), dimensions.latest_listing(revisions), now_or(now)))
    return wh.table("dim_stock").select("stock_id", "ticker", "company_name", "sector", "exchange", "is_active")


def calendar_dimension(spark: SparkSession, tables_dir: str, start, end,
                       warehouse_root: str | None = None) -> DataFrame:
    """Extends the date dimension to ``[start, end]`` and stores it; existing dates are kept."""
    wh = writable(spark, tables_dir, warehouse_root)
    existing = wh.table("dim_date")
    extended = dimensions.calendar_dimension(existing, start, end)
    if extended.join(existing.select("full_date"), "full_date", "left_anti").limit(1).count():
        wh.replace("dim_date", extended)
    return wh.table("dim_date")


SETUP_TABLES = ["dim_stock", "dim_date", "fact_prices", "error_log", "pipeline_runs"]
CALENDAR_START, CALENDAR_END = "2020-01-01", "2026-12-31"


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    return a.exceptAll(b).limit(1).count() == 0 and b.exceptAll(a).limit(1).count() == 0


def setup_tables(wh: Warehouse, start=CALENDAR_START, end=CALENDAR_END) -> None:
    """Creates the tables that are missing and extends the calendar to the given dates."""
    for name in SETUP_TABLES + ["stock_snapshot"]:
        wh.create(name)
    dates = wh.table("dim_date")
    if not dimensions.calendar_rows(wh.spark, start, end).join(dates, "full_date", "left_anti").isEmpty():
        wh.replace("dim_date", dimensions.calendar_dimension(dates, start, end))


def setup_warehouse(wh: Warehouse, revisions: DataFrame, start=CALENDAR_START, end=CALENDAR_END,
                    now=None, version: int = 1) -> None:
    """Creates the tables, seeds the calendar and the stock dimension; safe to repeat.

    Existing dates are kept and stocks are upserted on ticker, so a repeat
    run leaves every table as it was.
    """
    setup_tables(wh, start, end)
    stocks = wh.table("dim_stock")
    listed = dimensions.latest_listing(revisions.filter(F.col("list_version") == version))
    seeded = dimensions.upsert_stocks(stocks, listed, now_or(now))
    if not _same_rows(seeded.drop("created_at"), stocks.drop("created_at")):
        wh.replace("dim_stock", seeded)


def warehouse_setup(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None,
                    start=CALENDAR_START, end=CALENDAR_END, now=None) -> DataFrame:
    """Creates a warehouse from the watchlist alone; one row per table with its row count."""
    from closingbell.session import fresh_location
    wh = Warehouse(spark, root=warehouse_root or fresh_location(spark, "warehouse"), seed=None)
    setup_warehouse(wh, read_watchlist(spark, tables_dir), as_date(start), as_date(end), now)
    return table_counts(wh, SETUP_TABLES)


def table_counts(wh: Warehouse, names: list[str]) -> DataFrame:
    out = None
    for name in names:
        row = wh.table(name).agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out
