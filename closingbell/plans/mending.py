"""Jobs that correct a warehouse or document its past: repair, sync with another warehouse, listing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators.history import listing_history, with_listing_of_day
from closingbell.operators.joins import fits, per_stock
from closingbell.operators.repair import fact_repairs, removal_records, repaired
from closingbell.plans.common import now_or, today_or, writable
from closingbell.plans.ledger import LEDGER_COLUMNS, ledger_view
from closingbell.plans.loading import FACT_ORDER, append_errors, refresh_snapshot, run_quality
from closingbell.plans.reports import EXPORTED_TABLES
from closingbell.schemas import PIPELINE_RUNS
from closingbell.sources import feed as feedsrc
from closingbell.sources.tables import feed as read_feed
from closingbell.sources.tables import watchlist as read_watchlist
from closingbell.sources.warehouse import MONTHS, Warehouse, month_of

ADDED, REMOVED, CHANGED = "added", "removed", "changed"
# Checks that must not fail once the facts are repaired.
REPAIRED_CHECKS = {"duplicates", "price_sanity"}


def stock_history(spark: SparkSession, tables_dir: str, warehouse_root: str | None = None) -> DataFrame:
    """Stores each stock's names and sectors by period; returns them with the number of stored prices in each period."""
    wh = writable(spark, tables_dir, warehouse_root)
    wh.replace("stock_history", listing_history(read_watchlist(spark, tables_dir)))
    history, stocks = wh.table("stock_history"), wh.table("dim_stock")
    days = F.broadcast(wh.table("dim_date").select("date_id", F.col("full_date").alias("trade_date")))
    dated = (wh.table("fact_prices").select("stock_id", "date_id").join(per_stock(stocks.select("stock_id", "ticker"), fits(stocks)), "stock_id")
             .join(days, "date_id").select("ticker", "trade_date"))
    priced = with_listing_of_day(dated, history).groupBy("ticker", "list_version").agg(F.count(F.lit(1)).alias("facts"))
    return history.join(priced, ["ticker", "list_version"], "left").select(
        *history.columns, F.coalesce("facts", F.lit(0)).alias("facts"))


def repair_facts(wh: Warehouse, feed: DataFrame, *, as_of=None, now=None) -> DataFrame:
    """Corrects stored prices from landed bars and removes those that nothing supports; returns the repairs.

    The repairs are noted first, then removed facts go to the quarantine, then the months that hold repaired facts are
    replaced. A job that stops in between can be repeated; it may then log removed facts twice, but loses none.
    """
    facts, stocks, calendar = (wh.table(t) for t in ("fact_prices", "dim_stock", "dim_date"))
    # Only bars of days that have facts can repair one.
    days = facts.select("date_id").distinct().join(calendar, "date_id").agg(F.min("full_date"), F.max("full_date")).first()
    bars = feedsrc.equity_bars(feedsrc.landed_between(feed, *days))
    changed = wh.append("fact_repairs", fact_repairs(facts, stocks, calendar, bars))
    repairs = wh.read_version(wh.last_written, "fact_repairs")
    if changed:
        append_errors(wh, removal_records(repairs), now_or(now))
        months = [r[0] for r in repairs.select(month_of("fact_prices")).distinct().collect()]
        rows = repaired(wh.table("fact_prices", months), repairs)
        wh.replace_months("fact_prices", rows.repartitionByRange(*FACT_ORDER), months, sort_by=FACT_ORDER)
        refresh_snapshot(wh, today_or(as_of), rebuild=True)
    return repairs


def warehouse_repair(spark: SparkSession, tables_dir: str, as_of=None, today=None, now=None,
                     warehouse_root: str | None = None) -> DataFrame:
    """Repairs the stored prices, renews the snapshot and runs the health checks; one row per repaired fact.

    Raises when duplicates or impossible prices are left. Repeating it on the same warehouse changes nothing.
    """
    wh = writable(spark, tables_dir, warehouse_root)
    repairs = repair_facts(wh, read_feed(spark, tables_dir), as_of=as_of, now=now)
    left = REPAIRED_CHECKS & set(run_quality(wh, today)["failed_checks"])
    if left:
        raise RuntimeError(f"checks still fail after the repair: {', '.join(sorted(left))}")
    return repairs.select("price_id", "action", F.col("close").alias("old_close"), "new_close")


def _comparable(wh: Warehouse, name: str) -> DataFrame:
    """A table's rows as both warehouses can hold them: the run ledger without its notes on table versions."""
    return ledger_view(wh.table(name)) if name == "pipeline_runs" else wh.table(name)


def table_changes(wanted: DataFrame, present: DataFrame, name: str) -> DataFrame:
    """What must happen to the rows of ``present``, matched by their first column, to make them equal to ``wanted``."""
    month = month_of(name) if name in MONTHS else F.lit(None).cast("int")
    side = lambda df, label: df.select(F.col(df.columns[0]).alias("row_id"), F.struct(
        F.struct(*wanted.columns).alias("row"), month.alias("month")).alias(label))
    both = side(wanted, "new").join(side(present, "old"), "row_id", "full_outer")
    change = (F.when(F.col("old").isNull(), ADDED).when(F.col("new").isNull(), REMOVED)
              .when(~F.col("new.row").eqNullSafe(F.col("old.row")), CHANGED))
    months = F.array_distinct(F.concat(*[F.when(F.col(s).isNotNull(), F.array(f"{s}.month")).otherwise(F.array().cast("array<int>")) for s in ("old", "new")]))
    return both.select("row_id", change.alias("change"), months.alias("months")).filter("change is not null")


def drifted_months(wanted: DataFrame, present: DataFrame, name: str) -> list[int | None]:
    """Months of a monthly table whose rows differ between two copies.

    Each side is read once and reduced to a count and two sums of row hashes per month, so months that are equal need
    no join. Nulls are hashed as flags, because a hash over columns passes over them.
    """
    def prints(df: DataFrame) -> DataFrame:
        row = [*df.columns, *[F.col(c).isNull() for c in df.columns]]
        return df.groupBy(month_of(name).alias("month")).agg(F.struct(
            F.count(F.lit(1)), F.sum(F.xxhash64(*row).cast("decimal(20,0)")), F.bit_xor(F.xxhash64(F.lit(name), *row))).alias("print"))
    a, b = prints(wanted).alias("a"), prints(present).alias("b")
    both = a.join(b, F.col("a.month").eqNullSafe(F.col("b.month")), "full_outer")
    return [r[0] for r in both.filter(~F.col("a.print").eqNullSafe(F.col("b.print"))).select(F.coalesce("a.month", "b.month")).collect()]


def _differences(source: Warehouse, target: Warehouse, name: str) -> DataFrame:
    wanted, present = _comparable(source, name), _comparable(target, name)
    if name in MONTHS:
        months = drifted_months(wanted, present, name)
        wanted, present = source.table(name, months), target.table(name, months)
    return table_changes(wanted, present, name)


def sync_warehouse(source: Warehouse, target: Warehouse, as_of=None) -> DataFrame:
    """Makes the tables of ``target`` equal to those of ``source``; returns ``table_name``, ``row_id`` and ``change``.

    Of facts and quarantined rows, only months with a difference are compared row by row and written; the small tables are written whole, and
    equal tables not at all. The changes are noted in the target before it is touched, and its snapshot is renewed
    after. A sync that stops half-way is finished by the next one.
    """
    found = None
    for exported, name in EXPORTED_TABLES.items():
        changes = _differences(source, target, name).select(F.lit(exported).alias("table_name"), "*")
        found = changes if found is None else found.unionByName(changes)
    target.append("sync_changes", found)
    changes = target.read_version(target.last_written, "sync_changes")
    touched = {r["table_name"]: r["months"] for r in changes.groupBy("table_name").agg(
        F.array_distinct(F.flatten(F.collect_set("months"))).alias("months")).collect()}
    for exported, months in touched.items():
        name = EXPORTED_TABLES[exported]
        if name in MONTHS:
            order = FACT_ORDER if name == "fact_prices" else None
            rows = source.table(name, months).repartitionByRange(*(order or [month_of(name)]))
            target.replace_months(name, rows, months, sort_by=order)
        else:
            notes = {f.name: F.lit(None).cast(f.dataType) for f in PIPELINE_RUNS.fields if f.name not in LEDGER_COLUMNS}
            rows = _comparable(source, name)
            target.replace(name, rows.withColumns(notes) if name == "pipeline_runs" else rows)
    refresh_snapshot(target, today_or(as_of), rebuild=bool(touched))
    return changes.select("table_name", "row_id", "change")
