"""Warehouse health checks.

Each check is a one-row DataFrame ``(name, status, detail, metrics)`` with
status PASS, WARN or FAIL; ``metrics`` is a text map (integers in decimal,
dates as ``YYYY-MM-DD``). A value equal to its threshold passes. The report
unions the six checks in a fixed order; the summary rolls them up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
CHECK_ORDER = ("freshness", "row_volume", "completeness", "duplicates", "price_sanity", "error_rate")

# Defaults: staleness in days, fact-row floor, quarantine warning level.
MAX_STALENESS_DAYS = 5
MIN_ROWS = 100
ERROR_WARN_THRESHOLD = 100

# How many missing tickers the completeness detail spells out.
MISSING_SHOWN = 10


def _s(c: Column) -> Column:
    return c.cast("string")


def _result(frame: DataFrame, name: str, status: Column, detail: Column, metrics: Column) -> DataFrame:
    return frame.select(F.lit(name).alias("name"), status.alias("status"), detail.alias("detail"),
                        metrics.alias("metrics"))


# -- one builder per check: (status, detail, metrics) from the check's measure ---------

def freshness_of(latest: Column, today: dt.date | str, limit: int) -> tuple[Column, Column, Column]:
    stale = F.datediff(F.lit(as_date(today)), latest)
    text = F.date_format(latest, "yyyy-MM-dd")
    status = F.when(latest.isNull(), FAIL).when(stale > limit, FAIL).otherwise(PASS)
    detail = (F.when(latest.isNull(), F.lit("warehouse has no fact data"))
              .when(stale > limit, F.format_string(f"latest trade date %s is %d days old (> {limit})", text, stale))
              .otherwise(F.format_string("latest trade date %s (%dd old)", text, stale)))
    metrics = F.when(latest.isNull(), F.create_map(F.lit("latest"), F.lit(None).cast("string"))).otherwise(
        F.create_map(F.lit("latest"), text, F.lit("staleness_days"), _s(stale)))
    return status, detail, metrics


def row_volume_of(n: Column, min_rows: int) -> tuple[Column, Column, Column]:
    status = F.when(n < min_rows, FAIL).otherwise(PASS)
    detail = F.when(n < min_rows, F.format_string(
        f"only %d fact rows (< floor {min_rows}) — warehouse may be empty or truncated", n)
    ).otherwise(F.format_string("%d fact rows", n))
    return status, detail, F.create_map(F.lit("total_rows"), _s(n), F.lit("min_rows"), F.lit(str(min_rows)))


def completeness_of(missing: Column) -> tuple[Column, Column, Column]:
    k = F.size(missing)
    shown = F.array_join(F.slice(missing, 1, MISSING_SHOWN), ", ")
    status = F.when(k > 0, FAIL).otherwise(PASS)
    detail = F.when(k > 0, F.concat(F.format_string("%d active stock(s) have no fact rows: ", k), shown,
                                    F.when(k > MISSING_SHOWN, F.lit(" …")).otherwise(F.lit(""))
                                    )).otherwise(F.lit("every active stock has fact rows"))
    metrics = F.when(k > 0, F.create_map(F.lit("missing_count"), _s(k), F.lit("missing"), F.to_json(missing))
                     ).otherwise(F.create_map(F.lit("missing_count"), F.lit("0")))
    return status, detail, metrics


def duplicates_of(g: Column) -> tuple[Column, Column, Column]:
    status = F.when(g > 0, FAIL).otherwise(PASS)
    detail = F.when(g > 0, F.format_string(
        "%d duplicate (stock_id, date_id) group(s) — the UNIQUE constraint may have been dropped", g)
    ).otherwise(F.lit("no duplicate (stock_id, date_id) rows"))
    return status, detail, F.create_map(F.lit("duplicate_groups"), _s(g))


def price_sanity_of(b: Column) -> tuple[Column, Column, Column]:
    status = F.when(b > 0, FAIL).otherwise(PASS)
    detail = F.when(b > 0, F.format_string("%d row(s) with non-positive close or high < low", b)
                    ).otherwise(F.lit("all prices positive and high >= low"))
    return status, detail, F.create_map(F.lit("bad_rows"), _s(b))


def error_rate_of(n: Column, warn_threshold: int) -> tuple[Column, Column, Column]:
    status = F.when(n > warn_threshold, WARN).otherwise(PASS)
    detail = F.when(n > warn_threshold, F.format_string(f"error_log has %d rows (> {warn_threshold})", n)
                    ).otherwise(F.format_string("error_log has %d rows", n))
    metrics = F.create_map(F.lit("error_log_rows"), _s(n), F.lit("warn_threshold"), F.lit(str(warn_threshold)))
    return status, detail, metrics


def _bad_price() -> Column:
    return F.coalesce((F.col("close") <= 0) | (F.col("high") < F.col("low")), F.lit(False))


def _missing_active(stocks: DataFrame, have: DataFrame) -> DataFrame:
    """One row: the sorted tickers of active stocks absent from ``have``.

    The list is a subset of the stock dimension, so it is bounded by the
    number of listed stocks.
    """
    active = stocks.filter(F.col("is_active") == F.lit(True)).select("stock_id", "ticker")
    missing = active.join(have.select("stock_id"), "stock_id", "left_anti")
    return missing.agg(F.sort_array(F.collect_list("ticker")).alias("missing"))


# -- the checks one by one --------------------------------------------------------

def check_freshness(facts: DataFrame, calendar: DataFrame, today: dt.date | str,
                    max_staleness_days: int = MAX_STALENESS_DAYS) -> DataFrame:
    """FAIL when no fact joins the calendar or the newest trade date is too old."""
    latest = (facts.select("date_id").join(F.broadcast(calendar.select("date_id", "full_date")), "date_id")
              .agg(F.max("full_date").alias("latest")))
    return _result(latest, "freshness", *freshness_of(F.col("latest"), today, max_staleness_days))


def check_row_volume(facts: DataFrame, min_rows: int = MIN_ROWS) -> DataFrame:
    """FAIL when the fact table holds fewer than ``min_rows`` rows."""
    counted = facts.agg(F.count(F.lit(1)).alias("n"))
    return _result(counted, "row_volume", *row_volume_of(F.col("n"), min_rows))


def check_completeness(stocks: DataFrame, facts: DataFrame) -> DataFrame:
    """FAIL when an active stock has no fact row at all."""
    listed = _missing_active(stocks, facts.select("stock_id"))
    return _result(listed, "completeness", *completeness_of(F.col("missing")))


def check_duplicates(facts: DataFrame) -> DataFrame:
    """FAIL when a (stock_id, date_id) key occurs more than once; counts groups."""
    groups = (facts.groupBy("stock_id", "date_id").agg(F.count(F.lit(1)).alias("c"))
              .agg(F.count_if(F.col("c") > 1).alias("g")))
    return _result(groups, "duplicates", *duplicates_of(F.col("g")))


def check_price_sanity(facts: DataFrame) -> DataFrame:
    """FAIL when a stored row has a non-positive close or a high below its low."""
    counted = facts.agg(F.count_if(_bad_price()).alias("b"))
    return _result(counted, "price_sanity", *price_sanity_of(F.col("b")))


def check_error_rate(errors: DataFrame, warn_threshold: int = ERROR_WARN_THRESHOLD) -> DataFrame:
    """WARN when the quarantine holds more than ``warn_threshold`` rows; never FAIL."""
    counted = errors.agg(F.count(F.lit(1)).alias("n"))
    return _result(counted, "error_rate", *error_rate_of(F.col("n"), warn_threshold))


def _row(position: int, name: str, parts: tuple[Column, Column, Column]) -> Column:
    status, detail, metrics = parts
    return F.struct(F.lit(position).alias("position"), F.lit(name).alias("name"), status.alias("status"),
                    detail.alias("detail"), metrics.alias("metrics"))


def quality_report(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, errors: DataFrame,
                   today: dt.date | str, max_staleness_days: int = MAX_STALENESS_DAYS,
                   min_rows: int = MIN_ROWS, error_warn_threshold: int = ERROR_WARN_THRESHOLD) -> DataFrame:
    """The six checks in their fixed order, with ``position`` 1 to 6.

    The five fact checks are one plan over one fact scan: facts joined to the
    calendar are grouped by ``(stock_id, date_id)`` (combined map-side), then
    by stock; a full outer join with the active stocks adds those without
    facts, and one global aggregate yields the newest date, row count,
    duplicate groups, bad rows and the missing tickers (a subset of the stock
    dimension).
    """
    cal = F.broadcast(calendar.select("date_id", "full_date"))
    groups = (facts.select("stock_id", "date_id", "close", "high", "low").join(cal, "date_id", "left")
              .groupBy("stock_id", "date_id")
              .agg(F.count(F.lit(1)).alias("c"), F.count_if(_bad_price()).alias("b"),
                   F.max("full_date").alias("d")))
    per_stock = groups.groupBy("stock_id").agg(
        F.sum("c").alias("n"), F.count_if(F.col("c") > 1).alias("g"), F.sum("b").alias("bad"),
        F.max("d").alias("latest"))
    active = stocks.filter(F.col("is_active") == F.lit(True)).select("stock_id", "ticker")
    both = per_stock.join(active, "stock_id", "full_outer")
    lacking = F.when(F.col("n").isNull() & F.col("ticker").isNotNull(), F.col("ticker"))
    totals = both.agg(F.max("latest").alias("latest"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                      F.coalesce(F.sum("g"), F.lit(0)).alias("g"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"),
                      F.sort_array(F.collect_list(lacking)).alias("missing"))
    fact_rows = totals.select(F.inline(F.array(
        _row(1, "freshness", freshness_of(F.col("latest"), today, max_staleness_days)),
        _row(2, "row_volume", row_volume_of(F.col("n"), min_rows)),
        _row(3, "completeness", completeness_of(F.col("missing"))),
        _row(4, "duplicates", duplicates_of(F.col("g"))),
        _row(5, "price_sanity", price_sanity_of(F.col("bad"))),
    )))
    rate = errors.agg(F.count(F.lit(1)).alias("n")).select(
        F.inline(F.array(_row(6, "error_rate", error_rate_of(F.col("n"), error_warn_threshold)))))
    return fact_rows.unionByName(rate)


def _rank() -> Column:
    return F.create_map(F.lit(PASS), F.lit(0), F.lit(WARN), F.lit(1), F.lit(FAIL), F.lit(2))


def _icon() -> Column:
    return F.create_map(F.lit(PASS), F.lit("OK  "), F.lit(WARN), F.lit("WARN"), F.lit(FAIL), F.lit("FAIL"))


def quality_summary(report: DataFrame) -> DataFrame:
    """Worst status (PASS < WARN < FAIL, PASS when empty), ok flag, failed checks
    in report order, exit code and the report text. The report has one row per
    check, so the roll-up is a single small group."""
    rows = F.sort_array(F.collect_list(F.struct("position", "name", "status", "detail")))
    rolled = report.agg(rows.alias("rows"), F.max(_rank()[F.col("status")]).alias("rank"))
    worst = (F.when(F.col("rank") == 2, FAIL).when(F.col("rank") == 1, WARN).otherwise(PASS))
    failed = F.transform(F.filter("rows", lambda r: r["status"] == FAIL), lambda r: r["name"])
    lines = F.transform("rows", lambda r: F.concat(F.lit("  ["), _icon()[r["status"]], F.lit("] "),
                                                   r["name"], F.lit(": "), r["detail"]))
    header = F.concat(F.lit("Warehouse data-quality report — "), worst)
    return rolled.select(
        worst.alias("worst_status"),
        (F.size(failed) == 0).alias("ok"),
        failed.alias("failed_checks"),
        F.when(F.size(failed) == 0, 0).otherwise(1).cast("int").alias("exit_code"),
        F.array_join(F.concat(F.array(header), lines), "\n").alias("report_text"),
    )


def quality_gate(runs: DataFrame, facts: DataFrame) -> DataFrame:
    """Post-ingest gate: no run, a FAILED latest run, or no facts blocks; else ok.

    The two one-row aggregates are combined through a union, not a join.
    """
    latest = runs.select(F.struct("run_id", "status").alias("r"), F.lit(0).alias("f"))
    counted = facts.select(F.lit(None).cast(latest.schema["r"].dataType).alias("r"), F.lit(1).alias("f"))
    agg = latest.unionByName(counted).agg(F.max("r").alias("r"), F.count("r").alias("runs"),
                                          F.sum("f").alias("facts"))
    fact_rows = F.coalesce(F.col("facts"), F.lit(0)).cast("long")
    status = F.col("r.status")
    reason = (F.when(F.col("runs") == 0, F.lit("No pipeline_runs row found"))
              .when(status == "FAILED", F.lit("Latest pipeline run is FAILED"))
              .when(fact_rows == 0, F.lit("fact_prices is empty")))
    return agg.select(reason.isNull().alias("ok"), reason.alias("reason"),
                      status.alias("latest_status"), fact_rows.alias("fact_rows"))
