"""Read-only jobs over an exported warehouse folder.

Each function takes ``(spark, tables_dir)`` plus its parameters, with the
warehouse defaults (``as_of`` and ``today`` default to the current date).
"""

from __future__ import annotations

from calendar import monthrange

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from closingbell.operators import audit, backtest, breadth, coverage, dimensions, facts as factops, indicators, market, quality, validation
from closingbell.plans.common import read_only, today_or
from closingbell.plans.ledger import ledger_view
from closingbell.sources import feed as feedsrc
from closingbell.sources.tables import feed as read_feed
from closingbell.sources.tables import watchlist as read_watchlist

LINEAGE = ["ticker", "trade_date", "batch_file", "fetched_at"]


def _dims(spark: SparkSession, tables_dir: str):
    wh = read_only(spark, tables_dir)
    return wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date")


# -- feed scans -------------------------------------------------------------------

def canonical_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the canonical bar names; landing columns dropped."""
    return feedsrc.canonical_columns(read_feed(spark, tables_dir))


def trade_date_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row's symbol, exchange stamp and recovered trade date."""
    return feedsrc.trade_date_correction(read_feed(spark, tables_dir))


def raw_price_scan(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """EQ bars of every symbol with a trade date in ``[start, end]``."""
    return feedsrc.raw_price_scan(read_feed(spark, tables_dir), start, end)


def watchlist_scan(spark: SparkSession, tables_dir: str, today=None, lookback_days: int = 7) -> DataFrame:
    """The last ``lookback_days`` of EQ bars for every tracked ticker; unreadable files are passed over."""
    stocks = read_only(spark, tables_dir).table("dim_stock")
    return feedsrc.watchlist_scan(read_feed(spark, tables_dir, skip_unreadable=True), stocks, today_or(today), lookback_days)


def union_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed EQ bars of tracked tickers, every copy (a bag union of the landed files)."""
    stocks = read_only(spark, tables_dir).table("dim_stock")
    return feedsrc.tracked_bars(read_feed(spark, tables_dir), stocks, keep_lineage=False)


def _eq(spark, tables_dir) -> DataFrame:
    return feedsrc.equity_bars(read_feed(spark, tables_dir))


def _rule(spark, tables_dir, rule: str, values: list[str]) -> DataFrame:
    return _eq(spark, tables_dir).filter(validation.rule_matches(rule)).select(*LINEAGE, *values)


def rule_null_close(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EQ bars whose close is null or NaN, tested alone."""
    return _rule(spark, tables_dir, validation.NULL_CLOSE, ["close"])


def rule_invalid_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EQ bars whose close is zero or negative, tested alone."""
    return _rule(spark, tables_dir, validation.INVALID_PRICE, ["close"])


def rule_ohlc_invalid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EQ bars whose high is below their low, both present, tested alone."""
    return _rule(spark, tables_dir, validation.OHLC_INVALID, ["high", "low"])


def rule_price_anomaly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EQ bars that moved more than half from the exchange's previous close, tested alone."""
    return _rule(spark, tables_dir, validation.PRICE_ANOMALY, ["close", "prev_close"])


def validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every EQ bar tagged with its first failing rule (null when clean)."""
    return validation.classify(_eq(spark, tables_dir)).select(*LINEAGE, "error_type")


def error_records(spark: SparkSession, tables_dir: str, run_id: int) -> DataFrame:
    """Quarantine records of the rejected EQ bars for run ``run_id``."""
    _, rejected = validation.validate_split(_eq(spark, tables_dir))
    return validation.error_records(rejected, run_id)


def _resolved(spark, tables_dir) -> DataFrame:
    wh = read_only(spark, tables_dir)
    return dimensions.resolve_keys(_eq(spark, tables_dir), wh.table("dim_stock"), wh.table("dim_date"))


def resolve_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every EQ bar with its stock and date keys, null where a dimension lacks the value."""
    return _resolved(spark, tables_dir).select(*LINEAGE, "stock_id", "date_id")


def unresolved_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean EQ bars a load would drop because their stock or date is unknown."""
    wh = read_only(spark, tables_dir)
    clean, _ = validation.validate_split(_eq(spark, tables_dir))
    resolved = dimensions.resolve_keys(clean, wh.table("dim_stock"), wh.table("dim_date"))
    return dimensions.unresolved_keys(resolved).select(*LINEAGE, "missing")


def fact_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean, resolved EQ bars shaped as fact rows, copies kept."""
    wh = read_only(spark, tables_dir)
    clean, _ = validation.validate_split(_eq(spark, tables_dir))
    resolved = dimensions.resolve_keys(clean, wh.table("dim_stock"), wh.table("dim_date"))
    return factops.fact_projection(resolved)


# -- star schema and market analytics --------------------------------------------

def star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact joined to its stock and date."""
    f, s, c = _dims(spark, tables_dir)
    return factops.star_join(f, s, c).select(*factops.star_columns())


def sector_weekly_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and (calendar year, ISO week): mean return %, volume and stocks."""
    return market.sector_weekly_performance(*_dims(spark, tables_dir))


def sector_weekly_performance_iso(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sector and (ISO year, ISO week): mean return %, volume and stocks."""
    return market.sector_weekly_performance(*_dims(spark, tables_dir), iso_year=True)


def sector_performance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector weeks numbered newest week first."""
    return market.sector_performance_report(market.sector_weekly_performance(*_dims(spark, tables_dir)))


def volume_baseline(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Per stock 30-day mean and sample deviation of volume."""
    f, _, c = _dims(spark, tables_dir)
    return market.volume_baseline(f, c, today_or(as_of), days)


def volume_anomalies(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Facts of any age whose volume is over two deviations above the current 30-day mean."""
    return market.volume_anomalies(*_dims(spark, tables_dir), today_or(as_of))


def range_52w(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per stock 365-day high and low."""
    f, _, c = _dims(spark, tables_dir)
    return market.range_52w(f, c, today_or(as_of))


def latest_quote(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per stock newest fact on or before ``as_of``."""
    f, _, c = _dims(spark, tables_dir)
    return market.latest_quote(f, c, today_or(as_of))


def stats_30d(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per stock 30-day mean volume and first-to-last return."""
    f, _, c = _dims(spark, tables_dir)
    return market.stats_30d(f, c, today_or(as_of))


def stock_snapshot(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One row per stock: latest quote, 52-week range, 30-day volume and return."""
    return market.stock_snapshot(*_dims(spark, tables_dir), today_or(as_of))


def snapshot_leaders(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 5) -> DataFrame:
    """The best 30-day returns in the snapshot."""
    return market.snapshot_leaders(stock_snapshot(spark, tables_dir, as_of), limit)


def movers_30d(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per stock first and last close inside the trailing 30 days and the return."""
    return market.movers_30d(*_dims(spark, tables_dir), today_or(as_of))


def top_movers(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    """The highest 30-day returns, null returns first."""
    return market.rank_movers(movers_30d(spark, tables_dir, as_of), limit, ascending=False)


def top_losers(spark: SparkSession, tables_dir: str, as_of=None, limit: int = 10) -> DataFrame:
    """The lowest 30-day returns, null returns last."""
    return market.rank_movers(movers_30d(spark, tables_dir, as_of), limit, ascending=True)


def trailing_window(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Joined facts inside the trailing window."""
    j = market.trailing_window(*_dims(spark, tables_dir), today_or(as_of), days)
    return j.select("price_id", "ticker", F.col("full_date").alias("trade_date"), "close")


def quote_lookup(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Snapshot rows for the watchlist's symbols, upper-cased."""
    requests = market.requested_tickers(read_watchlist(spark, tables_dir))
    return market.quote_lookup(*_dims(spark, tables_dir), requests, today_or(as_of))


def ticker_existence(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Known (case-insensitive) and exact matches of the watchlist's symbols."""
    stocks = read_only(spark, tables_dir).table("dim_stock")
    return market.ticker_existence(read_watchlist(spark, tables_dir), stocks, strict)


def price_history(spark: SparkSession, tables_dir: str, to_date=None, days: int = 90) -> DataFrame:
    """Moving-average report over the last ``days`` days for every stock."""
    return market.price_history(*_dims(spark, tables_dir), today_or(to_date), days)


def moving_averages(spark: SparkSession, tables_dir: str, start, end) -> DataFrame:
    """Moving-average report for ``[start, end]`` for every stock."""
    return market.moving_averages(*_dims(spark, tables_dir), start, end)


# -- indicators -----------------------------------------------------------------------

def technicals(spark: SparkSession, tables_dir: str, as_of=None,
               lookback_days: int = indicators.DEFAULT_LOOKBACK_DAYS) -> DataFrame:
    """Per stock indicator record over the lookback."""
    f, s, c = _dims(spark, tables_dir)
    return indicators.technicals_for(f, s, c, today_or(as_of), lookback_days)


def sma(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 400) -> DataFrame:
    """Per stock 20-, 50- and 200-close simple moving averages."""
    return technicals(spark, tables_dir, as_of, lookback_days).select("ticker", "sma_20", "sma_50", "sma_200")


def trend_vs_sma(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 400) -> DataFrame:
    """Per stock latest close against its 50-close average."""
    return technicals(spark, tables_dir, as_of, lookback_days).select(
        "ticker", "latest_close", "sma_50", "trend_vs_sma_50")


def trailing_returns(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 400) -> DataFrame:
    """Per stock 1-, 3- and 6-month returns."""
    return technicals(spark, tables_dir, as_of, lookback_days).select(
        "ticker", "return_1m_pct", "return_3m_pct", "return_6m_pct")


def annualized_volatility(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 400) -> DataFrame:
    """Per stock annualized volatility of daily returns."""
    return technicals(spark, tables_dir, as_of, lookback_days).select("ticker", "annualized_volatility_pct")


def max_drawdown(spark: SparkSession, tables_dir: str, as_of=None, lookback_days: int = 400) -> DataFrame:
    """Per stock worst fall from a running peak."""
    return technicals(spark, tables_dir, as_of, lookback_days).select("ticker", "max_drawdown_pct")


# -- quality and operations -------------------------------------------------------

def _q(spark, tables_dir):
    wh = read_only(spark, tables_dir)
    return wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date"), wh.table("error_log")


def check_freshness(spark: SparkSession, tables_dir: str, today=None, max_staleness_days: int = 5) -> DataFrame:
    f, _, c, _ = _q(spark, tables_dir)
    return quality.check_freshness(f, c, today_or(today), max_staleness_days)


def check_row_volume(spark: SparkSession, tables_dir: str, min_rows: int = 100) -> DataFrame:
    return quality.check_row_volume(_q(spark, tables_dir)[0], min_rows)


def check_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    f, s, _, _ = _q(spark, tables_dir)
    return quality.check_completeness(s, f)


def check_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_duplicates(_q(spark, tables_dir)[0])


def check_price_sanity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_price_sanity(_q(spark, tables_dir)[0])


def check_error_rate(spark: SparkSession, tables_dir: str, warn_threshold: int = 100) -> DataFrame:
    return quality.check_error_rate(_q(spark, tables_dir)[3], warn_threshold)


def quality_report(spark: SparkSession, tables_dir: str, today=None, max_staleness_days: int = 5,
                   min_rows: int = 100, error_warn_threshold: int = 100) -> DataFrame:
    """The six health checks in order, one row each."""
    f, s, c, e = _q(spark, tables_dir)
    return quality.quality_report(f, s, c, e, today_or(today), max_staleness_days, min_rows,
                                  error_warn_threshold)


def quality_summary(spark: SparkSession, tables_dir: str, today=None, **thresholds) -> DataFrame:
    """The health report rolled up: worst status, failed checks, exit code, text."""
    return quality.quality_summary(quality_report(spark, tables_dir, today, **thresholds))


def quality_gate(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Whether downstream work may start after an ingest.

    With ``strict`` a refusal raises :class:`GateRefused` with the reason, which stops the calling task.
    """
    wh = read_only(spark, tables_dir)
    gate = quality.quality_gate(ledger_view(wh.table("pipeline_runs")), wh.table("fact_prices"))
    if strict:
        answer = gate.first()
        if not answer["ok"]:
            raise GateRefused(answer["reason"])
        return spark.createDataFrame([answer], gate.schema)
    return gate


class GateRefused(RuntimeError):
    """Downstream work must not start."""


def run_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per ingest run: its final state and its start time."""
    return ledger_view(read_only(spark, tables_dir).table("pipeline_runs"))


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status and inserted rows of the run with the largest id; no row for an empty ledger."""
    runs = run_ledger(spark, tables_dir)
    top = runs.agg(F.max(F.struct("run_id", "status", "rows_inserted")).alias("r"))
    return top.filter(F.col("r").isNotNull()).select("r.run_id", "r.status", "r.rows_inserted")


EXPORTED_TABLES = {"stock_master": "dim_stock", "trade_calendar": "dim_date", "price_facts": "fact_prices",
                   "error_log": "error_log", "run_ledger": "pipeline_runs"}


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored row count of each exported warehouse table."""
    wh = read_only(spark, tables_dir)
    out = None
    for exported, name in EXPORTED_TABLES.items():
        t = wh.table(name)
        if name == "pipeline_runs":
            t = ledger_view(t)
        row = t.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(exported).alias("table_name"), "row_count")
        out = row if out is None else out.unionByName(row)
    return out


# -- audits and breadth -----------------------------------------------------------------

def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trade date: stocks that rose, fell or stood still, and new 52-week highs and lows."""
    return breadth.market_breadth(*_dims(spark, tables_dir))


def fact_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts whose close the exchange has restated, or that no valid landed bar supports."""
    return audit.fact_audit(*_dims(spark, tables_dir), _eq(spark, tables_dir))


def quarantine_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quarantined ticker and day: how often it was logged, and whether its price is stored or could be."""
    errors = read_only(spark, tables_dir).table("error_log")
    return audit.quarantine_review(errors, *_dims(spark, tables_dir), _eq(spark, tables_dir))


def coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of sessions that a stock's stored prices miss, and how many of them landed bars could fill."""
    return coverage.coverage_gaps(*_dims(spark, tables_dir), _eq(spark, tables_dir))


def top_movers_backtest(spark: SparkSession, tables_dir: str, last_month=None, size: int = 10) -> DataFrame:
    """What each month's top movers returned in the month after, against all stocks; up to the month of ``last_month``."""
    end = today_or(last_month)
    landed = feedsrc.landed_between(read_feed(spark, tables_dir), None, end.replace(day=monthrange(end.year, end.month)[1]))
    stocks = read_only(spark, tables_dir).table("dim_stock")
    return backtest.top_movers_backtest(feedsrc.equity_bars(landed), stocks, end, size)
