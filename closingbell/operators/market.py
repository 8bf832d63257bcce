"""Market analytics over the star schema.

All analytics take the three warehouse tables as DataFrames and an explicit
``as_of`` date. An ``n``-day trailing window holds trade dates from
``as_of - n`` to ``as_of``, both inclusive, so 30 days span 31 dates; bars
after ``as_of`` never count, so history can be replayed.

Per-stock results are single aggregates: first and last rows come from
``min``/``max`` over ``(date, price_id, value)`` structs, which Spark
combines map-side before the shuffle, instead of window-then-filter plans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closingbell.functions.dates import as_date, window_start
from closingbell.operators.facts import dated_facts, star_join
from closingbell.operators.joins import fits, only_listed, per_stock
from closingbell.schemas import PRICE

DAYS_30 = 30
DAYS_52W = 365


def _ret_pct(last: Column, first: Column) -> Column:
    """``(last - first) / first * 100`` rounded to 2 places, null when first is 0."""
    return F.round(F.try_divide(last - first, first) * 100, 2).cast("double")


# -- sector weeks ---------------------------------------------------------------

def sector_weekly_performance(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                              iso_year: bool = False) -> DataFrame:
    """Per (sector, year, week_number): mean open-to-close return %, volume, stocks.

    By default the key is the calendar's: calendar year with ISO week, so
    2024-12-30 falls in (2024, 1). ``iso_year=True`` keys by the ISO
    week-numbering year instead. The return is an unweighted mean over rows
    with a non-zero open; rows without one still count toward volume and
    stocks. A null sector is its own group.

    Two aggregation levels replace ``count(distinct)``: per stock and week
    first (combined map-side), then per sector and week.
    """
    j = star_join(facts, stocks, calendar)
    if iso_year:
        j = j.withColumn("year", F.expr("extract(YEAROFWEEK FROM full_date)").cast("int")) \
             .withColumn("week_number", F.weekofyear("full_date"))
    o, c = F.col("open"), F.col("close")
    ret = F.when(o.isNotNull() & (o != 0), F.try_divide(c - o, o) * 100)
    per_stock = j.groupBy("sector", "year", "week_number", "stock_id").agg(
        F.sum(ret).alias("ret_sum"), F.count(ret).alias("ret_n"), F.sum("volume").alias("vol"))
    return per_stock.groupBy("sector", "year", "week_number").agg(
        F.round(F.try_divide(F.sum("ret_sum"), F.sum("ret_n")), 2).cast("double").alias("avg_daily_return_pct"),
        F.sum("vol").cast("long").alias("total_volume"),
        F.count(F.lit(1)).cast("long").alias("stocks_in_sector"),
    )


def sector_performance_report(weeks: DataFrame) -> DataFrame:
    """Sector weeks numbered newest week first (``position`` from 1).

    A week's few sector rows are gathered first, so the numbering sorts one row per week and the facts are read once.
    """
    values = ["sector", "avg_daily_return_pct", "total_volume", "stocks_in_sector"]
    per_week = weeks.groupBy("year", "week_number").agg(F.sort_array(F.collect_list(F.struct(*values))).alias("sectors"))
    newest_first = Window.orderBy(F.desc("year"), F.desc("week_number"))
    before = F.sum(F.size("sectors")).over(newest_first) - F.size("sectors")
    return (per_week.withColumn("before", before).select("year", "week_number", "before", F.posexplode("sectors").alias("nth", "s"))
            .select("s.sector", "year", "week_number", "s.avg_daily_return_pct", "s.total_volume", "s.stocks_in_sector",
                    (F.col("before") + F.col("nth") + 1).cast("int").alias("position")))


# -- trailing windows -----------------------------------------------------------

def trailing_window(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                    as_of: dt.date | str, days: int = DAYS_30) -> DataFrame:
    """Joined facts dated from ``as_of - days`` to ``as_of``, inclusive."""
    return star_join(facts, stocks, calendar, window_start(as_of, days), as_of)


def volume_baseline(facts: DataFrame, calendar: DataFrame, as_of: dt.date | str,
                    days: int = DAYS_30) -> DataFrame:
    """Per stock: mean and sample standard deviation of volume over the window."""
    w = dated_facts(facts, calendar, window_start(as_of, days), as_of)
    return w.groupBy("stock_id").agg(
        F.avg("volume").alias("avg_vol_30d"), F.stddev_samp("volume").alias("stddev_vol_30d"))


def volume_anomalies(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                     as_of: dt.date | str, days: int = DAYS_30) -> DataFrame:
    """Every fact on or before ``as_of`` whose volume exceeds its stock's
    current baseline mean by more than two sample deviations.

    The baseline covers only the trailing window and includes the day being
    scored; all history is scored against it. With zero deviation, rows above
    the mean are flagged with a null z-score. The baseline is cut to listed
    stocks, so it has at most one row per stock; after the dimension's size
    check it is broadcast and the fact history is never shuffled to meet it.
    """
    small = fits(stocks)
    base = volume_baseline(only_listed(facts, stocks, small), calendar, as_of, days)
    m, s, v = F.col("avg_vol_30d"), F.col("stddev_vol_30d"), F.col("volume")
    return (star_join(facts, stocks, calendar, None, as_of, small)
            .join(per_stock(base, small), "stock_id", "inner")
            .filter(v > m + 2 * s)
            .select("price_id", "ticker", "company_name", "full_date", "volume",
                    F.round(m, 0).cast("long").alias("avg_vol_30d"),
                    F.round(F.try_divide(v - m, s), 2).cast("double").alias("z_score")))


def range_52w(facts: DataFrame, calendar: DataFrame, as_of: dt.date | str,
              days: int = DAYS_52W) -> DataFrame:
    """Per stock: highest high and lowest low over the trailing window."""
    w = dated_facts(facts, calendar, window_start(as_of, days), as_of)
    return w.groupBy("stock_id").agg(F.max("high").alias("high_52w"), F.min("low").alias("low_52w"))


def latest_quote(facts: DataFrame, calendar: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per stock: the newest fact on or before ``as_of`` (ties to the largest price_id).

    Its nulls stay null; an older value never fills in.
    """
    d = dated_facts(facts, calendar, None, as_of)
    newest = F.max(F.struct("full_date", "price_id", "close", "vwap", "volume")).alias("q")
    return d.groupBy("stock_id").agg(newest).select(
        "stock_id", F.col("q.full_date").alias("latest_date"), F.col("q.close").alias("latest_close"),
        F.col("q.vwap").alias("latest_vwap"), F.col("q.volume").alias("latest_volume"))


def stats_30d(facts: DataFrame, calendar: DataFrame, as_of: dt.date | str,
              days: int = DAYS_30) -> DataFrame:
    """Per stock over the window: mean volume (0 places) and first-to-last close return %."""
    w = dated_facts(facts, calendar, window_start(as_of, days), as_of)
    row = F.struct("full_date", "price_id", "close")
    return w.groupBy("stock_id").agg(
        F.round(F.avg("volume"), 0).cast("long").alias("avg_vol_30d"),
        _ret_pct(F.max(row)["close"], F.min(row)["close"]).alias("return_30d_pct"))


def movers_30d(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
               as_of: dt.date | str, days: int = DAYS_30) -> DataFrame:
    """Per stock with bars in the window: first and last close and the return between.

    One bar gives 0.00; a stock without bars in the window has no row.
    """
    w = dated_facts(facts, calendar, window_start(as_of, days), as_of)
    row = F.struct("full_date", "price_id", "close")
    per = w.groupBy("stock_id").agg(F.min(row)["close"].alias("close_30d_ago"),
                                    F.max(row)["close"].alias("close_today"))
    dims = per_stock(stocks.select("stock_id", "ticker", "company_name", "sector"), fits(stocks))
    return (per.join(dims, "stock_id")
            .select("ticker", "company_name", "sector", "close_30d_ago", "close_today",
                    _ret_pct(F.col("close_today"), F.col("close_30d_ago")).alias("return_30d_pct")))


def rank_movers(movers: DataFrame, limit: int = 10, ascending: bool = False) -> DataFrame:
    """Top ``limit`` movers with ``position``: gainers put null returns first,
    losers (``ascending``) put them last; ties go by ticker."""
    key = F.asc_nulls_last("return_30d_pct") if ascending else F.desc_nulls_first("return_30d_pct")
    order = [key, F.asc("ticker")]
    top = movers.orderBy(*order).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))


def stock_figures(dated: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Per stock id of dated facts: newest ``quote``, 52-week range, 30-day mean volume and 30-day return."""
    in30 = F.col("full_date") >= F.lit(window_start(as_of, DAYS_30))
    in365 = F.col("full_date") >= F.lit(window_start(as_of, DAYS_52W))
    row30 = F.when(in30, F.struct("full_date", "price_id", "close"))
    return dated.groupBy("stock_id").agg(
        F.max(F.struct("full_date", "price_id", "close", "vwap", "volume")).alias("quote"),
        F.max(F.when(in365, F.col("high"))).alias("high_52w"),
        F.min(F.when(in365, F.col("low"))).alias("low_52w"),
        F.round(F.avg(F.when(in30, F.col("volume"))), 0).cast("long").alias("avg_vol_30d"),
        _ret_pct(F.max(row30)["close"], F.min(row30)["close"]).alias("return_30d_pct"))


def snapshot_of(stocks: DataFrame, figures: DataFrame) -> DataFrame:
    """One row per stock with its figures, nulls where it has none."""
    return (stocks.select("stock_id", "ticker", "company_name", "sector")
            .join(figures, "stock_id", "left")
            .select("ticker", "company_name", "sector",
                    F.col("quote.full_date").alias("latest_date"), F.col("quote.close").alias("latest_close"),
                    F.col("quote.vwap").alias("latest_vwap"), F.col("quote.volume").alias("latest_volume"),
                    "high_52w", "low_52w", "avg_vol_30d", "return_30d_pct"))


def stock_snapshot(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                   as_of: dt.date | str, small_stocks: bool | None = None) -> DataFrame:
    """One row per stock: latest quote, 52-week range, 30-day volume and return.

    One aggregate over the facts computes every statistic with conditional
    inputs; stocks without facts, and inactive ones, keep a row of nulls. A
    stale stock keeps its quote with null window values. Facts are first cut
    to listed stocks, so the aggregate has at most one row per stock and is
    broadcast into the dimension after the size check.
    """
    small = fits(stocks) if small_stocks is None else small_stocks
    dated = dated_facts(only_listed(facts, stocks, small), calendar, None, as_of)
    return snapshot_of(stocks, per_stock(stock_figures(dated, as_of), small))


def renewed_figures(recent: DataFrame, late: DataFrame, calendar: DataFrame, known: DataFrame,
                    since: dt.date, as_of: dt.date | str) -> DataFrame:
    """The figures as of a later date, without the history that ``known`` figures sum up.

    ``recent`` holds all facts from ``since`` on, which is no later than the 52-week window's start and the known
    figures' own date; ``late`` holds the facts of any age that were stored after them.
    """
    columns = ["stock_id", "full_date", "price_id", "high", "low", "close", "vwap", "volume"]
    before = since - dt.timedelta(days=1)
    no_range = {c: F.lit(None).cast(PRICE) for c in ("high", "low")}
    quotes = known.select("stock_id", "quote.*").filter(F.col("full_date") < F.lit(since)).withColumns(no_range)
    rows = (dated_facts(recent, calendar, since, as_of).select(*columns)
            .unionByName(dated_facts(late, calendar, None, before).select(*columns))
            .unionByName(quotes.select(*columns)))
    return stock_figures(rows, as_of)


def snapshot_leaders(snapshot: DataFrame, limit: int = 5) -> DataFrame:
    """Top ``limit`` snapshot returns, nulls last, ties by ticker, with ``position``."""
    order = [F.desc_nulls_last("return_30d_pct"), F.asc("ticker")]
    top = snapshot.select("ticker", "return_30d_pct").orderBy(*order).limit(limit)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
                      "ticker", "return_30d_pct")


# -- lookups and price reports --------------------------------------------------

def requested_tickers(symbols: DataFrame, column: str = "symbol", upper: bool = True) -> DataFrame:
    """Distinct requests, upper-cased unless told otherwise; nothing is trimmed."""
    c = F.upper(F.col(column)) if upper else F.col(column)
    return symbols.select(c.alias("ticker")).where(F.col("ticker").isNotNull()).distinct()


def quote_lookup(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, requests: DataFrame, as_of: dt.date | str) -> DataFrame:
    """Snapshot rows of the requested tickers, without the 30-day volume.

    The stock dimension is cut to the requests first, and the facts to those stocks, so only their rows are
    shuffled and aggregated.
    """
    asked = stocks.join(requests.select("ticker"), "ticker", "left_semi")
    return stock_snapshot(facts, asked, calendar, as_of).drop("avg_vol_30d")


def ticker_existence(requests: DataFrame, stocks: DataFrame, strict: bool = False) -> DataFrame:
    """Per distinct request: ``known`` (upper-cased match) and ``exact`` (as given).

    With ``strict`` the call raises when any request is unknown.
    """
    tickers = stocks.select(F.col("ticker").alias("t")).distinct()
    req = requests.select("symbol").where(F.col("symbol").isNotNull()).distinct()
    upper_hit = tickers.select(F.col("t").alias("u"), F.lit(True).alias("known"))
    exact_hit = tickers.select(F.col("t").alias("e"), F.lit(True).alias("exact"))
    out = (req.join(upper_hit, F.upper(F.col("symbol")) == F.col("u"), "left")
           .join(exact_hit, F.col("symbol") == F.col("e"), "left")
           .select("symbol", F.coalesce("known", F.lit(False)).alias("known"),
                   F.coalesce("exact", F.lit(False)).alias("exact")))
    if strict:
        unknown = [r[0] for r in out.filter(~F.col("known")).select("symbol").limit(10).collect()]
        if unknown:
            raise LookupError(f"unknown tickers: {', '.join(unknown)}")
    return out


def moving_averages(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                    start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Price report with 7-row and 30-row moving averages of close, per stock.

    The date range is applied before the averages, so they restart at its
    start and short frames are averaged as they are (the first row's
    ``ma_7d`` is its close). Frames count rows, not days. Each stock's rows
    are bounded by the range length, so the per-stock window stays small.
    """
    j = star_join(facts, stocks, calendar, start, end)
    w = Window.partitionBy("stock_id").orderBy("full_date", "price_id")
    return j.select(
        "price_id", "ticker", F.col("full_date").alias("trade_date"),
        "open", "high", "low", "close", "vwap", "volume",
        F.round(F.avg("close").over(w.rowsBetween(-6, 0)), 2).cast("double").alias("ma_7d"),
        F.round(F.avg("close").over(w.rowsBetween(-29, 0)), 2).cast("double").alias("ma_30d"),
    )


def price_history(facts: DataFrame, stocks: DataFrame, calendar: DataFrame,
                  to_date: dt.date | str, days: int = 90) -> DataFrame:
    """Moving-average report from ``to_date - days`` to ``to_date``."""
    end = as_date(to_date)
    return moving_averages(facts, stocks, calendar, end - dt.timedelta(days=days), end)
