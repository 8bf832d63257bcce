"""Edge semantics of the market analytics on small hand-made warehouses."""

from __future__ import annotations

import datetime as dt

from closingbell.plans import reports, sql_layer
from tests.builders import D, fact_row, stock_row, write_export

AS_OF = D(2026, 12, 28)


def test_window_is_inclusive_of_30_days_back(spark, scratch):
    facts = [fact_row(1, 1, AS_OF - dt.timedelta(days=30), 10.0), fact_row(2, 1, AS_OF - dt.timedelta(days=31), 9.0),
             fact_row(3, 1, AS_OF + dt.timedelta(days=1), 99.0), fact_row(4, 1, AS_OF, 11.0)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A")], facts=facts)
    ids = sorted(r["price_id"] for r in reports.trailing_window(spark, folder, AS_OF).collect())
    assert ids == [1, 4]
    m = reports.movers_30d(spark, folder, AS_OF).first()
    assert float(m["close_30d_ago"]) == 10.0 and float(m["close_today"]) == 11.0 and m["return_30d_pct"] == 10.0


def test_calendar_year_with_iso_week_and_iso_year_variant(spark, scratch):
    facts = [fact_row(1, 1, D(2024, 1, 2), 10.0, open=10.0), fact_row(2, 1, D(2024, 12, 30), 12.0, open=10.0)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A")], facts=facts, calendar=(D(2024, 1, 1), D(2024, 12, 31)))
    rows = reports.sector_weekly_performance(spark, folder).collect()
    assert [(r["year"], r["week_number"], r["avg_daily_return_pct"]) for r in rows] == [(2024, 1, 10.0)]
    iso = sorted((r["year"], r["week_number"]) for r in reports.sector_weekly_performance_iso(spark, folder).collect())
    assert iso == [(2024, 1), (2025, 1)]


def test_zero_open_counts_for_volume_not_return_and_null_sector_is_a_group(spark, scratch):
    facts = [fact_row(1, 1, D(2026, 3, 2), 10.0, open=0.0, volume=5), fact_row(2, 2, D(2026, 3, 3), 11.0, open=10.0, volume=7)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A", sector=None), stock_row(2, "B", sector=None)], facts=facts)
    r = reports.sector_weekly_performance(spark, folder).first()
    assert r["sector"] is None and r["avg_daily_return_pct"] == 10.0 and r["total_volume"] == 12
    assert r["stocks_in_sector"] == 2


def test_single_bar_return_is_zero_and_no_bars_no_row(spark, scratch):
    facts = [fact_row(1, 1, AS_OF - dt.timedelta(days=2), 10.0), fact_row(2, 2, AS_OF - dt.timedelta(days=200), 10.0)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A"), stock_row(2, "B")], facts=facts)
    rows = reports.movers_30d(spark, folder, AS_OF).collect()
    assert [(r["ticker"], r["return_30d_pct"]) for r in rows] == [("A", 0.0)]


def test_constant_volume_flags_older_larger_bar_with_null_z(spark, scratch):
    facts = [fact_row(i, 1, AS_OF - dt.timedelta(days=i), 10.0, volume=100) for i in range(1, 6)]
    facts.append(fact_row(99, 1, AS_OF - dt.timedelta(days=300), 10.0, volume=1000))
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A")], facts=facts)
    rows = reports.volume_anomalies(spark, folder, AS_OF).collect()
    assert [(r["price_id"], r["avg_vol_30d"], r["z_score"]) for r in rows] == [(99, 100, None)]


def test_one_baseline_bar_flags_nothing(spark, scratch):
    facts = [fact_row(1, 1, AS_OF, 10.0, volume=100), fact_row(2, 1, AS_OF - dt.timedelta(days=90), 10.0, volume=10**6)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A")], facts=facts)
    assert reports.volume_anomalies(spark, folder, AS_OF).count() == 0


def test_moving_averages_restart_at_range_start(spark, scratch):
    facts = [fact_row(i, 1, D(2026, 1, 1) + dt.timedelta(days=i), 10.0 + i) for i in range(40)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A")], facts=facts)
    rows = sorted(reports.moving_averages(spark, folder, "2026-01-21", "2026-02-28").collect(), key=lambda r: r["trade_date"])
    assert rows[0]["ma_7d"] == float(rows[0]["close"]) == rows[0]["ma_30d"]
    assert rows[1]["ma_7d"] == round((float(rows[0]["close"]) + float(rows[1]["close"])) / 2, 2)


def test_snapshot_keeps_factless_and_stale_stocks_and_null_vwap(spark, scratch):
    facts = [fact_row(1, 1, AS_OF - dt.timedelta(days=1), 10.0, vwap=None, high=12.0, low=9.0),
             fact_row(2, 1, AS_OF - dt.timedelta(days=3), 8.0, vwap=8.5),
             fact_row(3, 2, AS_OF - dt.timedelta(days=100), 20.0, vwap=20.0)]
    stocks = [stock_row(1, "A"), stock_row(2, "STALE"), stock_row(3, "NONE", active=False)]
    folder = write_export(spark, scratch, stocks=stocks, facts=facts)
    snap = {r["ticker"]: r for r in reports.stock_snapshot(spark, folder, AS_OF).collect()}
    assert set(snap) == {"A", "STALE", "NONE"}
    assert snap["A"]["latest_vwap"] is None and float(snap["A"]["latest_close"]) == 10.0
    assert snap["A"]["return_30d_pct"] == 25.0 and float(snap["A"]["high_52w"]) == 12.0
    assert snap["STALE"]["latest_date"] == AS_OF - dt.timedelta(days=100) and snap["STALE"]["avg_vol_30d"] is None
    assert all(snap["NONE"][c] is None for c in ("latest_date", "latest_close", "high_52w", "return_30d_pct"))


def test_top_movers_nulls_first_losers_nulls_last(spark, scratch):
    facts = [fact_row(1, 1, AS_OF - dt.timedelta(days=5), 0.0), fact_row(2, 1, AS_OF, 5.0),
             fact_row(3, 2, AS_OF - dt.timedelta(days=5), 10.0), fact_row(4, 2, AS_OF, 20.0),
             fact_row(5, 3, AS_OF - dt.timedelta(days=5), 10.0), fact_row(6, 3, AS_OF, 5.0)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "ZERO"), stock_row(2, "UP"), stock_row(3, "DOWN")], facts=facts)
    top = [r["ticker"] for r in reports.top_movers(spark, folder, AS_OF, limit=3).orderBy("position").collect()]
    low = [r["ticker"] for r in reports.top_losers(spark, folder, AS_OF, limit=3).orderBy("position").collect()]
    assert top == ["ZERO", "UP", "DOWN"] and low == ["DOWN", "UP", "ZERO"]
    assert reports.top_movers(spark, folder, AS_OF, limit=2).count() == 2


def test_lookups_of_unknown_tickers_give_nothing(spark, scratch):
    folder = write_export(spark, scratch, stocks=[stock_row(1, "ABC")], facts=[fact_row(1, 1, AS_OF, 1.0)],
                          watchlist=[(1, "abc", "x", None, dt.datetime(2026, 1, 1)), (1, "nope", "y", None, dt.datetime(2026, 1, 1))])
    assert [r["ticker"] for r in reports.quote_lookup(spark, folder, AS_OF).collect()] == ["ABC"]
    known = {r["symbol"]: (r["known"], r["exact"]) for r in reports.ticker_existence(spark, folder).collect()}
    assert known == {"abc": (True, False), "nope": (False, False)}
    import pytest
    with pytest.raises(LookupError):
        reports.ticker_existence(spark, folder, strict=True)


def test_sql_function_matches_dataframe_and_raises_for_unknown(spark, scratch):
    facts = [fact_row(i, 1, D(2026, 1, 1) + dt.timedelta(days=i), 10.0 + i) for i in range(12)]
    folder = write_export(spark, scratch, stocks=[stock_row(1, "A"), stock_row(2, "EMPTY")], facts=facts)
    sql_rows = sorted(tuple(r) for r in sql_layer.ticker_report_sql(spark, folder, "2026-01-03", "2026-12-31").collect())
    api_rows = sorted(tuple(r) for r in reports.moving_averages(spark, folder, "2026-01-03", "2026-12-31").collect())
    assert sql_rows == api_rows
    assert sql_layer.ticker_report(spark, "EMPTY", "2026-01-01", "2026-12-31").count() == 0
    import pytest
    with pytest.raises(Exception, match="unknown ticker"):
        sql_layer.ticker_report(spark, "MISSING", "2026-01-01", "2026-12-31").collect()


def test_views_return_the_same_rows_as_the_jobs(spark, sf001):
    counts = {r["view_name"]: r["row_count"] for r in sql_layer.sql_view_layer(spark, sf001, AS_OF).collect()}
    assert counts["stock_snapshot"] == reports.stock_snapshot(spark, sf001, AS_OF).count()
    assert counts["top_movers_30d"] == reports.movers_30d(spark, sf001, AS_OF).count()
    got = sorted(tuple(r) for r in spark.sql("SELECT * FROM volume_anomalies").collect())
    assert got == sorted(tuple(r) for r in reports.volume_anomalies(spark, sf001, AS_OF).collect())
