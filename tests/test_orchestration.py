"""Jobs that chain steps: bootstrap, onboarding of new symbols, the gated daily report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from closingbell.plans import loading, orchestration
from closingbell.plans.ledger import ledger_view
from closingbell.plans.reports import GateRefused
from closingbell.sources.warehouse import Warehouse
from tests.builders import D, T, fact_row, feed_row, stock_row, write_export

TODAY = D(2026, 1, 20)


def listing(version, symbol, name="Co", sector="Auto"):
    return (version, symbol, name, sector, T(2026, 1, version))


def test_bootstrap_serves_what_it_loaded_and_repeats_cleanly(spark, scratch):
    feed = [feed_row("AAA", D(2026, 1, 12), close=100.0, prev_close=None, high=None),
            feed_row("AAA", D(2026, 1, 19), close=125.0, prev_close=None, high=None),
            feed_row("AAA", D(2026, 1, 19), close=None), feed_row("UNKNOWN")]
    watchlist = [listing(1, "AAA"), listing(1, "BBB"), listing(2, "CCC"), listing(2, "CCC")]
    folder = write_export(spark, f"{scratch}/src", feed=feed, watchlist=watchlist)
    run = lambda: {tuple(r) for r in orchestration.bootstrap_warehouse(
        spark, folder, TODAY, "2026-01-01", "2026-01-31", f"{scratch}/wh").collect()}
    first = run()
    assert {r[0]: r[1:4] + r[5:] for r in first} == {
        "AAA": (2, D(2026, 1, 12), D(2026, 1, 19), 25.0), "BBB": (0, None, None, None)}
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.table("error_log").count() == 1 and ledger_view(wh.table("pipeline_runs")).count() == 1
    assert run() == first
    assert wh.table("dim_stock").count() == 2 and wh.table("fact_prices").count() == 2


def test_onboarding_touches_only_new_symbols(spark, scratch):
    feed = [feed_row("OLD"), feed_row("NEW", close=80.0, prev_close=None), feed_row("NEW", close=None)]
    watchlist = [listing(1, "OLD"), listing(1, "NEW", "First name"), listing(2, "NEW", "Last name"), listing(2, "QUIET")]
    # Stock 7 has a fact but no dimension row; its id must not be given to a new stock.
    folder = write_export(spark, f"{scratch}/src", feed=feed, watchlist=watchlist, stocks=[stock_row(1, "OLD")],
                          facts=[fact_row(1, 7, D(2026, 1, 14), 10)])
    run = lambda: orchestration.onboard_symbols(spark, folder, TODAY, warehouse_root=f"{scratch}/wh").collect()
    rows = {r["ticker"]: r for r in run()}
    assert set(rows) == {"NEW", "QUIET"}
    assert tuple(rows["NEW"])[1:6] == (2, 1, 1, D(2026, 1, 15), D(2026, 1, 15)) and float(rows["NEW"]["latest_close"]) == 80.0
    assert tuple(rows["QUIET"])[1:] == (0, 0, 0, None, None, None)
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    stocks = {r["ticker"]: r for r in wh.table("dim_stock").collect()}
    assert stocks["NEW"]["company_name"] == "Last name" and min(stocks["NEW"]["stock_id"], stocks["QUIET"]["stock_id"]) > 7
    assert wh.table("fact_prices").filter(F.col("stock_id") == 1).isEmpty()
    assert ledger_view(wh.table("pipeline_runs")).first()["tickers_fetched"] == 2
    assert run() == [] and ledger_view(wh.table("pipeline_runs")).count() == 1


def test_daily_report_reads_the_new_snapshot(spark, scratch):
    feed = [feed_row("TCS", D(2026, 1, 19), close=110.0, prev_close=None, high=None)]
    folder = write_export(spark, f"{scratch}/src", feed=feed, stocks=[stock_row(1, "TCS"), stock_row(2, "INFY")],
                          facts=[fact_row(1, 1, D(2026, 1, 5), 100)])
    rows = orchestration.gated_daily_report(spark, folder, TODAY, warehouse_root=f"{scratch}/wh").collect()
    assert [tuple(r) for r in rows] == [(1, "TCS", 10.0), (2, "INFY", None)]


def test_daily_report_stops_when_the_gate_refuses(spark, scratch):
    folder = write_export(spark, f"{scratch}/src", stocks=[stock_row(1, "TCS")])
    with pytest.raises(GateRefused, match="fact_prices is empty"):
        orchestration.gated_daily_report(spark, folder, TODAY, warehouse_root=f"{scratch}/wh")


def test_ingest_for_chosen_tickers(spark, scratch):
    folder = write_export(spark, f"{scratch}/src", feed=[feed_row("TCS"), feed_row("INFY")],
                          stocks=[stock_row(1, "TCS"), stock_row(2, "INFY")])
    row = loading.ingest_run(spark, folder, TODAY, warehouse_root=f"{scratch}/wh", tickers=["INFY"]).first()
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    assert row["rows_fetched"] == 1 and [r["stock_id"] for r in wh.table("fact_prices").collect()] == [2]
    assert ledger_view(wh.table("pipeline_runs")).first()["tickers_fetched"] == 1
