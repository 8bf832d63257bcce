"""Repair of stored prices, sync of two warehouses, listing history, gaps and the backtest of top movers."""

from __future__ import annotations

import decimal

from pyspark.sql import functions as F

from closingbell.plans import mending, reports
from closingbell.plans.common import writable
from closingbell.plans.loading import refresh_snapshot
from tests.builders import D, T, fact_row, feed_row, stock_row, write_export

DAYS = [D(2026, 1, d) for d in (5, 6, 7, 8, 9)]
TODAY = D(2026, 1, 10)


def bar(symbol, day, close, **other):
    return feed_row(symbol, day, close=close, prev_close=None, **other)


def test_repair_restates_removes_and_then_rests(spark, scratch):
    feed = [bar("AAA", DAYS[0], 11.0), bar("AAA", DAYS[0], 12.0, fetched_at=T(2026, 1, 20)), bar("AAA", DAYS[1], 20.0, volume=7),
            bar("AAA", DAYS[3], 13.0)]
    facts = [fact_row(1, 1, DAYS[0], 11), fact_row(2, 1, DAYS[1], 20, high=18, low=22), fact_row(3, 1, DAYS[2], -5),
             fact_row(4, 1, DAYS[3], 13), fact_row(5, 1, DAYS[3], 14), fact_row(6, 9, DAYS[3], 15),
             fact_row(7, 1, D(2031, 1, 1), 16), fact_row(8, 1, DAYS[4], 17)]
    folder = write_export(spark, f"{scratch}/src", feed=feed, stocks=[stock_row(1, "AAA")], facts=facts)
    wh = writable(spark, folder, f"{scratch}/wh")
    refresh_snapshot(wh, TODAY)
    run = lambda: {r["price_id"]: (r["action"], r["new_close"] and float(r["new_close"])) for r in mending.warehouse_repair(
        spark, folder, TODAY, TODAY, warehouse_root=f"{scratch}/wh", now=T(2026, 1, 10)).collect()}
    assert run() == {1: ("restated", 12.0), 2: ("restated", 20.0), 3: ("invalid", None), 5: ("duplicate", None),
                     6: ("orphan", None), 7: ("orphan", None)}
    stored = {r["price_id"]: r for r in wh.table("fact_prices").collect()}
    assert {i: float(r["close"]) for i, r in stored.items()} == {1: 12.0, 2: 20.0, 4: 13.0, 8: 17.0}
    assert stored[2]["high"] == stored[2]["low"] == decimal.Decimal(20) and stored[2]["volume"] == 7
    removed = {r["error_type"]: (r["ticker"], r["trade_date"]) for r in wh.table("error_log").filter("raw_data not like '%2031%'").collect()}
    assert removed == {"FACT_INVALID": ("AAA", DAYS[2]), "FACT_DUPLICATE": ("AAA", DAYS[3]), "FACT_ORPHAN": ("#9", DAYS[3])}
    assert wh.table("error_log").count() == 4
    assert float(wh.table("stock_snapshot").first()["low_52w"]) == 12.0
    assert run() == {} and wh.table("error_log").count() == 4


def test_sync_touches_only_what_differs(spark, scratch):
    facts = [fact_row(1, 1, D(2025, 11, 3), 10), fact_row(2, 1, D(2025, 12, 3), 11), fact_row(3, 1, DAYS[0], 12)]
    stocks = [stock_row(1, "AAA", sector=None), stock_row(2, "BBB")]
    folder = write_export(spark, f"{scratch}/src", stocks=stocks, facts=facts)
    first, second = writable(spark, folder, f"{scratch}/first"), writable(spark, folder, f"{scratch}/second")
    kept = second.table("fact_prices").filter("price_id < 3")
    stray = kept.filter("price_id = 2").withColumn("price_id", F.lit(9).cast("long"))
    second.replace("fact_prices", kept.withColumn("close", F.col("close") + (F.col("price_id") == 2).cast("int")).unionByName(stray))
    second.replace("dim_stock", second.table("dim_stock").withColumn("sector", F.lit(None).cast("string")))
    sync = lambda: {tuple(r) for r in mending.sync_warehouse(first, second, TODAY).collect()}
    assert sync() == {("price_facts", 3, "added"), ("price_facts", 2, "changed"), ("price_facts", 9, "removed"),
                      ("stock_master", 2, "changed")}
    for name in ("fact_prices", "dim_stock", "dim_date", "error_log"):
        assert first.table(name).exceptAll(second.table(name)).isEmpty() and second.table(name).exceptAll(first.table(name)).isEmpty()
    assert second.versions("fact_prices")[-1].months == (202512, 202601) and second.last_version("dim_date") == 0
    assert second.table("stock_snapshot").filter("ticker = 'AAA'").first()["latest_date"] == DAYS[0]
    assert sync() == set()


def test_sync_brings_missing_runs(spark, scratch):
    run = lambda i, status: (i, T(2026, 1, i), 1, 1, 1, 0, 1.5, status, None)
    folder = write_export(spark, f"{scratch}/src", runs=[run(1, "SUCCESS"), run(2, "PARTIAL")])
    first, second = writable(spark, folder), writable(spark, folder)
    second.replace("pipeline_runs", second.table("pipeline_runs").filter("run_id = 1"))
    assert [tuple(r) for r in mending.sync_warehouse(first, second, TODAY).collect()] == [("run_ledger", 2, "added")]
    assert reports.latest_run(spark, second).first()["status"] == "PARTIAL"


def test_history_keeps_periods_and_their_prices(spark, scratch):
    edit = lambda version, symbol, sector, day: (version, symbol, "Co", sector, T(2026, 1, day, 9))
    watchlist = [edit(1, "AAA", "Auto", 5), edit(1, "BBB", None, 5), edit(2, "AAA", "Auto", 6), edit(2, "BBB", None, 6),
                 edit(3, "AAA", "Bank", 7), edit(3, "AAA", "Bank", 7), edit(3, "BBB", "Bank", 7),
                 edit(4, "AAA", None, 8), edit(5, "AAA", "Auto", 9)]
    facts = [fact_row(i, 1, day, 10) for i, day in enumerate([D(2026, 1, 2), *DAYS, DAYS[3]])]
    folder = write_export(spark, f"{scratch}/src", watchlist=watchlist, stocks=[stock_row(1, "AAA")], facts=facts)
    rows = {(r["ticker"], r["list_version"]): (r["sector"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["facts"])
            for r in mending.stock_history(spark, folder, f"{scratch}/wh").collect()}
    assert rows == {("AAA", 1): ("Auto", 5, 8, 3), ("AAA", 4): (None, 8, 9, 2), ("AAA", 5): ("Auto", 9, None, 1),
                    ("BBB", 1): (None, 5, None, 0)}
    assert writable(spark, folder, f"{scratch}/wh").table("stock_history").count() == 4


def test_gaps_lie_between_facts_and_count_what_landed(spark, scratch):
    # The sessions are the five days: the first stock misses three of them, the untracked symbol makes one a session.
    facts = [fact_row(1, 1, DAYS[0], 10), fact_row(2, 1, DAYS[2], 10), fact_row(3, 1, DAYS[2], 10), fact_row(4, 2, DAYS[1], 10),
             fact_row(5, 1, D(2026, 1, 12), 10)]
    feed = [bar("AAA", DAYS[3], 10.0), bar("AAA", DAYS[3], 10.0), bar("AAA", DAYS[1], None), bar("UNTRACKED", DAYS[4], 10.0)]
    folder = write_export(spark, f"{scratch}/src", feed=feed, stocks=[stock_row(1, "AAA"), stock_row(2, "BBB")], facts=facts)
    assert sorted(tuple(r) for r in reports.coverage_gaps(spark, folder).collect()) == [
        (1, "AAA", DAYS[1], DAYS[1], 1, 0), (1, "AAA", DAYS[3], DAYS[4], 2, 1)]


def test_backtest_holds_last_months_best(spark, scratch):
    closes = {"AAA": (100, 120, 150), "BBB": (100, 110, 99), "CCC": (100, 110, None), "DDD": (None, 100, 300)}
    feed = [bar(s, D(2026, m, 15), float(c)) for s, row in closes.items() for m, c in enumerate(row, 1) if c]
    feed += [bar("AAA", D(2026, 1, 2), 500.0), bar("OTHER", D(2026, 1, 15), 1.0), bar("OTHER", D(2026, 2, 15), 9.0)]
    folder = write_export(spark, f"{scratch}/src", feed=feed, stocks=[stock_row(i, s) for i, s in enumerate(closes)])
    run = lambda last: [(r["month"], r["ranked"], r["held"], round(r["return_pct"], 6), round(r["universe_return_pct"], 6))
                        for r in reports.top_movers_backtest(spark, folder, last, size=2).orderBy("month").collect()]
    # March: AAA earned 25% and BBB lost 10%; CCC has no close and counts with 0. April: nobody has a close yet.
    assert run("2026-04-10") == [(D(2026, 3, 1), 3, 2, 7.5, 5.0), (D(2026, 4, 1), 3, 2, 0.0, 0.0)]
    assert [r[0] for r in run("2026-03-01")] == [D(2026, 3, 1)]
