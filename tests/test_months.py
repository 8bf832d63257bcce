"""Facts and quarantined rows by month: what a run, a refresh, a merge and a purge read and leave alone."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from closingbell import schemas
from closingbell.operators import market
from closingbell.plans import loading
from closingbell.sources.warehouse import Warehouse, months_between
from tests.builders import D, T, feed_row, stock_row, write_export


@pytest.fixture
def wh(spark, scratch):
    """A warehouse with calendar and two stocks; AAA has traded lately, OLD in 2023 only."""
    folder = write_export(spark, f"{scratch}/src", stocks=[stock_row(1, "AAA"), stock_row(2, "OLD")], calendar=(D(2023, 1, 1), D(2026, 12, 31)))
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    ingest(wh, D(2026, 1, 9), feed_row("OLD", D(2023, 3, 6), close=7.0), feed_row("OLD", D(2023, 5, 8), close=9.0), feed_row("AAA", D(2026, 1, 8), close=50.0))
    return wh


def ingest(wh, day, *rows):
    result = loading.run_ingest(wh, wh.spark.createDataFrame(list(rows), schemas.FEED), today=day, lookback_days=None)
    assert result["status"] in ("SUCCESS", "PARTIAL") and result["snapshot_rows"] is not None
    return result


def files(wh, name):
    root = Path(wh.table_path(name).removeprefix("file:"))
    return {p.relative_to(root): p.stat().st_mtime_ns for p in root.glob("v*/month=*/part-*")}


def snapshot(wh):
    return {r["ticker"]: r for r in wh.table("stock_snapshot").collect()}


def test_ingest_and_refresh_open_no_old_month(wh):
    root = Path(wh.table_path("fact_prices").removeprefix("file:"))
    for p in root.glob("v*/month=2023*/*"):
        p.write_bytes(b"unreadable, made up for the test")
    assert ingest(wh, D(2026, 1, 13), feed_row("AAA", D(2026, 1, 12), close=51.0), feed_row("AAA", D(2026, 1, 8), close=1.0))["rows_inserted"] == 1
    got = snapshot(wh)
    assert (got["OLD"]["latest_date"], float(got["OLD"]["latest_close"])) == (D(2023, 5, 8), 9.0)
    assert (got["AAA"]["latest_date"], got["AAA"]["return_30d_pct"]) == (D(2026, 1, 12), 2.0)
    with pytest.raises(Exception):
        wh.table("fact_prices", [202303]).collect()


def test_row_ids_stay_unique_when_loads_bypass_the_ledger(wh):
    for day, base in ((D(2026, 1, 12), None), (D(2026, 1, 13), None)):
        clean = loading.feedsrc.tracked_bars(wh.spark.createDataFrame([feed_row("AAA", day)], schemas.FEED), wh.table("dim_stock"))
        assert loading.load_facts(wh, clean, T(2026, 1, 14), base=base) == 1
        ingest(wh, D(2026, 1, 20), feed_row("OLD", day), feed_row("OLD", day, close=None))
    for name, key in (("fact_prices", "price_id"), ("error_log", "error_id")):
        ids = [r[0] for r in wh.table(name).select(key).collect()]
        assert len(ids) == len(set(ids)) == {"fact_prices": 7, "error_log": 2}[name]


def test_renewed_snapshot_equals_a_full_one(wh):
    def check(as_of):
        full = market.stock_snapshot(wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date"), as_of)
        assert sorted(map(str, wh.table("stock_snapshot").collect())) == sorted(map(str, full.collect()))

    check(D(2026, 1, 9))
    late = [feed_row("OLD", D(2023, 6, 1), close=11.0), feed_row("OLD", D(2023, 2, 1), close=3.0), feed_row("AAA", D(2024, 2, 1), close=99.0)]
    ingest(wh, D(2026, 1, 14), *late, feed_row("AAA", D(2026, 1, 13), close=60.0))
    check(D(2026, 1, 14))
    wh.append("dim_stock", wh.spark.createDataFrame([stock_row(3, "NEW")], schemas.DIM_STOCK))
    ingest(wh, D(2026, 1, 15), feed_row("NEW", D(2023, 9, 1), close=4.0))
    check(D(2026, 1, 15))
    for as_of in (D(2026, 12, 30), D(2024, 1, 1), D(2026, 2, 1)):  # later, then earlier than what is stored
        loading.refresh_snapshot(wh, as_of)
        check(as_of)


def test_merging_leaves_other_months_alone(wh):
    for day in (12, 13, 14):
        ingest(wh, D(2026, 1, 20), feed_row("AAA", D(2026, 1, day)))
    before, rows = files(wh, "fact_prices"), sorted(map(str, wh.table("fact_prices").collect()))
    assert loading.merge_versions(wh, 3)["fact_prices"] == [202601]
    after = files(wh, "fact_prices")
    assert {p.parent.name for p in after.keys() - before.keys()} == {"month=202601"} and before.items() <= after.items()
    assert sorted(map(str, wh.table("fact_prices").collect())) == rows
    assert wh.table("fact_prices", [202303]).count() == 1 and wh.table("fact_prices", [202601]).count() == 4


@pytest.mark.parametrize("seeded", [False, True])
def test_purge_rewrites_the_month_of_the_cutoff_only(spark, scratch, seeded):
    now, day = T(2026, 12, 28), dt.timedelta(days=1)
    cutoff = now - 90 * day
    logged = [cutoff - 200 * day, cutoff - 100 * day, cutoff - day, cutoff, now, None]
    rows = [(i, 1, "AAA", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", at) for i, at in enumerate(logged)]
    wh = Warehouse(spark, f"{scratch}/wh", seed=write_export(spark, f"{scratch}/src", errors=rows if seeded else []))
    if not seeded:
        wh.append("error_log", spark.createDataFrame(rows, schemas.ERROR_LOG))
    before = files(wh, "error_log")
    assert loading.purge_errors(wh, now) == (3, 3)
    assert {p.parent.name for p in files(wh, "error_log").keys() - before.keys()} == {"month=202609"}
    assert sorted(r["error_id"] for r in wh.table("error_log").collect()) == [3, 4, 5]
    versions = wh.last_version("error_log")
    assert loading.purge_errors(wh, now) == (0, 3) and wh.last_version("error_log") == versions
    assert loading.purge_errors(wh, now + 40 * day) == (1, 2)


def test_months_between_dates_and_keys():
    assert months_between(D(2025, 11, 30), D(2026, 2, 1)) == months_between(20251130, 20260201) == [202511, 202512, 202601, 202602]
