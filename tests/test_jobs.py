"""Ingest runs, loads, upserts, purges, setup, refresh, export and the stream."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.plans import loading
from closingbell.plans.ledger import ledger_view
from closingbell.sources.feed import read_landed
from closingbell.sources.warehouse import Warehouse
from closingbell.streaming.incremental import batch_runs, run_stream, stream_totals
from tests.builders import D, T, feed_row, stock_row, write_export

TODAY = D(2026, 1, 20)


def export(spark, folder, feed, stocks=None, **kw):
    return write_export(spark, folder, feed=feed, stocks=stocks or [stock_row(1, "TCS"), stock_row(2, "INFY")], **kw)


def feed_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FEED)


def test_statuses_and_counters(spark, scratch):
    folder = export(spark, f"{scratch}/src", [feed_row()])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    ok = loading.run_ingest(wh, feed_df(spark, [feed_row()]), today=TODAY, lookback_days=7)
    assert (ok["status"], ok["rows_fetched"], ok["rows_inserted"], ok["rows_rejected"]) == ("SUCCESS", 1, 1, 0)
    partial = loading.run_ingest(wh, feed_df(spark, [feed_row(day=D(2026, 1, 16)), feed_row(close=None)]),
                                 today=TODAY, lookback_days=7)
    assert (partial["status"], partial["rows_inserted"], partial["rows_rejected"]) == ("PARTIAL", 1, 1)
    broken = feed_df(spark, [feed_row()]).withColumn("close", F.raise_error(F.lit("boom")).cast("double"))
    failed = loading.run_ingest(wh, broken, today=TODAY, lookback_days=7)
    assert (failed["status"], failed["rows_fetched"], failed["rows_inserted"], failed["rows_rejected"]) == \
        ("FAILED", 0, 0, 0)
    runs = {r["run_id"]: r for r in ledger_view(wh.table("pipeline_runs")).collect()}
    assert [runs[k]["status"] for k in sorted(runs)] == ["SUCCESS", "PARTIAL", "FAILED"]
    assert "boom" in runs[failed["run_id"]]["error_message"]
    assert all(r["run_timestamp"] is not None for r in runs.values())
    assert wh.table("error_log").count() == 1 and wh.table("fact_prices").count() == 2


def test_load_is_idempotent_and_first_write_wins(spark, scratch):
    folder = export(spark, f"{scratch}/src", [])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    first = [feed_row(close=95.0, fetched_at=T(2026, 1, 15, 20)), feed_row(close=94.0, fetched_at=T(2026, 1, 15, 21)),
             feed_row(close=None)]
    a = loading.run_ingest(wh, feed_df(spark, first), today=TODAY, lookback_days=7)
    b = loading.run_ingest(wh, feed_df(spark, first + [feed_row(close=96.0, fetched_at=T(2026, 1, 16, 9))]),
                           today=TODAY, lookback_days=7)
    assert a["rows_inserted"] == 1 and b["rows_inserted"] == 0
    closes = [float(r["close"]) for r in wh.table("fact_prices").collect()]
    assert closes == [95.0]
    assert wh.table("error_log").count() == 2
    ids = [r["price_id"] for r in wh.table("fact_prices").collect()]
    assert len(ids) == len(set(ids))


def test_unresolved_bars_are_skipped_not_rejected(spark, scratch):
    rows = [feed_row(symbol="TCS", day=D(2027, 3, 1)), feed_row(symbol="TCS")]
    folder = export(spark, f"{scratch}/src", rows, calendar=(D(2025, 1, 1), D(2026, 12, 31)))
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    r = loading.run_ingest(wh, feed_df(spark, rows), today=D(2027, 3, 1), lookback_days=500)
    assert (r["status"], r["rows_fetched"], r["rows_inserted"], r["rows_rejected"]) == ("SUCCESS", 2, 1, 0)


def test_null_volume_is_loaded_as_null(spark, scratch):
    rows = [feed_row(volume=None)]
    folder = export(spark, f"{scratch}/src", rows)
    out = loading.idempotent_load(spark, folder, f"{scratch}/wh").collect()
    assert len(out) == 1 and out[0]["volume"] is None


def test_second_idempotent_load_inserts_nothing(spark, sf001, scratch):
    first = loading.idempotent_load(spark, sf001, scratch).count()
    assert first > 0
    assert loading.idempotent_load(spark, sf001, scratch).count() == 0


def test_stock_upsert_semantics(spark, scratch):
    stocks = [stock_row(5, "TCS", sector="IT"), stock_row(9, "OLD", sector="Energy", active=False)]
    wl = [(1, "TCS", "Tata", "Tech", T(2026, 1, 1)), (1, "NEW", "New Co", "Auto", T(2026, 1, 1)),
          (2, "TCS", "Tata", None, T(2026, 2, 1)), (2, "NEW2", "Newer", "Auto", T(2026, 2, 1)),
          (3, "NEW", "dup a", "X", T(2026, 3, 1)), (3, "NEW", "dup b", "Y", T(2026, 3, 1))]
    folder = write_export(spark, f"{scratch}/src", stocks=stocks, watchlist=wl)
    out = {r["ticker"]: r for r in loading.stock_upsert(spark, folder, f"{scratch}/wh").collect()}
    assert set(out) == {"TCS", "OLD", "NEW", "NEW2"}
    assert out["TCS"]["stock_id"] == 5 and out["TCS"]["sector"] is None and out["TCS"]["company_name"] == "Tata"
    assert out["OLD"]["is_active"] is False and out["OLD"]["sector"] == "Energy"
    assert out["NEW"]["company_name"] == "New Co" and out["NEW"]["is_active"] is True
    ids = [r["stock_id"] for r in out.values()]
    assert len(set(ids)) == 4 and min(out["NEW"]["stock_id"], out["NEW2"]["stock_id"]) > 9


def test_error_retention(spark, scratch):
    now = T(2026, 12, 28)
    cutoff = now - dt.timedelta(days=90)
    errors = [(1, 1, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", cutoff),
              (2, 1, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", cutoff - dt.timedelta(seconds=1)),
              (3, 2, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", None),
              (4, 2, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", T(2020, 1, 1))]
    folder = write_export(spark, f"{scratch}/src", errors=errors)
    first = loading.error_retention(spark, folder, now, 90, f"{scratch}/wh").first()
    assert (first["purged"], first["kept"]) == (2, 2)
    second = loading.error_retention(spark, folder, now, 90, f"{scratch}/wh").first()
    assert (second["purged"], second["kept"]) == (0, 2)
    kept = sorted(r["error_id"] for r in Warehouse(spark, f"{scratch}/wh", seed=folder).table("error_log").collect())
    assert kept == [1, 3]


def test_quarantine_appends_without_dedup(spark, sf001, scratch):
    a = loading.quarantine_sink(spark, sf001, 42, T(2026, 12, 28), scratch).first()
    b = loading.quarantine_sink(spark, sf001, 43, T(2026, 12, 29), scratch).first()
    assert a["appended"] == b["appended"] > 0 and b["total"] == a["total"] + b["appended"]
    ids = Warehouse(spark, scratch, seed=sf001).table("error_log").select("error_id")
    assert ids.distinct().count() == ids.count()


def test_setup_is_repeatable(spark, sf001, scratch):
    first = {r["table_name"]: r["row_count"] for r in loading.warehouse_setup(spark, sf001, scratch).collect()}
    wh = Warehouse(spark, scratch)
    before = {n: sorted(map(tuple, wh.table(n).collect())) for n in loading.SETUP_TABLES}
    second = {r["table_name"]: r["row_count"] for r in loading.warehouse_setup(spark, sf001, scratch).collect()}
    after = {n: sorted(map(tuple, wh.table(n).collect())) for n in loading.SETUP_TABLES}
    assert first == second and before == after
    assert first["dim_date"] == 2557 and first["fact_prices"] == 0
    assert wh.table("stock_snapshot").count() == 0


def test_setup_rejects_version_with_repeated_symbol(spark, scratch):
    wl = [(1, "A", "a", "s", T(2026, 1, 1)), (1, "A", "a2", "t", T(2026, 1, 1)), (1, "B", "b", "s", T(2026, 1, 1))]
    folder = write_export(spark, f"{scratch}/src", watchlist=wl)
    counts = {r["table_name"]: r["row_count"] for r in loading.warehouse_setup(spark, folder, f"{scratch}/wh").collect()}
    assert counts["dim_stock"] == 0


def test_snapshot_refresh_twice_is_identical(spark, sf001, scratch):
    wh = Warehouse(spark, scratch, seed=sf001)
    n1 = loading.refresh_snapshot(wh, "2026-12-28")
    first = sorted(map(tuple, wh.table("stock_snapshot").collect()))
    n2 = loading.refresh_snapshot(wh, "2026-12-28")
    assert n1 == n2 == wh.table("dim_stock").count()
    assert first == sorted(map(tuple, wh.table("stock_snapshot").collect()))


def test_json_export_round_trip(spark, sf001, scratch):
    from closingbell.plans import reports
    rows = {r["ticker"]: json.loads(r["record"]) for r in loading.json_export(spark, sf001, "2026-12-28", scratch).collect()}
    snap = {r["ticker"]: r.asDict() for r in reports.stock_snapshot(spark, sf001, "2026-12-28").collect()}
    assert set(rows) == set(snap)
    for ticker, rec in rows.items():
        assert set(rec) == set(loading.SNAPSHOT_KEYS)
        s = snap[ticker]
        assert rec["latest_date"] == (s["latest_date"].isoformat() if s["latest_date"] else None)
        assert rec["latest_close"] == (float(s["latest_close"]) if s["latest_close"] is not None else None)


def test_backfill_range_is_checked(spark, sf001):
    import pytest
    with pytest.raises(ValueError):
        loading.backfill(spark, sf001, lookback_days=0)
    with pytest.raises(ValueError):
        loading.backfill(spark, sf001, lookback_days=3651)


def test_stream_equals_batch_and_survives_restart(spark, sf001, scratch):
    feed = spark.read.parquet(f"{sf001}/feed_bars.parquet")
    cut = feed.select(F.percentile_approx(F.unix_micros(F.col("fetched_at").cast("timestamp")), 0.5)).first()[0]
    ts = F.unix_micros(F.col("fetched_at").cast("timestamp"))
    feed.filter(ts <= cut).coalesce(1).write.parquet(f"{scratch}/landing/a")
    wh = Warehouse(spark, f"{scratch}/stream", seed=sf001)
    run_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt", files_per_batch=1, run_checks=False)
    feed.filter(ts > cut).coalesce(1).write.parquet(f"{scratch}/landing/b")
    run_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt", files_per_batch=1, run_checks=False)
    totals = stream_totals(wh, f"{scratch}/ckpt").first()
    assert totals["runs"] == 2
    batch = Warehouse(spark, f"{scratch}/batch", seed=sf001)
    one = loading.run_ingest(batch, feed, lookback_days=None)
    assert (totals["rows_fetched"], totals["rows_rejected"], totals["rows_inserted"]) == \
        (one["rows_fetched"], one["rows_rejected"], one["rows_inserted"])
    keys = lambda w: sorted((r[0], r[1]) for r in w.table("fact_prices").select("stock_id", "date_id").collect())
    assert keys(wh) == keys(batch)


def test_purge_and_scan_ignore_session_time_zone(spark, scratch):
    now = T(2026, 12, 28)
    errors = [(1, 1, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", now - dt.timedelta(days=90)),
              (2, 1, "A", D(2026, 1, 1), "{}", "NULL_CLOSE", "x", now - dt.timedelta(days=90, seconds=1))]
    rows = [feed_row(day=D(2026, 1, 14)), feed_row(day=D(2026, 1, 21))]
    folder = write_export(spark, f"{scratch}/src", errors=errors, feed=rows)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = loading.error_retention(spark, folder, now, 90, f"{scratch}/wh").first()
        assert (r["purged"], r["kept"]) == (1, 1)
        from closingbell.plans import reports
        days = [x["trade_date"] for x in reports.raw_price_scan(spark, folder, "2026-01-14", "2026-01-20").collect()]
        assert days == [D(2026, 1, 14)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_failed_micro_batch_stops_stream_before_checkpoint(spark, sf001, scratch, monkeypatch):
    import pytest
    import closingbell.streaming.incremental as inc
    feed = spark.read.parquet(f"{sf001}/feed_bars.parquet")
    feed.coalesce(1).write.parquet(f"{scratch}/landing/a")
    wh = Warehouse(spark, f"{scratch}/wh", seed=sf001)
    real = inc.run_ingest
    monkeypatch.setattr(inc, "run_ingest", lambda *a, **k: {**real(*a, **k), "status": "FAILED"})
    with pytest.raises(Exception, match="FAILED"):
        run_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt", files_per_batch=1, run_checks=False)
    monkeypatch.setattr(inc, "run_ingest", real)
    run_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt", files_per_batch=1, run_checks=False)
    base = batch_runs(spark, f"{scratch}/ckpt").first()["run_id"]
    runs = ledger_view(wh.table("pipeline_runs")).filter(F.col("run_id") >= base).collect()
    assert len(runs) == 1 and runs[0]["status"] in ("SUCCESS", "PARTIAL")
    # The first attempt had stored its facts already; the replay still reports them.
    assert runs[0]["rows_inserted"] == wh.table("fact_prices").filter(F.col("created_at") == runs[0]["run_timestamp"]).count() > 0
    replayed = wh.table("error_log").filter(F.col("pipeline_run_id") == base).count()
    assert replayed == runs[0]["rows_rejected"]


def test_daily_job_alerts_on_fail_and_survives_a_quality_error(spark, sf001, scratch, monkeypatch):
    sent = []
    row = loading.daily_job(spark, sf001, "2026-12-31", 7, f"{scratch}/a", alert=sent.append).first()
    assert row["status"] in ("SUCCESS", "PARTIAL") and row["quality_status"] in ("PASS", "WARN", "FAIL")
    assert (row["quality_status"] == "FAIL") == bool(sent)
    if sent:
        assert sent[0].startswith("Warehouse data-quality report — FAIL")

    def broken(*args, **kwargs):
        raise RuntimeError("checks unavailable")

    monkeypatch.setattr(loading, "run_quality", broken)
    again = loading.daily_job(spark, sf001, "2026-12-31", 7, f"{scratch}/b").first()
    assert again["status"] in ("SUCCESS", "PARTIAL") and again["quality_status"] is None


def small_export(spark, folder, **tables):
    return write_export(spark, folder, stocks=[stock_row(1, "AAA"), stock_row(2, "BBB")], **tables)


def test_batch_ingest_between_two_stream_batches_keeps_its_rows(spark, scratch):
    bad = lambda s, d: feed_row(symbol=s, day=d, close=None)
    folder = small_export(spark, f"{scratch}/src", feed=[bad("AAA", D(2026, 1, 15))])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    land = lambda name, row: spark.createDataFrame([row], schemas.FEED).coalesce(1).write.parquet(f"{scratch}/landing/{name}")
    stream = lambda: run_stream(spark, wh, f"{scratch}/landing", f"{scratch}/ckpt", run_checks=False)
    land("a", bad("AAA", D(2026, 1, 16)))
    stream()
    loading.run_ingest(wh, read_landed(spark, f"{folder}/feed_bars.parquet"), lookback_days=None)
    land("b", bad("BBB", D(2026, 1, 17)))
    stream()
    assert ledger_view(wh.table("pipeline_runs")).count() == 3
    assert wh.table("error_log").select("pipeline_run_id").distinct().count() == wh.table("error_log").count() == 3
    assert stream_totals(wh, f"{scratch}/ckpt").first()["runs"] == 2


def test_unreadable_landed_file_stops_the_stream_until_repaired(spark, scratch):
    import os
    import pytest
    wh = Warehouse(spark, f"{scratch}/wh", seed=small_export(spark, f"{scratch}/src"))
    landing = f"{scratch}/landing".removeprefix("file:").replace("//", "/")
    os.makedirs(landing)
    with open(f"{landing}/a.parquet", "wb") as f:
        f.write(b"not a parquet file")  # made up for the test
    stream = lambda: run_stream(spark, wh, landing, f"{scratch}/ckpt", run_checks=False)
    with pytest.raises(Exception, match="FAILED"):
        stream()
    spark.createDataFrame([feed_row(symbol="AAA")], schemas.FEED).coalesce(1).write.parquet(f"{scratch}/good")
    good = f"{scratch}/good".removeprefix("file:").replace("//", "/")
    part = next(p for p in os.listdir(good) if p.endswith(".parquet") and p.startswith("part"))
    os.replace(f"{good}/{part}", f"{landing}/a.parquet")
    stream()
    assert wh.table("fact_prices").count() == 1
    assert stream_totals(wh, f"{scratch}/ckpt").first()["rows_inserted"] == 1


def test_failure_before_the_load_is_recorded(spark, scratch, monkeypatch):
    folder = small_export(spark, f"{scratch}/src", feed=[feed_row(symbol="AAA")])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)

    def unreadable(wh, noted):
        raise OSError("fact table is unreadable " + "x" * 3000)

    monkeypatch.setattr(loading, "warehouse_marks", unreadable)
    result = loading.run_ingest(wh, read_landed(spark, f"{folder}/feed_bars.parquet"), lookback_days=None)
    run = ledger_view(wh.table("pipeline_runs")).first()
    assert result["status"] == run["status"] == "FAILED" and run["rows_fetched"] == run["rows_inserted"] == 0
    assert run["error_message"].endswith("x" * 3000)


def test_reports_and_strict_gate_see_a_live_warehouse(spark, scratch):
    import pytest
    from closingbell.plans import cli, consumer, reports
    folder = small_export(spark, f"{scratch}/src", feed=[feed_row(symbol="AAA", day=D(2026, 1, 15), close=97.0)])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    with pytest.raises(reports.GateRefused, match="No pipeline_runs row found"):
        reports.quality_gate(spark, wh, strict=True)
    assert cli.main(["gate", folder, "--root", f"{scratch}/wh"], spark=spark) == 1
    loading.run_ingest(wh, read_landed(spark, f"{folder}/feed_bars.parquet"), today="2026-01-15")
    assert reports.quality_gate(spark, wh, strict=True).first()["ok"]
    assert cli.main(["gate", folder, "--root", f"{scratch}/wh"], spark=spark) == 0
    for as_of in ("2026-01-15", None):  # computed, then read from the stored snapshot
        assert float(consumer.quote(spark, wh, "aaa", as_of=as_of).first()["latest_close"]) == 97.0
    assert consumer.history(spark, wh, "aaa", to_date="2026-01-15").count() == 1


def test_backfilled_files_cover_narrow_date_ranges(spark, sf001, scratch):
    loading.backfill(spark, sf001, today="2026-12-31", lookback_days=3650, warehouse_root=scratch)
    stored = spark.read.parquet(Warehouse(spark, scratch, seed=sf001).versions("fact_prices")[-1].path)
    files = (stored.groupBy(F.input_file_name().alias("file")).agg(F.min("date_id").alias("lo"), F.max("date_id").alias("hi"))
             .orderBy("lo", "hi").collect())
    assert all(a["hi"] <= b["lo"] for a, b in zip(files, files[1:]))


def test_micro_batch_compares_keys_of_its_own_dates_only(spark, scratch, monkeypatch):
    folder = export(spark, f"{scratch}/src", [])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    bounds = []
    real = loading.factops.new_fact_rows

    def spy(projected, facts, first_day, last_day):
        bounds.append((first_day, last_day))
        return real(projected, facts, first_day, last_day)

    monkeypatch.setattr(loading.factops, "new_fact_rows", spy)
    rows = [feed_row(day=D(2026, 1, 14)), feed_row(day=D(2026, 1, 16))]
    assert loading.run_ingest(wh, feed_df(spark, rows), lookback_days=None)["rows_inserted"] == 2
    assert loading.run_ingest(wh, feed_df(spark, rows), lookback_days=None)["rows_inserted"] == 0
    assert loading.run_ingest(wh, feed_df(spark, []), lookback_days=None)["rows_inserted"] == 0
    assert bounds == [(20260114, 20260116)] * 2 + [(None, None)]


def test_upkeep_merges_many_versions_into_one(spark, scratch):
    folder = export(spark, f"{scratch}/src", [])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    for day in (14, 15, 16):
        loading.run_ingest(wh, feed_df(spark, [feed_row(day=D(2026, 1, day)), feed_row(close=None)]), today=TODAY, lookback_days=7)
    names = ["fact_prices", "error_log", "pipeline_runs"]
    before = {n: sorted(map(str, wh.table(n).collect())) for n in names}
    loading.maintenance_run(spark, folder, TODAY, T(2026, 1, 20), 90, wh.root, max_deltas=3)
    assert [wh.versions(n)[-1].kind for n in names] == ["delta", "delta", "full"]  # a run adds two events to the ledger
    loading.maintenance_run(spark, folder, TODAY, T(2026, 1, 20), 90, wh.root, max_deltas=2)
    assert [wh.versions(n)[-1].kind for n in names] == ["months", "months", "full"]
    assert not any(wh.crowded_months(n, 1) for n in names[:2])
    assert {n: sorted(map(str, wh.table(n).collect())) for n in names} == before
