"""Health checks seen passing and tripping, the roll-up and the post-ingest gate."""

from __future__ import annotations


from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import quality as q
from closingbell.operators.dimensions import calendar_rows
from tests.builders import D, fact_row, stock_row


def facts_df(spark, rows):
    return spark.createDataFrame(rows, schemas.FACT_PRICES)


def cal(spark):
    return calendar_rows(spark, D(2026, 1, 1), D(2026, 12, 31))


def one(df):
    return df.first().asDict()


def test_freshness_allows_the_limit_and_no_day_more(spark):
    newest = facts_df(spark, [fact_row(1, 1, D(2026, 3, 2), 1.0), fact_row(2, 2, D(2026, 2, 2), 1.0)])
    check = lambda day, facts=newest: one(q.check_freshness(facts, cal(spark), day, 5))
    at_limit, beyond, empty = check(D(2026, 3, 7)), check(D(2026, 3, 8)), check(D(2026, 3, 7), facts_df(spark, []))
    assert at_limit["status"] == "PASS" and at_limit["detail"] == "latest trade date 2026-03-02 (5d old)"
    assert at_limit["metrics"] == {"latest": "2026-03-02", "staleness_days": "5"}
    assert beyond["status"] == "FAIL" and beyond["detail"] == "latest trade date 2026-03-02 is 6 days old (> 5)"
    assert (empty["status"], empty["detail"], empty["metrics"]) == ("FAIL", "warehouse has no fact data", {"latest": None})


def test_row_volume_passes_at_its_floor(spark):
    rows = facts_df(spark, [fact_row(i, 1, D(2026, 1, 1), 1.0) for i in range(7)])
    assert one(q.check_row_volume(rows, 7))["status"] == "PASS"
    few = one(q.check_row_volume(rows, 8))
    assert few["status"] == "FAIL" and few["metrics"] == {"total_rows": "7", "min_rows": "8"}
    assert few["detail"] == "only 7 fact rows (< floor 8) — warehouse may be empty or truncated"


def test_completeness(spark):
    stocks = spark.createDataFrame([stock_row(i, f"T{i:02d}") for i in range(1, 14)] +
                                   [stock_row(20, "INACT", active=False), (21, "NULLACT", "n", None, "NSE", None, None)],
                                   schemas.DIM_STOCK)
    facts = facts_df(spark, [fact_row(1, 1, D(2026, 1, 1), 1.0)])
    r = one(q.check_completeness(stocks, facts))
    assert r["status"] == "FAIL" and r["metrics"]["missing_count"] == "12"
    assert r["detail"].startswith("12 active stock(s) have no fact rows: T02, T03") and r["detail"].endswith(" …")
    all_there = facts_df(spark, [fact_row(i, i, D(2026, 1, 1), 1.0) for i in range(1, 14)])
    ok = one(q.check_completeness(stocks, all_there))
    assert ok["status"] == "PASS" and ok["metrics"] == {"missing_count": "0"}


def test_duplicates_count_groups_and_price_sanity(spark):
    rows = [fact_row(1, 1, D(2026, 1, 1), 1.0), fact_row(2, 1, D(2026, 1, 1), 2.0), fact_row(3, 1, D(2026, 1, 1), 3.0),
            fact_row(4, 2, D(2026, 1, 1), -1.0), fact_row(5, 3, D(2026, 1, 2), 5.0, high=4.0, low=6.0),
            fact_row(6, 3, D(2026, 1, 3), 5.0, high=None, low=6.0)]
    dup = one(q.check_duplicates(facts_df(spark, rows)))
    assert dup["status"] == "FAIL" and dup["metrics"] == {"duplicate_groups": "1"}
    bad = one(q.check_price_sanity(facts_df(spark, rows)))
    assert bad["status"] == "FAIL" and bad["metrics"] == {"bad_rows": "2"}
    clean = facts_df(spark, [fact_row(1, 1, D(2026, 1, 1), 1.0)])
    assert one(q.check_duplicates(clean))["status"] == "PASS"
    assert one(q.check_price_sanity(clean))["detail"] == "all prices positive and high >= low"


def test_error_rate_warns_above_its_threshold(spark):
    errors = spark.range(9).select(F.col("id").alias("error_id"))
    assert one(q.check_error_rate(errors, 9))["status"] == "PASS"
    warn = one(q.check_error_rate(errors, 8))
    assert warn["status"] == "WARN" and warn["detail"] == "error_log has 9 rows (> 8)"


def test_report_order_and_summary(spark):
    stocks = spark.createDataFrame([stock_row(1, "A"), stock_row(2, "B")], schemas.DIM_STOCK)
    facts = facts_df(spark, [fact_row(i, 1, D(2026, 5, 1), 1.0) for i in range(5)])
    errors = spark.range(3).select(F.col("id").alias("error_id"))
    report = q.quality_report(facts, stocks, cal(spark), errors, D(2026, 6, 30))
    rows = report.orderBy("position").collect()
    assert [r["name"] for r in rows] == list(q.CHECK_ORDER)
    s = one(q.quality_summary(report))
    assert s["worst_status"] == "FAIL" and not s["ok"] and s["exit_code"] == 1
    assert s["failed_checks"] == ["freshness", "row_volume", "completeness", "duplicates"]
    assert s["report_text"].splitlines()[0] == "Warehouse data-quality report — FAIL"
    assert s["report_text"].splitlines()[1].startswith("  [FAIL] freshness: ")


def test_summary_warn_is_ok_and_empty_is_pass(spark):
    rows = [(1, "a", "PASS", "x", {}), (2, "b", "WARN", "y", {})]
    s = one(q.quality_summary(spark.createDataFrame(rows, "position int, name string, status string, detail string,"
                                                          " metrics map<string,string>")))
    assert s["worst_status"] == "WARN" and s["ok"] and s["exit_code"] == 0
    assert s["report_text"].splitlines()[1:] == ["  [OK  ] a: x", "  [WARN] b: y"]
    empty = one(q.quality_summary(spark.createDataFrame([], "position int, name string, status string, detail string")))
    assert empty["worst_status"] == "PASS" and empty["ok"] and empty["failed_checks"] == []


def test_quality_gate(spark):
    runs = lambda *st: spark.createDataFrame([(i + 1, s) for i, s in enumerate(st)], "run_id long, status string")
    facts = facts_df(spark, [fact_row(1, 1, D(2026, 1, 1), 1.0)])
    none = facts_df(spark, [])
    assert one(q.quality_gate(runs(), facts))["reason"] == "No pipeline_runs row found"
    assert one(q.quality_gate(runs("SUCCESS", "FAILED"), facts))["reason"] == "Latest pipeline run is FAILED"
    assert one(q.quality_gate(runs("SUCCESS"), none))["reason"] == "fact_prices is empty"
    for status in ("PARTIAL", "RUNNING", "SUCCESS"):
        g = one(q.quality_gate(runs("FAILED", status), facts))
        assert g["ok"] and g["reason"] is None and g["latest_status"] == status and g["fact_rows"] == 1
