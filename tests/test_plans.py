"""Physical plan shapes: built-in expressions only, pruned scans, no needless shuffles."""

from __future__ import annotations

import contextlib
import io

import pytest

from closingbell.plans import reports

AS_OF = "2026-12-28"


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def shuffles(df) -> int:
    """Shuffle exchanges in the physical tree (broadcasts not counted)."""
    text = plan(df, "simple")
    return text.count("Exchange ") - text.count("BroadcastExchange ")


JOBS = {
    "validate_split": lambda s, d: reports.validate_split(s, d),
    "error_records": lambda s, d: reports.error_records(s, d, 1),
    "sector_weekly_performance": lambda s, d: reports.sector_weekly_performance(s, d),
    "stock_snapshot": lambda s, d: reports.stock_snapshot(s, d, AS_OF),
    "volume_anomalies": lambda s, d: reports.volume_anomalies(s, d, AS_OF),
    "moving_averages": lambda s, d: reports.moving_averages(s, d, "2026-01-01", AS_OF),
    "technicals": lambda s, d: reports.technicals(s, d, AS_OF),
    "quality_report": lambda s, d: reports.quality_report(s, d, AS_OF),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    text = plan(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_date_windows_reach_the_fact_scan(spark, sf001):
    text = plan(reports.technicals(spark, sf001, AS_OF))
    assert "GreaterThanOrEqual(date_id,20251123)" in text and "LessThanOrEqual(date_id,20261228)" in text
    text = plan(reports.moving_averages(spark, sf001, "2026-01-01", AS_OF))
    assert "GreaterThanOrEqual(date_id,20260101)" in text


def test_fact_scans_read_only_needed_columns(spark, sf001):
    text = plan(reports.sector_weekly_performance(spark, sf001))
    fact_schema = [line for line in text.splitlines() if "ReadSchema" in line and "price_id" not in line
                   and "open" in line]
    assert fact_schema and all("vwap" not in line and "created_at" not in line for line in fact_schema)


def test_anomaly_join_never_shuffles_fact_history(spark, sf001):
    df = reports.volume_anomalies(spark, sf001, AS_OF)
    assert "SortMergeJoin" not in plan(df)
    # The only shuffle is the 30-day baseline aggregate.
    assert shuffles(df) == 1


def test_indicators_shuffle_once(spark, sf001):
    # The window and the per-stock aggregate share one exchange.
    assert shuffles(reports.technicals(spark, sf001, AS_OF)) == 1


def test_health_report_scans_facts_once(spark, sf001):
    text = plan(reports.quality_report(spark, sf001, AS_OF))
    scans = [line for line in text.splitlines() if line.strip().startswith("Location") and "price_facts" in line]
    assert len(scans) == 1


def test_requests_cut_the_facts_before_the_aggregate(spark, sf001):
    """The plan is printed from the top down, so what stands lower runs first."""
    text = plan(reports.quote_lookup(spark, sf001, AS_OF), "simple")
    below = text[text.index("Aggregate(key=[stock_id"):]
    assert "LeftSemi" in below and "upper(symbol" in below
