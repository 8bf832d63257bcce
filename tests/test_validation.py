"""Validation rules, precedence, error records and trade-date recovery."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import math

import pytest

from closingbell import schemas
from closingbell.operators import validation as v
from closingbell.sources import feed as feedsrc
from tests.builders import feed_row

NAN = float("nan")


def bars(spark, rows):
    return feedsrc.equity_bars(spark.createDataFrame(rows, schemas.FEED))


def error_types(spark, rows):
    """Each row's error type, found again by its volume."""
    numbered = bars(spark, [r[:10] + (i,) + r[11:] for i, r in enumerate(rows)])
    return [r["error_type"] for r in v.classify(numbered).orderBy("volume").collect()]


CLOSES = {None: v.NULL_CLOSE, NAN: v.NULL_CLOSE, -8.0: v.INVALID_PRICE, 0.0: v.INVALID_PRICE, 40.0: None}


def every_combination():
    """(bar, first failing rule) for each kind of close, with and without a crossed range and a jump in price."""
    for (close, fault), crossed, jumped in itertools.product(CLOSES.items(), (False, True), (False, True)):
        bar = feed_row(close=close, high=7.0 if crossed else None, low=9.5, prev_close=1000.0 if jumped else None)
        yield bar, fault or (v.OHLC_INVALID if crossed else v.PRICE_ANOMALY if jumped else None)


def test_a_bar_is_charged_to_its_first_failing_rule(spark):
    rows, expected = zip(*every_combination())
    assert error_types(spark, rows) == list(expected)


def test_limits_of_the_rules(spark):
    moved = lambda close, prev: feed_row(close=close, prev_close=prev)
    fine = [moved(40.0, 80.0), moved(120.0, 80.0), moved(40.0, 0.0), moved(40.0, None), moved(40.0, NAN),
            feed_row(high=9.5, low=9.5), feed_row(high=None), feed_row(low=NAN)]
    jumps = [moved(39.9, 80.0), moved(120.1, 80.0), moved(40.0, -40.0)]
    assert error_types(spark, fine + jumps) == [None] * len(fine) + [v.PRICE_ANOMALY] * len(jumps)


def test_split_loses_and_repeats_nothing(spark):
    rows, expected = zip(*every_combination())
    clean, rejected = v.validate_split(bars(spark, rows * 2))
    assert (clean.count(), rejected.count()) == (2 * expected.count(None), 2 * (len(rows) - expected.count(None)))
    assert clean.columns == bars(spark, []).columns
    assert all(side.isEmpty() for side in v.validate_split(bars(spark, [])))


def test_without_prev_close_column_no_anomaly(spark):
    b = bars(spark, [feed_row(prev_close=1000.0)]).drop("prev_close")
    assert [r["error_type"] for r in v.classify(b).collect()] == [None]


def test_error_records_quote_the_offending_values(spark):
    rows = [feed_row(close=None, open=3.5), feed_row(close=-8.0), feed_row(high=7.0, low=9.5), feed_row(close=50.0, prev_close=32.0)]
    _, rejected = v.validate_split(bars(spark, rows))
    records = {r["error_type"]: r for r in v.error_records(rejected, 6).collect()}
    assert {k: r["error_detail"] for k, r in records.items()} == {
        v.NULL_CLOSE: "Close price is null", v.INVALID_PRICE: "Close price is -8.0",
        v.OHLC_INVALID: "High (7.0) < Low (9.5)", v.PRICE_ANOMALY: "Close moved 56.3% from previous close"}
    assert {r["pipeline_run_id"] for r in records.values()} == {6}
    assert json.loads(records[v.NULL_CLOSE]["raw_data"]) == {
        "ticker": "TCS", "trade_date": "2026-01-15", "open": 3.5, "high": None, "low": None, "close": None,
        "prev_close": None, "vwap": None, "volume": 1000}


def test_small_numbers_are_written_out(spark):
    rows = [feed_row(close=-0.0005), feed_row(close=0.5, high=2e-7, low=0.000123), feed_row(close=-1.5e-12), feed_row(close=-0.001)]
    _, rejected = v.validate_split(bars(spark, rows))
    assert sorted(r["error_detail"] for r in v.error_records(rejected, 1).collect()) == [
        "Close price is -0.0000000000015", "Close price is -0.0005", "Close price is -0.001", "High (0.0000002) < Low (0.000123)"]


def test_nan_is_written_as_null_in_payload(spark):
    _, rejected = v.validate_split(bars(spark, [feed_row(close=NAN, low=NAN)]))
    payload = json.loads(v.error_records(rejected, 1).first()["raw_data"])
    assert payload["close"] is None and payload["low"] is None


@pytest.mark.parametrize("stamp, day", [
    (dt.datetime(2025, 12, 31, 18, 29, 59), dt.date(2025, 12, 31)),
    (dt.datetime(2025, 12, 31, 18, 30), dt.date(2026, 1, 1)),
    (dt.datetime(2028, 2, 28, 18, 30), dt.date(2028, 2, 29)),
    (dt.datetime(2028, 2, 29), dt.date(2028, 2, 29)),
])
def test_trade_date_from_exchange_stamp(spark, stamp, day):
    df = spark.createDataFrame([feed_row(stamp=stamp)], schemas.FEED)
    assert feedsrc.trade_date_correction(df).first()["trade_date"] == day


def test_trade_date_ignores_session_time_zone(spark):
    df = spark.createDataFrame([feed_row(stamp=dt.datetime(2028, 2, 28, 18, 30))], schemas.FEED)
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "Asia/Kolkata", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            assert feedsrc.trade_date_correction(df).first()["trade_date"] == dt.date(2028, 2, 29)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_non_eq_series_dropped_and_copies_kept(spark):
    rows = [feed_row(), feed_row(), feed_row(series="BE")]
    out = feedsrc.raw_price_scan(spark.createDataFrame(rows, schemas.FEED), "2026-01-01", "2026-01-31")
    assert out.count() == 2
    assert feedsrc.raw_price_scan(spark.createDataFrame(rows, schemas.FEED), "2027-01-01", "2027-01-31").columns \
        == schemas.BAR_COLUMNS


def test_fact_projection_turns_nan_into_null(spark):
    from closingbell.operators.facts import fact_projection
    df = spark.createDataFrame([(1, 20260115, None, NAN, 42.0, 3.5, 1.23456, 7)],
                               "stock_id long, date_id long, open double, high double, low double, close double,"
                               " vwap double, volume long")
    r = fact_projection(df).first()
    assert r["open"] is None and r["high"] is None and float(r["low"]) == 42.0 and float(r["close"]) == 3.5
    assert str(r["vwap"]) == "1.2346" and r["volume"] == 7
    assert not math.isnan(float(r["low"]))


def test_prices_that_do_not_fit_become_null(spark):
    from closingbell.operators.facts import fact_projection
    df = spark.createDataFrame([(1, 20260115, 1e8, float("inf"), 99999999.5, 3.5, -1e12, 7)],
                               "stock_id long, date_id long, open double, high double, low double, close double,"
                               " vwap double, volume long")
    r = fact_projection(df).first()
    assert r["open"] is r["high"] is r["vwap"] is None and float(r["low"]) == 99999999.5 and float(r["close"]) == 3.5
