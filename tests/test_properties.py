"""Properties: validation equals a plain model, splits add up, results ignore partitioning."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from closingbell import schemas
from closingbell.operators import dimensions, market, validation as v
from closingbell.sources import feed as feedsrc
from closingbell.sources.warehouse import Warehouse
from tests.builders import D, feed_row
from tests.helpers import assert_same_rows

NAN = float("nan")


def model_rule(close, high, low, prev):
    """The four rules in order, written as plain Python; NaN counts as missing."""
    missing = lambda x: x is None or (isinstance(x, float) and math.isnan(x))
    c, h, lo, p = (None if missing(x) else x for x in (close, high, low, prev))
    if c is None:
        return v.NULL_CLOSE
    if c <= 0:
        return v.INVALID_PRICE
    if h is not None and lo is not None and h < lo:
        return v.OHLC_INVALID
    if p is not None and p != 0 and abs(c / p - 1) > 0.5:
        return v.PRICE_ANOMALY
    return None


def random_rows(seed, n=400):
    rnd = random.Random(seed)
    pick = lambda: rnd.choice([None, NAN, 0.0, -1.0, 50.0, 100.0, 150.0, 151.0, 49.0, 99.5, 100.5])
    rows = []
    for i in range(n):
        rows.append(feed_row(symbol=rnd.choice(["TCS", "INFY", "NEW"]), day=D(2026, 1, 1 + i % 28),
                             close=pick(), high=pick(), low=pick(), prev_close=pick(),
                             batch_file=f"b{i}"))
    return rows


def test_rules_match_plain_model(spark):
    rows = random_rows(7)
    got = {r["batch_file"]: r["error_type"]
           for r in v.classify(feedsrc.equity_bars(spark.createDataFrame(rows, schemas.FEED))).collect()}
    for row in rows:
        close, high, low, prev = row[6], row[4], row[5], row[7]
        assert got[row[14]] == model_rule(close, high, low, prev), row


def test_clean_rejected_and_unresolved_add_up(spark, sf001):
    wh = Warehouse(spark, seed=sf001)
    bars = feedsrc.equity_bars(feedsrc.read_landed(spark, f"{sf001}/feed_bars.parquet"))
    clean, rejected = v.validate_split(bars)
    resolved = dimensions.resolve_keys(clean, wh.table("dim_stock"), wh.table("dim_date"))
    unresolved = dimensions.unresolved_keys(resolved).count()
    loadable = resolved.filter(F.col("stock_id").isNotNull() & F.col("date_id").isNotNull()).count()
    assert clean.count() + rejected.count() == bars.count()
    assert loadable + unresolved == clean.count()


def test_results_ignore_partitioning(spark, sf001):
    wh = Warehouse(spark, seed=sf001)
    facts, stocks, cal = wh.table("fact_prices"), wh.table("dim_stock"), wh.table("dim_date")
    shuffled = facts.repartition(7, F.rand(3))
    for build in (lambda f: market.stock_snapshot(f, stocks, cal, "2026-12-28"),
                  lambda f: market.sector_weekly_performance(f, stocks, cal),
                  lambda f: market.moving_averages(f, stocks, cal, "2026-01-01", "2026-12-28")):
        assert_same_rows([tuple(r) for r in build(shuffled).collect()], [tuple(r) for r in build(facts).collect()], 0)


def test_detail_numbers_are_shortest_round_trip_text(spark):
    rnd = random.Random(11)
    closes = [-round(rnd.uniform(0.01, 9_999_999.0), rnd.choice([0, 1, 2, 3, 4])) for _ in range(3000)]
    closes += [-0.1, -0.3, -1e-3, -123456.789, -0.0]
    rows = [feed_row(close=c, batch_file=f"b{i}") for i, c in enumerate(closes)]
    _, rejected = v.validate_split(feedsrc.equity_bars(spark.createDataFrame(rows, schemas.FEED)))
    got = {r["raw_data"]: r["error_detail"] for r in v.error_records(rejected, 1).collect()}
    details = sorted(got.values())
    want = sorted({f"Close price is {c!r}" for c in closes})
    assert sorted(set(details)) == want
