"""Per-ticker reads agree with the whole-universe jobs and treat unknown tickers as empty."""

from __future__ import annotations

from closingbell.plans import consumer, reports

AS_OF = "2026-12-28"


def test_per_ticker_reads_match_universe(spark, sf001):
    snap = {r["ticker"]: r for r in reports.stock_snapshot(spark, sf001, AS_OF).collect()}
    ticker = sorted(t for t, r in snap.items() if r["latest_date"] is not None)[0]
    q = consumer.quote(spark, sf001, ticker.lower(), AS_OF).collect()
    assert len(q) == 1 and q[0]["latest_close"] == snap[ticker]["latest_close"]
    assert q[0]["return_30d_pct"] == snap[ticker]["return_30d_pct"]
    tech = consumer.technicals(spark, sf001, ticker, as_of=AS_OF).collect()
    whole = [r for r in reports.technicals(spark, sf001, AS_OF).collect() if r["ticker"] == ticker]
    assert [tuple(r) for r in tech] == [tuple(r) for r in whole]
    hist = consumer.history(spark, sf001, ticker, to_date=AS_OF).collect()
    universe = [r for r in reports.price_history(spark, sf001, AS_OF).collect() if r["ticker"] == ticker]
    assert sorted(map(tuple, hist)) == sorted(map(tuple, universe))


def test_unknown_ticker_gives_empty_frames(spark, sf001):
    assert consumer.quote(spark, sf001, "NO-SUCH", AS_OF).count() == 0
    assert consumer.history(spark, sf001, "NO-SUCH", to_date=AS_OF).count() == 0
    assert consumer.technicals(spark, sf001, "NO-SUCH", as_of=AS_OF).count() == 0


def test_top_movers_limit_and_sector_order(spark, sf001):
    top = consumer.top_movers(spark, sf001, 3, AS_OF).orderBy("position").collect()
    assert len(top) <= 3 and [r["position"] for r in top] == list(range(1, len(top) + 1))
    weeks = consumer.sector_performance(spark, sf001).collect()
    keys = [(r["year"], r["week_number"]) for r in weeks]
    assert keys == sorted(keys, reverse=True)
