"""closingbell: an end-of-day equity price warehouse built on Spark.

Daily bars land as files from the exchange. closingbell validates them,
quarantines bad rows, loads a star schema idempotently, and serves market
analytics (sector weeks, movers, volume anomalies, snapshots, moving averages
and technical indicators) plus warehouse health checks and a run ledger.
Every job is a DataFrame plan over all tickers at once.
"""

__version__ = "0.1.0"
