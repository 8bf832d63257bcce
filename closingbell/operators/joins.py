"""Size-checked broadcast joins.

A per-stock table (a dimension, or an aggregate cut to the dimension's
stocks) has at most one row per listed stock. When the stock dimension holds
no more than ``max_rows`` rows, such a side is broadcast, so the fact side is
joined where it lies instead of being shuffled by stock; beyond the limit
the join is left to Spark's shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest stock dimension whose per-stock tables are broadcast (a few columns per row).
BROADCAST_MAX_ROWS = 500_000


def fits(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def per_stock(side: DataFrame, small: bool) -> DataFrame:
    """``side`` with a broadcast hint when the stock dimension passed the size check."""
    return F.broadcast(side) if small else side


def only_listed(facts: DataFrame, stocks: DataFrame, small: bool) -> DataFrame:
    """Facts whose stock is in the dimension (a semi join), so per-stock
    aggregates of them are bounded by the dimension's size."""
    return facts.join(per_stock(stocks.select("stock_id"), small), "stock_id", "left_semi")
