"""Numeric expressions.

Spark orders NaN above every number, so ``5 < NaN`` is true; the feed's NaN
means "missing" and is turned into null before any rule or cast sees it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from closingbell.schemas import PRICE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """Null where the double is NaN, the value otherwise."""
    col = _col(c)
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def to_price(c: Column | str) -> Column:
    """A feed double as a stored price, rounded half up to 4 places.

    NaN and numbers too large for the column (100 million and more, infinity) become null.
    """
    return nan_to_null(c).try_cast(PRICE)


def round_half_up(c: Column | str, scale: int) -> Column:
    """Round half away from zero; Spark's ``round`` does exactly that."""
    return F.round(_col(c), scale)


def pct_change(new: Column | str, base: Column | str) -> Column:
    """``(new - base) / base * 100``, null when the base is zero or null."""
    n, b = _col(new), _col(base)
    return F.try_divide(n - b, b) * 100
