"""Column expressions shared by the operators: dates, numbers and text."""

from closingbell.functions.dates import date_key, trade_date_from_stamp, window_start
from closingbell.functions.numeric import nan_to_null, pct_change, round_half_up, to_price
from closingbell.functions.text import number_text

__all__ = [
    "date_key", "trade_date_from_stamp", "window_start",
    "nan_to_null", "pct_change", "round_half_up", "to_price",
    "number_text",
]
