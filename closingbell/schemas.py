"""Explicit schemas for landed files and warehouse tables.

Every read names its schema, so a malformed file cannot change column types
and the scan never infers anything.
"""

from __future__ import annotations

from pyspark.sql import types as T

PRICE = T.DecimalType(12, 4)

# Daily bars as landed from the exchange, one row per landed copy.
FEED = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("series", T.StringType()),
    T.StructField("feed_ts", T.TimestampNTZType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("ltp", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("turnover", T.DoubleType()),
    T.StructField("trades", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("batch_file", T.StringType()),
])

# The canonical bar: feed columns renamed, trade date recovered.
BAR_COLUMNS = ["ticker", "trade_date", "open", "high", "low", "close", "prev_close", "vwap", "volume"]
BAR = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("prev_close", T.DoubleType()),
    T.StructField("vwap", T.DoubleType()),
    T.StructField("volume", T.LongType()),
])

WATCHLIST = T.StructType([
    T.StructField("list_version", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("edited_at", T.TimestampNTZType()),
])

DIM_STOCK = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("is_active", T.BooleanType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

DIM_DATE = T.StructType([
    T.StructField("date_id", T.LongType()),
    T.StructField("full_date", T.DateType()),
    T.StructField("day_of_week", T.StringType()),
    T.StructField("week_number", T.IntegerType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("is_holiday", T.BooleanType()),
])

FACT_PRICES = T.StructType([
    T.StructField("price_id", T.LongType()),
    T.StructField("stock_id", T.LongType()),
    T.StructField("date_id", T.LongType()),
    T.StructField("open", PRICE),
    T.StructField("high", PRICE),
    T.StructField("low", PRICE),
    T.StructField("close", PRICE),
    T.StructField("vwap", PRICE),
    T.StructField("volume", T.LongType()),
    T.StructField("created_at", T.TimestampNTZType()),
])

ERROR_LOG = T.StructType([
    T.StructField("error_id", T.LongType()),
    T.StructField("pipeline_run_id", T.LongType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("raw_data", T.StringType()),
    T.StructField("error_type", T.StringType()),
    T.StructField("error_detail", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])

# The run ledger is stored as events: a RUNNING event when a run opens and a
# final event when it closes. ``recorded_at`` orders the events of one run. A final
# event also notes the largest row ids so far and the table versions they cover.
PIPELINE_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("run_timestamp", T.TimestampNTZType()),
    T.StructField("tickers_fetched", T.LongType()),
    T.StructField("rows_fetched", T.LongType()),
    T.StructField("rows_inserted", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("duration_seconds", T.DoubleType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("fact_version", T.IntegerType()),
    T.StructField("last_price_id", T.LongType()),
    T.StructField("error_version", T.IntegerType()),
    T.StructField("last_error_id", T.LongType()),
])

STOCK_SNAPSHOT = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("latest_date", T.DateType()),
    T.StructField("latest_close", PRICE),
    T.StructField("latest_vwap", PRICE),
    T.StructField("latest_volume", T.LongType()),
    T.StructField("high_52w", PRICE),
    T.StructField("low_52w", PRICE),
    T.StructField("avg_vol_30d", T.LongType()),
    T.StructField("return_30d_pct", T.DoubleType()),
])

# What the snapshot says of each stock id, kept to refresh it without reading all history: its newest quote and
# its window figures as of a date, and the versions of facts and calendar that they cover.
STOCK_FIGURES = T.StructType([
    T.StructField("stock_id", T.LongType()),
    T.StructField("quote", T.StructType([
        T.StructField("full_date", T.DateType()),
        T.StructField("price_id", T.LongType()),
        T.StructField("close", PRICE),
        T.StructField("vwap", PRICE),
        T.StructField("volume", T.LongType()),
    ])),
    T.StructField("high_52w", PRICE),
    T.StructField("low_52w", PRICE),
    T.StructField("avg_vol_30d", T.LongType()),
    T.StructField("return_30d_pct", T.DoubleType()),
    T.StructField("as_of", T.DateType()),
    T.StructField("fact_version", T.IntegerType()),
    T.StructField("calendar_version", T.IntegerType()),
])

# Names and sectors of listed symbols by period, from one edit of the watchlist to the next that changes them.
STOCK_HISTORY = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("list_version", T.LongType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("valid_from", T.TimestampNTZType()),
    T.StructField("valid_to", T.TimestampNTZType()),
])

# Facts that repairs changed or removed: the stored row, what was done, and the values that replaced it.
FACT_REPAIRS = T.StructType([
    *FACT_PRICES.fields,
    T.StructField("ticker", T.StringType()),
    T.StructField("trade_date", T.DateType()),
    T.StructField("action", T.StringType()),
    *[T.StructField(f"new_{c}", PRICE) for c in ("open", "high", "low", "close", "vwap")],
    T.StructField("new_volume", T.LongType()),
])

# Rows that a sync touched. The months say where a row of a monthly table lay before and lies now.
SYNC_CHANGES = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("change", T.StringType()),
    T.StructField("months", T.ArrayType(T.IntegerType())),
])

CHECK_RESULT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("detail", T.StringType()),
    T.StructField("metrics", T.MapType(T.StringType(), T.StringType())),
])

WAREHOUSE_TABLES = {
    "dim_stock": DIM_STOCK,
    "dim_date": DIM_DATE,
    "fact_prices": FACT_PRICES,
    "error_log": ERROR_LOG,
    "pipeline_runs": PIPELINE_RUNS,
    "stock_snapshot": STOCK_SNAPSHOT,
    "stock_figures": STOCK_FIGURES,
    "stock_history": STOCK_HISTORY,
    "fact_repairs": FACT_REPAIRS,
    "sync_changes": SYNC_CHANGES,
}
