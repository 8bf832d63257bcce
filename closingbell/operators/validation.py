"""Validation of landed bars.

Four rules, tested in this order; a bar is charged to the first one it fails:

1. ``NULL_CLOSE``     close is missing (NaN counts as missing)
2. ``INVALID_PRICE``  close <= 0
3. ``OHLC_INVALID``   high < low, with both present
4. ``PRICE_ANOMALY``  close moved more than half from the exchange's previous
   close, when that previous close is present and not zero

Open, VWAP, volume and whether close lies inside the range are not checked.
Rules run on doubles before any decimal cast, with NaN turned into null first
(Spark orders NaN above all numbers, so ``high < NaN`` would be true).
Everything is a column expression: validation is one narrow pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closingbell.functions.numeric import nan_to_null
from closingbell.functions.text import number_text

NULL_CLOSE = "NULL_CLOSE"
INVALID_PRICE = "INVALID_PRICE"
OHLC_INVALID = "OHLC_INVALID"
PRICE_ANOMALY = "PRICE_ANOMALY"
RULES = (NULL_CLOSE, INVALID_PRICE, OHLC_INVALID, PRICE_ANOMALY)

PRICE_ANOMALY_THRESHOLD = 0.5

_PRICE_COLUMNS = ("open", "high", "low", "close", "prev_close", "vwap")


def _v(name: str) -> Column:
    return nan_to_null(F.col(name))


def null_close() -> Column:
    return _v("close").isNull()


def invalid_price() -> Column:
    return _v("close") <= 0


def ohlc_invalid() -> Column:
    return _v("high") < _v("low")


def move_fraction() -> Column:
    """``|close / prev_close - 1|``; null when either side is missing or prev_close is 0."""
    return F.abs(F.try_divide(_v("close"), _v("prev_close")) - 1)


def price_anomaly(threshold: float = PRICE_ANOMALY_THRESHOLD) -> Column:
    prev = _v("prev_close")
    return prev.isNotNull() & (prev != 0) & (move_fraction() > threshold)


def rule_matches(rule: str, threshold: float = PRICE_ANOMALY_THRESHOLD) -> Column:
    """The predicate of one rule, tested alone. Null inputs give false."""
    pred = {
        NULL_CLOSE: null_close,
        INVALID_PRICE: invalid_price,
        OHLC_INVALID: ohlc_invalid,
        PRICE_ANOMALY: lambda: price_anomaly(threshold),
    }[rule]()
    return F.coalesce(pred, F.lit(False))


def error_type(threshold: float = PRICE_ANOMALY_THRESHOLD, has_prev_close: bool = True) -> Column:
    """The first failing rule's name, or null for a clean bar."""
    expr = (F.when(null_close(), NULL_CLOSE)
            .when(invalid_price(), INVALID_PRICE)
            .when(ohlc_invalid(), OHLC_INVALID))
    if has_prev_close:
        expr = expr.when(price_anomaly(threshold), PRICE_ANOMALY)
    return expr


def error_detail() -> Column:
    """Human text for the rule in ``error_type``, quoting the offending values."""
    et = F.col("error_type")
    pct = F.format_string("%.1f", move_fraction() * 100)
    return (F.when(et == NULL_CLOSE, F.lit("Close price is null"))
            .when(et == INVALID_PRICE, F.concat(F.lit("Close price is "), number_text(_v("close"))))
            .when(et == OHLC_INVALID, F.concat(F.lit("High ("), number_text(_v("high")),
                                               F.lit(") < Low ("), number_text(_v("low")), F.lit(")")))
            .when(et == PRICE_ANOMALY, F.concat(F.lit("Close moved "), pct,
                                                F.lit("% from previous close"))))


def classify(bars: DataFrame, threshold: float = PRICE_ANOMALY_THRESHOLD) -> DataFrame:
    """Adds ``error_type``: the first failing rule, null when the bar is clean.

    A feed without ``prev_close`` skips the anomaly rule.
    """
    has_prev = "prev_close" in bars.columns
    return bars.withColumn("error_type", error_type(threshold, has_prev))


def validate_split(bars: DataFrame, threshold: float = PRICE_ANOMALY_THRESHOLD
                   ) -> tuple[DataFrame, DataFrame]:
    """(clean, rejected) bars. Together they are exactly the input.

    Persist the input first when both outputs are consumed, so each sees the
    same rows.
    """
    tagged = classify(bars, threshold)
    clean = tagged.filter(F.col("error_type").isNull()).drop("error_type")
    rejected = tagged.filter(F.col("error_type").isNotNull())
    return clean, rejected


def payload() -> Column:
    """The rejected bar as JSON: every bar column present, NaN and null as null."""
    fields = [F.col("ticker").alias("ticker"), F.col("trade_date").alias("trade_date")]
    fields += [_v(c).alias(c) for c in _PRICE_COLUMNS]
    fields.append(F.col("volume").alias("volume"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"})


def error_records(rejected: DataFrame, run_id: int | Column | None) -> DataFrame:
    """Quarantine records for classified, rejected bars.

    Columns: pipeline_run_id, ticker, trade_date, raw_data, error_type,
    error_detail. Every copy of a bad bar gives its own record.
    """
    run = run_id if isinstance(run_id, Column) else F.lit(run_id)
    return rejected.select(
        run.cast("long").alias("pipeline_run_id"),
        "ticker", "trade_date",
        payload().alias("raw_data"),
        "error_type",
        error_detail().alias("error_detail"),
    )
