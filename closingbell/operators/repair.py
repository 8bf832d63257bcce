"""What is wrong with stored prices, and how the feed mends it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from closingbell.functions.numeric import to_price
from closingbell.operators.facts import FACT_VALUE_COLUMNS
from closingbell.operators.joins import fits, per_stock
from closingbell.operators.validation import validate_split

ORPHAN, DUPLICATE, RESTATED, INVALID = "orphan", "duplicate", "restated", "invalid"
_PRICES = [c for c in FACT_VALUE_COLUMNS if c != "volume"]


def fact_repairs(facts: DataFrame, stocks: DataFrame, calendar: DataFrame, bars: DataFrame) -> DataFrame:
    """The facts that need repair, with the first ``action`` that applies and, for restated ones, the values to store.

    ``orphan``: its stock or date is unknown. ``duplicate``: a fact with a smaller id has the same stock and date.
    ``restated``: the last valid bar of that stock and day has another close, or the stored prices are impossible
    (close not above zero, high below low). ``invalid``: impossible, and no valid bar to correct it. All but restated
    facts are to be removed; their new values are null. A bar whose close cannot be stored as a positive price
    is no help and counts as missing.

    Facts and bars meet on the stock and date ids, which also find the duplicates, so each side is shuffled once.
    """
    small, key = fits(stocks), ["stock_id", "date_id"]
    named = per_stock(stocks.select("stock_id", "ticker"), small)
    days = F.broadcast(calendar.select("date_id", F.col("full_date").alias("trade_date")))
    valid, _ = validate_split(bars)
    last = F.max(F.struct("fetched_at", "batch_file", "close", "open", "high", "low", "vwap", "volume")).alias("bar")
    landed = (valid.join(named, "ticker").join(days, "trade_date").groupBy(*key).agg(last)
              .select(*key, *[to_price(f"bar.{c}").alias(f"new_{c}") for c in _PRICES], F.col("bar.volume").alias("new_volume"))
              .filter("new_close > 0"))

    compared = (facts.withColumn("first_id", F.min("price_id").over(W.partitionBy(*key)))
                .join(landed, key, "left").join(named, "stock_id", "left").join(days, "date_id", "left"))
    impossible = F.coalesce((F.col("close") <= 0) | (F.col("high") < F.col("low")), F.lit(False))
    has_bar = F.col("new_close").isNotNull()
    action = (F.when(F.col("ticker").isNull() | F.col("trade_date").isNull(), ORPHAN)
              .when(F.col("price_id") > F.col("first_id"), DUPLICATE)
              .when(has_bar & (impossible | ~F.col("close").eqNullSafe(F.col("new_close"))), RESTATED)
              .when(~has_bar & impossible, INVALID))
    found = compared.withColumn("action", action).filter("action is not null")
    new = [F.when(F.col("action") == RESTATED, F.col(f"new_{c}")).alias(f"new_{c}") for c in FACT_VALUE_COLUMNS]
    return found.select(*facts.columns, "ticker", "trade_date", "action", *new)


def repaired(facts: DataFrame, repairs: DataFrame) -> DataFrame:
    """The facts after their repairs: restated ones with new values, the others of ``repairs`` gone."""
    fixes = repairs.select("price_id", "action", *[f"new_{c}" for c in FACT_VALUE_COLUMNS])
    restated = F.col("action") == RESTATED
    values = {c: F.when(restated, F.col(f"new_{c}")).otherwise(F.col(c)) for c in FACT_VALUE_COLUMNS}
    return (facts.join(per_stock(fixes, fits(fixes)), "price_id", "left").filter(F.col("action").isNull() | restated)
            .withColumns(values).select(*facts.columns))


def removal_records(repairs: DataFrame) -> DataFrame:
    """Quarantine records of the facts that a repair removes, with the whole stored row as JSON.

    A fact whose stock is unknown is filed under its stock id, one whose date is unknown under the date its key spells.
    """
    stored = F.to_json(F.struct("price_id", "stock_id", "date_id", *FACT_VALUE_COLUMNS, "created_at"), {"ignoreNullFields": "false"})
    detail = (F.when(F.col("action") == ORPHAN, "Stored price of an unknown stock or date")
              .when(F.col("action") == DUPLICATE, "Stored price repeats a stock and date")
              .otherwise("Stored price is impossible and no valid bar has landed"))
    return repairs.filter(F.col("action") != RESTATED).select(
        F.lit(None).cast("long").alias("pipeline_run_id"),
        F.coalesce("ticker", F.concat(F.lit("#"), F.col("stock_id"))).alias("ticker"),
        F.coalesce("trade_date", F.try_to_date(F.col("date_id").cast("string"), "yyyyMMdd")).alias("trade_date"),
        stored.alias("raw_data"), F.concat(F.lit("FACT_"), F.upper("action")).alias("error_type"), detail.alias("error_detail"))
