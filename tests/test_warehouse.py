"""The versioned table store: commits, replaces, appends and the seed overlay."""

from __future__ import annotations

import os

import pytest

from closingbell import schemas
from closingbell.sources.warehouse import Warehouse
from tests.builders import stock_row, write_export


def stocks(spark, *rows):
    return spark.createDataFrame(list(rows), schemas.DIM_STOCK)


def tickers(wh):
    return sorted(r["ticker"] for r in wh.table("dim_stock").collect())


def test_seed_overlay_append_and_replace(spark, scratch):
    folder = write_export(spark, f"{scratch}/src", stocks=[stock_row(1, "A")])
    wh = Warehouse(spark, f"{scratch}/wh", seed=folder)
    assert tickers(wh) == ["A"]
    assert wh.append("dim_stock", stocks(spark, stock_row(2, "B"))) == 1
    assert tickers(wh) == ["A", "B"]
    assert wh.replace("dim_stock", stocks(spark, stock_row(3, "C"))) == 1
    assert tickers(wh) == ["C"]
    wh.append("dim_stock", stocks(spark, stock_row(4, "D")))
    assert tickers(wh) == ["C", "D"]
    assert [v.kind for v in wh.versions("dim_stock")] == ["delta", "full", "delta"]


def test_uncommitted_version_is_invisible(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace("dim_stock", stocks(spark, stock_row(1, "A")))
    # A write that died before its commit leaves files but no _SUCCESS marker.
    stocks(spark, stock_row(2, "B")).write.parquet(f"{scratch}/wh/dim_stock/v00000002.full")
    os.remove(f"{scratch}/wh/dim_stock/v00000002.full/_SUCCESS".removeprefix("file:"))
    assert tickers(wh) == ["A"]
    wh.append("dim_stock", stocks(spark, stock_row(3, "C")))
    assert tickers(wh) == ["A", "C"]


def test_replace_may_read_the_table_it_replaces(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    wh.replace("dim_stock", stocks(spark, stock_row(1, "A"), stock_row(2, "B")))
    wh.replace("dim_stock", wh.table("dim_stock").filter("ticker = 'B'"))
    assert tickers(wh) == ["B"]


def test_empty_tables_keep_their_schema_and_create_is_idempotent(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/wh")
    assert wh.create("error_log") is True and wh.create("error_log") is False
    t = wh.table("error_log")
    assert t.count() == 0 and t.schema.fieldNames() == schemas.ERROR_LOG.fieldNames()
    assert wh.table("stock_snapshot").count() == 0


def test_read_only_view_refuses_writes(spark, sf001):
    wh = Warehouse(spark, seed=sf001)
    assert wh.table("dim_date").count() == 4018
    with pytest.raises(PermissionError):
        wh.append("dim_stock", wh.table("dim_stock"))
