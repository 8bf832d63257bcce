"""Jobs: each takes a session and a folder of warehouse tables and returns a DataFrame.

``tables_dir`` holds one ``<name>.parquet`` per table (``feed_bars``,
``stock_master``, ``watchlist``, ``trade_calendar``, ``price_facts``,
``error_log``, ``run_ledger``). Read-only jobs read it directly; jobs that
write take a ``warehouse_root`` where new table versions go, seeded from
``tables_dir`` (a fresh folder under ``spark.checkpoint.dir`` when omitted).
"""
