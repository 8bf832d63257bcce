SELECT 'stock_master' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM stock_master
UNION ALL SELECT 'trade_calendar', CAST(count(*) AS BIGINT) FROM trade_calendar
UNION ALL SELECT 'price_facts', CAST(count(*) AS BIGINT) FROM price_facts
UNION ALL SELECT 'error_log', CAST(count(*) AS BIGINT) FROM error_log
UNION ALL SELECT 'run_ledger', CAST(count(*) AS BIGINT) FROM run_ledger
