SELECT run_id, status, rows_inserted FROM run_ledger ORDER BY run_id DESC LIMIT 1
