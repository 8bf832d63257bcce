WITH joined AS (
  SELECT f.stock_id, f.date_id, f.close, f.high, f.low, d.full_date
  FROM price_facts f LEFT JOIN trade_calendar d ON d.date_id = f.date_id
),
facts AS (
  SELECT max(full_date) AS latest, count(*) AS n,
         count_if(coalesce(close <= 0 OR high < low, FALSE)) AS bad
  FROM joined
),
dups AS (
  SELECT count(*) AS g FROM (SELECT stock_id, date_id FROM price_facts GROUP BY ALL HAVING count(*) > 1)
),
missing AS (
  SELECT coalesce(list_sort(list(ticker)), []) AS m FROM stock_master s
  WHERE s.is_active AND NOT EXISTS (SELECT 1 FROM price_facts f WHERE f.stock_id = s.stock_id)
),
errs AS (SELECT count(*) AS e FROM error_log),
v AS (
  SELECT latest, n, bad, g, m, len(m) AS k, e, date_diff('day', latest, DATE '2026-12-28') AS s
  FROM facts, dups, missing, errs
)
SELECT 1 AS position, 'freshness' AS name,
       CASE WHEN latest IS NULL OR s > 5 THEN 'FAIL' ELSE 'PASS' END AS status,
       CASE WHEN latest IS NULL THEN 'warehouse has no fact data'
            WHEN s > 5 THEN printf('latest trade date %s is %d days old (> 5)', strftime(latest, '%Y-%m-%d'), s)
            ELSE printf('latest trade date %s (%dd old)', strftime(latest, '%Y-%m-%d'), s) END AS detail,
       CASE WHEN latest IS NULL THEN MAP {'latest': NULL::VARCHAR}
            ELSE MAP {'latest': strftime(latest, '%Y-%m-%d'), 'staleness_days': CAST(s AS VARCHAR)} END AS metrics
FROM v
UNION ALL
SELECT 2, 'row_volume', CASE WHEN n < 100 THEN 'FAIL' ELSE 'PASS' END,
       CASE WHEN n < 100 THEN printf('only %d fact rows (< floor 100) — warehouse may be empty or truncated', n)
            ELSE printf('%d fact rows', n) END,
       MAP {'total_rows': CAST(n AS VARCHAR), 'min_rows': '100'}
FROM v
UNION ALL
SELECT 3, 'completeness', CASE WHEN k > 0 THEN 'FAIL' ELSE 'PASS' END,
       CASE WHEN k > 0 THEN printf('%d active stock(s) have no fact rows: ', k)
                            || array_to_string(list_slice(m, 1, 10), ', ') || CASE WHEN k > 10 THEN ' …' ELSE '' END
            ELSE 'every active stock has fact rows' END,
       CASE WHEN k > 0 THEN MAP {'missing_count': CAST(k AS VARCHAR), 'missing': CAST(to_json(m) AS VARCHAR)}
            ELSE MAP {'missing_count': '0'} END
FROM v
UNION ALL
SELECT 4, 'duplicates', CASE WHEN g > 0 THEN 'FAIL' ELSE 'PASS' END,
       CASE WHEN g > 0 THEN printf('%d duplicate (stock_id, date_id) group(s) — the UNIQUE constraint may have been dropped', g)
            ELSE 'no duplicate (stock_id, date_id) rows' END,
       MAP {'duplicate_groups': CAST(g AS VARCHAR)}
FROM v
UNION ALL
SELECT 5, 'price_sanity', CASE WHEN bad > 0 THEN 'FAIL' ELSE 'PASS' END,
       CASE WHEN bad > 0 THEN printf('%d row(s) with non-positive close or high < low', bad)
            ELSE 'all prices positive and high >= low' END,
       MAP {'bad_rows': CAST(bad AS VARCHAR)}
FROM v
UNION ALL
SELECT 6, 'error_rate', CASE WHEN e > 100 THEN 'WARN' ELSE 'PASS' END,
       CASE WHEN e > 100 THEN printf('error_log has %d rows (> 100)', e) ELSE printf('error_log has %d rows', e) END,
       MAP {'error_log_rows': CAST(e AS VARCHAR), 'warn_threshold': '100'}
FROM v
