WITH bars AS (
  SELECT symbol AS ticker, CAST(feed_ts + INTERVAL 330 MINUTE AS DATE) AS trade_date, fetched_at, batch_file,
         CASE WHEN CAST(close AS VARCHAR) NOT ILIKE '%nan%' THEN close END AS close,
         CASE WHEN CAST(high AS VARCHAR) NOT ILIKE '%nan%' THEN high END AS high,
         CASE WHEN CAST(low AS VARCHAR) NOT ILIKE '%nan%' THEN low END AS low,
         CASE WHEN CAST(prev_close AS VARCHAR) NOT ILIKE '%nan%' AND prev_close <> 0 THEN prev_close END AS prev_close
  FROM feed_bars WHERE series = 'EQ'
),
valid AS (
  SELECT * FROM bars
  WHERE close > 0 AND (high < low) IS NOT TRUE AND (abs(close / prev_close - 1) > 0.5) IS NOT TRUE
),
logged AS (
  SELECT ticker, trade_date, count(*) AS times_logged, list_sort(list(DISTINCT error_type)) AS error_types,
         max(logged_at) AS last_logged_at
  FROM error_log GROUP BY ticker, trade_date
)
SELECT *, CASE
  WHEN EXISTS (SELECT 1 FROM price_facts f JOIN stock_master s USING (stock_id) JOIN trade_calendar d USING (date_id)
               WHERE s.ticker = e.ticker AND d.full_date = e.trade_date) THEN 'loaded'
  WHEN EXISTS (SELECT 1 FROM valid v WHERE v.ticker = e.ticker AND v.trade_date = e.trade_date)
   AND EXISTS (SELECT 1 FROM stock_master s WHERE s.ticker = e.ticker)
   AND EXISTS (SELECT 1 FROM trade_calendar d WHERE d.full_date = e.trade_date) THEN 'repairable'
  ELSE 'open' END AS state
FROM logged e
