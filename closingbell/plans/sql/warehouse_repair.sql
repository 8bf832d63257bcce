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
latest AS (
  SELECT ticker, trade_date, CAST(close AS DECIMAL(12, 4)) AS new_close FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, batch_file DESC, close DESC) = 1
),
judged AS (
  SELECT f.price_id, f.close AS old_close, l.new_close, coalesce(f.close <= 0 OR f.high < f.low, false) AS bad,
         CASE WHEN s.stock_id IS NULL OR d.date_id IS NULL THEN 'orphan'
              WHEN EXISTS (SELECT 1 FROM price_facts g WHERE g.stock_id = f.stock_id AND g.date_id = f.date_id AND g.price_id < f.price_id) THEN 'duplicate'
              WHEN l.new_close <> f.close OR (bad AND l.new_close IS NOT NULL) THEN 'restated'
              WHEN bad THEN 'invalid' END AS action
  FROM price_facts f
  LEFT JOIN stock_master s USING (stock_id)
  LEFT JOIN trade_calendar d USING (date_id)
  LEFT JOIN latest l ON l.ticker = s.ticker AND l.trade_date = d.full_date
)
SELECT price_id, action, old_close, CASE WHEN action = 'restated' THEN new_close END AS new_close
FROM judged WHERE action IS NOT NULL
