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
  SELECT ticker, trade_date, CAST(close AS DECIMAL(12, 4)) AS landed_close FROM valid
  QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, batch_file DESC, close DESC) = 1
)
SELECT f.price_id, s.ticker, d.full_date AS trade_date, f.close AS stored_close, l.landed_close,
       CASE WHEN l.ticker IS NULL THEN 'unsourced' ELSE 'restated' END AS finding
FROM price_facts f
LEFT JOIN stock_master s USING (stock_id)
LEFT JOIN trade_calendar d USING (date_id)
LEFT JOIN latest l ON l.ticker = s.ticker AND l.trade_date = d.full_date
WHERE l.ticker IS NULL OR l.landed_close <> f.close
