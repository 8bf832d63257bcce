WITH bars AS (
  SELECT symbol AS ticker, CAST(feed_ts + INTERVAL 330 MINUTE AS DATE) AS trade_date,
         open, high, low, close, prev_close, vwap, volume, batch_file, fetched_at,
         CASE WHEN CAST(open AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE open END AS o,
         CASE WHEN CAST(high AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE high END AS h,
         CASE WHEN CAST(low AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE low END AS l,
         CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS c,
         CASE WHEN CAST(prev_close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE prev_close END AS pc,
         CASE WHEN CAST(vwap AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE vwap END AS vw
  FROM feed_bars WHERE series = 'EQ'
),
tagged AS (
  SELECT *, CASE WHEN c IS NULL THEN 'NULL_CLOSE'
                 WHEN c <= 0 THEN 'INVALID_PRICE'
                 WHEN h < l THEN 'OHLC_INVALID'
                 WHEN pc IS NOT NULL AND pc <> 0 AND abs(c / pc - 1) > 0.5 THEN 'PRICE_ANOMALY'
            END AS error_type
  FROM bars
)
SELECT s.stock_id, d.date_id,
       CAST(t.o AS DECIMAL(12,4)) AS open, CAST(t.h AS DECIMAL(12,4)) AS high,
       CAST(t.l AS DECIMAL(12,4)) AS low, CAST(t.c AS DECIMAL(12,4)) AS close,
       CAST(t.vw AS DECIMAL(12,4)) AS vwap, t.volume
FROM tagged t
JOIN stock_master s ON s.ticker = t.ticker
JOIN trade_calendar d ON d.full_date = t.trade_date
WHERE t.error_type IS NULL
