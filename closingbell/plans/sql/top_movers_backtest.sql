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
closes AS (
  SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS month, close FROM valid
  WHERE ticker IN (SELECT ticker FROM stock_master)
  QUALIFY row_number() OVER (PARTITION BY ticker, date_trunc('month', trade_date)
                             ORDER BY trade_date DESC, fetched_at DESC, batch_file DESC, close DESC) = 1
),
ranked AS (
  SELECT CAST(b.month + INTERVAL 1 MONTH AS DATE) AS month, coalesce((c.close / b.close - 1) * 100, 0) AS earned,
         row_number() OVER (PARTITION BY b.month ORDER BY b.close / a.close DESC, ticker) AS place
  FROM closes b
  JOIN closes a USING (ticker)
  LEFT JOIN closes c ON c.ticker = b.ticker AND c.month = b.month + INTERVAL 1 MONTH
  WHERE a.month = b.month - INTERVAL 1 MONTH
)
SELECT month, count(*) AS ranked, count(*) FILTER (place <= 10) AS held,
       avg(earned) FILTER (place <= 10) AS return_pct, avg(earned) AS universe_return_pct
FROM ranked WHERE month <= DATE '2026-12-01' GROUP BY month
