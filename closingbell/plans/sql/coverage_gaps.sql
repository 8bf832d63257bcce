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
facts AS (
  SELECT DISTINCT stock_id, ticker, full_date AS day
  FROM price_facts JOIN stock_master USING (stock_id) JOIN trade_calendar USING (date_id)
),
sessions AS (
  SELECT full_date AS day FROM trade_calendar
  WHERE full_date IN (SELECT trade_date FROM valid) OR full_date IN (SELECT day FROM facts)
),
spans AS (SELECT stock_id, ticker, min(day) AS first_day, max(day) AS last_day FROM facts GROUP BY ALL),
expected AS (
  SELECT stock_id, ticker, day, row_number() OVER (PARTITION BY stock_id ORDER BY day) AS place
  FROM spans JOIN sessions ON day BETWEEN first_day AND last_day
),
missing AS (
  SELECT *, place - row_number() OVER (PARTITION BY stock_id ORDER BY day) AS run
  FROM expected ANTI JOIN facts USING (stock_id, day)
)
SELECT stock_id, ticker, min(day) AS first_missing, max(day) AS last_missing, count(*) AS sessions,
       count(*) FILTER ((ticker, day) IN (SELECT (ticker, trade_date) FROM valid)) AS fillable
FROM missing GROUP BY stock_id, ticker, run
