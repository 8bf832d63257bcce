WITH star AS (
  SELECT f.price_id, f.stock_id, s.ticker, s.company_name, s.sector, d.full_date, d.year, d.week_number,
         f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f
  JOIN stock_master s ON s.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
)
SELECT sector, CAST(year AS INTEGER) AS year, CAST(week_number AS INTEGER) AS week_number,
       CAST(round(avg(CASE WHEN open IS NOT NULL AND open <> 0
                           THEN CAST(close - open AS DOUBLE) / CAST(open AS DOUBLE) * 100 END), 2) AS DOUBLE)
         AS avg_daily_return_pct,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(count(DISTINCT stock_id) AS BIGINT) AS stocks_in_sector
FROM star
GROUP BY sector, year, week_number
