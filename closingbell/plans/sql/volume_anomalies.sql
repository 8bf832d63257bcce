WITH star AS (
  SELECT f.price_id, f.stock_id, s.ticker, s.company_name, s.sector, d.full_date, d.year, d.week_number,
         f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f
  JOIN stock_master s ON s.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
),
base AS (
  SELECT stock_id, avg(volume) AS m, stddev_samp(volume) AS s
  FROM star WHERE full_date BETWEEN DATE '2026-11-28' AND DATE '2026-12-28'
  GROUP BY stock_id
)
SELECT f.price_id, f.ticker, f.company_name, f.full_date, f.volume,
       CAST(round(b.m) AS BIGINT) AS avg_vol_30d,
       CAST(round((f.volume - b.m) / NULLIF(b.s, 0), 2) AS DOUBLE) AS z_score
FROM star f JOIN base b ON b.stock_id = f.stock_id
WHERE f.full_date <= DATE '2026-12-28' AND f.volume > b.m + 2 * b.s
