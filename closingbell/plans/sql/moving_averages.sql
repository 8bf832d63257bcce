WITH star AS (
  SELECT f.price_id, f.stock_id, s.ticker, s.company_name, s.sector, d.full_date, d.year, d.week_number,
         f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f
  JOIN stock_master s ON s.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
),
w AS (
  SELECT *, count(*) OVER w7 AS n7, sum(close_u) OVER w7 AS s7, count(*) OVER w30 AS n30, sum(close_u) OVER w30 AS s30
  FROM star WHERE full_date BETWEEN DATE '2026-01-01' AND DATE '2026-12-28'
  WINDOW w7 AS (PARTITION BY stock_id ORDER BY full_date, price_id ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
         w30 AS (PARTITION BY stock_id ORDER BY full_date, price_id ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
)
SELECT price_id, ticker, full_date AS trade_date, open, high, low, close, vwap, volume,
       CAST(sign(s7) * ((2 * abs(s7) + n7 * 100) // (2 * n7 * 100)) / 100.0 AS DOUBLE) AS ma_7d,
       CAST(sign(s30) * ((2 * abs(s30) + n30 * 100) // (2 * n30 * 100)) / 100.0 AS DOUBLE) AS ma_30d
FROM w
