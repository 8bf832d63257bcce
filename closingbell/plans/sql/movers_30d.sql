WITH star AS (
  SELECT f.price_id, f.stock_id, s.ticker, s.company_name, s.sector, d.full_date, d.year, d.week_number,
         f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f
  JOIN stock_master s ON s.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY full_date, price_id) AS up,
            row_number() OVER (PARTITION BY stock_id ORDER BY full_date DESC, price_id DESC) AS down
  FROM star WHERE full_date BETWEEN DATE '2026-11-28' AND DATE '2026-12-28'
),
per AS (
  SELECT stock_id, any_value(ticker) AS ticker, any_value(company_name) AS company_name, any_value(sector) AS sector,
         max(CASE WHEN up = 1 THEN close END) AS close_30d_ago, max(CASE WHEN down = 1 THEN close END) AS close_today,
         max(CASE WHEN up = 1 THEN close_u END) AS first_u, max(CASE WHEN down = 1 THEN close_u END) AS last_u
  FROM w GROUP BY stock_id
)
SELECT ticker, company_name, sector, close_30d_ago, close_today, CASE WHEN first_u = 0 THEN NULL ELSE CAST(sign((last_u - first_u) * first_u) * ((2 * abs((last_u - first_u) * 10000) + abs(first_u)) // (2 * abs(first_u))) / 100.0 AS DOUBLE) END AS return_30d_pct FROM per
