WITH dated AS (
  SELECT f.price_id, f.stock_id, d.full_date, f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f JOIN trade_calendar d ON d.date_id = f.date_id
  WHERE d.full_date <= DATE '2026-12-28'
),
w AS (
  SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY full_date, price_id) AS up,
            row_number() OVER (PARTITION BY stock_id ORDER BY full_date DESC, price_id DESC) AS down
  FROM dated WHERE full_date >= DATE '2026-11-28'
),
per AS (
  SELECT stock_id, round(avg(volume)) AS avg_vol,
         max(CASE WHEN up = 1 THEN close_u END) AS first_u, max(CASE WHEN down = 1 THEN close_u END) AS last_u
  FROM w GROUP BY stock_id
)
SELECT stock_id, CAST(avg_vol AS BIGINT) AS avg_vol_30d, CASE WHEN first_u = 0 THEN NULL ELSE CAST(sign((last_u - first_u) * first_u) * ((2 * abs((last_u - first_u) * 10000) + abs(first_u)) // (2 * abs(first_u))) / 100.0 AS DOUBLE) END AS return_30d_pct FROM per
