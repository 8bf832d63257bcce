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
w30 AS (
  SELECT stock_id, CAST(round(avg(volume)) AS BIGINT) AS avg_vol_30d,
         max(CASE WHEN up = 1 THEN close_u END) AS first_u, max(CASE WHEN down = 1 THEN close_u END) AS last_u
  FROM w GROUP BY stock_id
),
w52 AS (SELECT stock_id, max(high) AS high_52w, min(low) AS low_52w FROM dated WHERE full_date >= DATE '2025-12-28' GROUP BY stock_id),
latest AS (
  SELECT stock_id, full_date AS latest_date, close AS latest_close, vwap AS latest_vwap, volume AS latest_volume
  FROM (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY full_date DESC, price_id DESC) AS rn FROM dated)
  WHERE rn = 1
),
snapshot AS (
  SELECT s.ticker, s.company_name, s.sector, l.latest_date, l.latest_close, l.latest_vwap, l.latest_volume,
         r.high_52w, r.low_52w, w30.avg_vol_30d, CASE WHEN w30.first_u = 0 THEN NULL ELSE CAST(sign((w30.last_u - w30.first_u) * w30.first_u) * ((2 * abs((w30.last_u - w30.first_u) * 10000) + abs(w30.first_u)) // (2 * abs(w30.first_u))) / 100.0 AS DOUBLE) END AS return_30d_pct
  FROM stock_master s
  LEFT JOIN latest l ON l.stock_id = s.stock_id
  LEFT JOIN w52 r ON r.stock_id = s.stock_id
  LEFT JOIN w30 ON w30.stock_id = s.stock_id
)
SELECT ticker, company_name, sector, latest_date, latest_close, latest_vwap, latest_volume, high_52w, low_52w, return_30d_pct
FROM snapshot WHERE ticker IN (SELECT upper(symbol) FROM watchlist)
