WITH dated AS (
  SELECT f.price_id, f.stock_id, d.full_date, f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f JOIN trade_calendar d ON d.date_id = f.date_id
  WHERE d.full_date <= DATE '2026-12-28'
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY stock_id ORDER BY full_date DESC, price_id DESC) AS rn FROM dated)
SELECT stock_id, full_date AS latest_date, close AS latest_close, vwap AS latest_vwap, volume AS latest_volume
FROM ranked WHERE rn = 1
