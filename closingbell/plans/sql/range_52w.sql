WITH dated AS (
  SELECT f.price_id, f.stock_id, d.full_date, f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f JOIN trade_calendar d ON d.date_id = f.date_id
  WHERE d.full_date <= DATE '2026-12-28'
)
SELECT stock_id, max(high) AS high_52w, min(low) AS low_52w
FROM dated WHERE full_date >= DATE '2025-12-28'
GROUP BY stock_id
