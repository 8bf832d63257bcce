WITH s AS (
  SELECT f.stock_id, st.ticker, d.full_date, f.price_id,
         CAST(round(f.close * 10000) AS BIGINT) AS cu, CAST(f.close AS DOUBLE) AS cd
  FROM price_facts f
  JOIN stock_master st ON st.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
  WHERE d.full_date BETWEEN DATE '2025-11-23' AND DATE '2026-12-28' AND f.close IS NOT NULL
),
r AS (
  SELECT *,
         count(*) OVER (PARTITION BY stock_id) - row_number() OVER (PARTITION BY stock_id ORDER BY full_date, price_id) AS age,
         lag(cd) OVER (PARTITION BY stock_id ORDER BY full_date, price_id) AS prev,
         max(cd) OVER (PARTITION BY stock_id ORDER BY full_date, price_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM s
),
per AS (
  SELECT stock_id, any_value(ticker) AS ticker, count(*) AS n,
         max(CASE WHEN age = 0 THEN full_date END) AS as_of,
         max(CASE WHEN age = 0 THEN cu END) AS last_u,
         sum(CASE WHEN age < 20 THEN cu END) AS s20,
         sum(CASE WHEN age < 50 THEN cu END) AS s50,
         sum(CASE WHEN age < 200 THEN cu END) AS s200,
         max(CASE WHEN age = 21 THEN cu END) AS b21,
         max(CASE WHEN age = 63 THEN cu END) AS b63,
         max(CASE WHEN age = 126 THEN cu END) AS b126,
         stddev_samp(CASE WHEN prev <> 0 THEN cd / prev - 1 END) AS vol,
         min(CASE WHEN peak > 0 THEN cd / peak - 1 END) AS mdd
  FROM r GROUP BY stock_id
),
out AS (
  SELECT ticker, as_of, 400 AS lookback_days, CAST(n AS INTEGER) AS data_points,
         CAST(last_u / 10000.0 AS DOUBLE) AS latest_close, last_u,
         CASE WHEN n >= 20 THEN CAST(sign(s20) * ((2 * abs(s20) + 20) // (2 * 20)) / 10000.0 AS DOUBLE) END AS sma_20, CASE WHEN n >= 50 THEN CAST(sign(s50) * ((2 * abs(s50) + 50) // (2 * 50)) / 10000.0 AS DOUBLE) END AS sma_50, CASE WHEN n >= 200 THEN CAST(sign(s200) * ((2 * abs(s200) + 200) // (2 * 200)) / 10000.0 AS DOUBLE) END AS sma_200,
         CASE WHEN n > 21 THEN CASE WHEN b21 = 0 THEN NULL ELSE CAST(sign((last_u - b21) * b21) * ((2 * abs((last_u - b21) * 10000) + abs(b21)) // (2 * abs(b21))) / 100.0 AS DOUBLE) END END AS return_1m_pct,
         CASE WHEN n > 63 THEN CASE WHEN b63 = 0 THEN NULL ELSE CAST(sign((last_u - b63) * b63) * ((2 * abs((last_u - b63) * 10000) + abs(b63)) // (2 * abs(b63))) / 100.0 AS DOUBLE) END END AS return_3m_pct,
         CASE WHEN n > 126 THEN CASE WHEN b126 = 0 THEN NULL ELSE CAST(sign((last_u - b126) * b126) * ((2 * abs((last_u - b126) * 10000) + abs(b126)) // (2 * abs(b126))) / 100.0 AS DOUBLE) END END AS return_6m_pct,
         round(vol * sqrt(252) * 100, 2) AS annualized_volatility_pct,
         round(least(coalesce(mdd, 0.0), 0.0) * 100, 2) + 0.0 AS max_drawdown_pct
  FROM per
)
, final AS (SELECT ticker, as_of, lookback_days, data_points, latest_close, sma_20, sma_50, sma_200,
  CASE WHEN sma_50 IS NULL THEN NULL WHEN latest_close >= sma_50 THEN 'above' ELSE 'below' END AS trend_vs_sma_50,
  return_1m_pct, return_3m_pct, return_6m_pct, annualized_volatility_pct, max_drawdown_pct FROM out)
SELECT ticker, annualized_volatility_pct FROM final
