WITH daily AS (
  SELECT f.stock_id, d.full_date AS trade_date, f.close, f.high, f.low
  FROM price_facts f JOIN stock_master USING (stock_id) JOIN trade_calendar d USING (date_id)
  WHERE f.close > 0 AND (f.high < f.low) IS NOT TRUE
  QUALIFY row_number() OVER (PARTITION BY f.stock_id, f.date_id ORDER BY f.price_id) = 1
),
compared AS (
  SELECT *, lag(close) OVER (PARTITION BY stock_id ORDER BY trade_date) AS before,
         max(high) OVER past_year AS top, min(low) OVER past_year AS bottom
  FROM daily
  WINDOW past_year AS (PARTITION BY stock_id ORDER BY trade_date
                       RANGE BETWEEN INTERVAL 365 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT trade_date, count(*) AS stocks,
       count(*) FILTER (close > before) AS advancers, count(*) FILTER (close < before) AS decliners,
       count(*) FILTER (close = before) AS unchanged,
       count(*) FILTER (high > top) AS new_highs_52w, count(*) FILTER (low < bottom) AS new_lows_52w
FROM compared GROUP BY trade_date
