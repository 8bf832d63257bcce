WITH star AS (
  SELECT f.price_id, f.stock_id, s.ticker, s.company_name, s.sector, d.full_date, d.year, d.week_number,
         f.open, f.high, f.low, f.close, f.vwap, f.volume,
         CAST(round(f.close * 10000) AS BIGINT) AS close_u
  FROM price_facts f
  JOIN stock_master s ON s.stock_id = f.stock_id
  JOIN trade_calendar d ON d.date_id = f.date_id
)
SELECT price_id, ticker, company_name, sector, full_date AS trade_date, year, week_number,
       open, high, low, close, vwap, volume FROM star
