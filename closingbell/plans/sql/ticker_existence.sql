SELECT w.symbol,
       EXISTS (SELECT 1 FROM stock_master s WHERE s.ticker = upper(w.symbol)) AS known,
       EXISTS (SELECT 1 FROM stock_master s WHERE s.ticker = w.symbol) AS exact
FROM (SELECT DISTINCT symbol FROM watchlist) w
