WITH accepted AS (
  SELECT * FROM watchlist WHERE list_version NOT IN (
    SELECT list_version FROM watchlist GROUP BY list_version, symbol HAVING count(*) > 1)
),
edits AS (SELECT list_version, min(edited_at) AS valid_from FROM watchlist GROUP BY list_version),
begins AS (
  SELECT a.* FROM accepted a
  LEFT JOIN accepted b ON b.symbol = a.symbol AND b.list_version = (
    SELECT max(list_version) FROM accepted c WHERE c.symbol = a.symbol AND c.list_version < a.list_version)
  WHERE b.symbol IS NULL OR a.company_name IS DISTINCT FROM b.company_name OR a.sector IS DISTINCT FROM b.sector
),
periods AS (
  SELECT symbol AS ticker, list_version, company_name, sector, valid_from,
         lead(valid_from) OVER (PARTITION BY symbol ORDER BY list_version) AS valid_to
  FROM begins JOIN edits USING (list_version)
),
priced AS (
  SELECT ticker, full_date FROM price_facts JOIN stock_master USING (stock_id) JOIN trade_calendar USING (date_id)
)
SELECT p.*, (SELECT count(*) FROM priced f WHERE f.ticker = p.ticker AND f.full_date >= CAST(p.valid_from AS DATE)
             AND (p.valid_to IS NULL OR f.full_date < CAST(p.valid_to AS DATE))) AS facts
FROM periods p
