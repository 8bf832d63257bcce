WITH days AS (
  SELECT CAST(d AS DATE) AS full_date FROM range(DATE '2015-07-01', DATE '2028-01-01', INTERVAL 1 DAY) t(d)
)
SELECT date_id, full_date, day_of_week, week_number, month, quarter, year, is_weekend, is_holiday FROM trade_calendar
UNION ALL
SELECT CAST(strftime(full_date, '%Y%m%d') AS BIGINT), full_date, strftime(full_date, '%A'),
       CAST(weekofyear(full_date) AS INTEGER), CAST(month(full_date) AS INTEGER), CAST(quarter(full_date) AS INTEGER),
       CAST(year(full_date) AS INTEGER), dayofweek(full_date) IN (0, 6), FALSE
FROM days WHERE full_date NOT IN (SELECT full_date FROM trade_calendar)
