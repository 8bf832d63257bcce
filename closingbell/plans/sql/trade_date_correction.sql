SELECT symbol, feed_ts, CAST(feed_ts + INTERVAL 330 MINUTE AS DATE) AS trade_date FROM feed_bars
