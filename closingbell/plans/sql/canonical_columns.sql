SELECT symbol AS ticker, feed_ts AS date, open, high, low, close, prev_close, vwap, volume FROM feed_bars
