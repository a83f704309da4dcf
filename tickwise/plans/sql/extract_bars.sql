-- uses _raw_bars
SELECT ticker, date, open, high, low, close, volume FROM raw_bars
