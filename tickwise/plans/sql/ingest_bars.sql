-- uses _bars
SELECT ticker, date, open, high, low, close, volume FROM deliveries
