-- uses _bars
SELECT ticker, date, open, high, low, close, volume FROM bars
WHERE ticker IN (SELECT ticker FROM watchlist)
