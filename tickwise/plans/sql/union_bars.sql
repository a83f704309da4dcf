-- uses _index_rows
SELECT ticker, date, open, high, low, close, volume FROM deliveries
UNION ALL SELECT * FROM index_rows
