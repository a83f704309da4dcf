-- uses _bars
SELECT ticker, date, open, high, low, close, volume FROM bars
WHERE date >= DATE '2026-01-01' - INTERVAL 730 DAY AND date < DATE '2026-01-01'
