-- uses _index_rows
inside AS (
  SELECT * FROM bars_and_index
  WHERE date >= DATE '2026-01-01' - INTERVAL 730 DAY AND date < DATE '2026-01-01'
)
SELECT w.ticker, w.position, count(i.date) AS bars, min(i.date) AS first_date, max(i.date) AS last_date
FROM watchlist w LEFT JOIN inside i ON i.ticker = w.ticker
GROUP BY w.ticker, w.position
