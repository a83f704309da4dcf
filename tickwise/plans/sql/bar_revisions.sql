-- uses _bars
per_file AS (SELECT DISTINCT ticker, date, landed_at, source_file, close FROM deliveries),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, date ORDER BY landed_at, source_file) AS k
  FROM per_file
),
grouped AS (
  SELECT ticker, date,
    count(DISTINCT source_file) AS deliveries,
    count(DISTINCT close) + max(CASE WHEN close IS NULL THEN 1 ELSE 0 END) AS n_values,
    max(CASE WHEN k = 1 THEN close END) AS first_close
  FROM ordered GROUP BY ticker, date
)
SELECT g.ticker, g.date, g.deliveries, g.first_close, b.close AS latest_close
FROM grouped g JOIN bars b ON b.ticker = g.ticker AND b.date = g.date
WHERE g.n_values > 1
