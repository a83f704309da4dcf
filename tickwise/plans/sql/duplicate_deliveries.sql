WITH copies AS (
  SELECT symbol, bar_date, open, high, low, close, volume, source_file, landed_at, count(*) AS n
  FROM bar_feed GROUP BY ALL
)
SELECT source_file, sum(n) AS rows, count(*) AS distinct_rows
FROM copies GROUP BY source_file HAVING max(n) > 1
