-- uses _bars
periods AS (
  SELECT *, 'week' AS period, CAST(date_trunc('week', date) AS DATE) AS period_start FROM bars
  UNION ALL
  SELECT *, 'month' AS period, CAST(date_trunc('month', date) AS DATE) AS period_start FROM bars
),
grouped AS (
  SELECT ticker, period, period_start,
    arg_min(open, date) FILTER (WHERE open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close,
    CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bars
  FROM periods GROUP BY ALL
)
SELECT *, 100 * (close - c) / nullif(c, 0) AS period_return
FROM (SELECT *, lag(close) OVER (PARTITION BY ticker, period ORDER BY period_start) AS c FROM grouped)
