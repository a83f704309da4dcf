-- uses _bars
months AS (
  SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, arg_max(close, date) FILTER (WHERE close IS NOT NULL) AS close
  FROM bars GROUP BY ALL HAVING close > 0
),
ranked AS (
  SELECT m.month, ticker, 100 * (b.close / a.close - 1) AS momentum, coalesce(100 * (c.close / b.close - 1), 0) AS earned,
    row_number() OVER (PARTITION BY m.month ORDER BY 100 * (b.close / a.close - 1) DESC, ticker) - 1 AS place,
    count(*) OVER (PARTITION BY m.month) AS n
  FROM (SELECT DISTINCT month FROM months) m
  JOIN months b ON b.month = m.month - INTERVAL 1 MONTH
  JOIN months a USING (ticker)
  LEFT JOIN months c ON c.month = m.month AND c.ticker = b.ticker
  WHERE a.month = m.month - INTERVAL 13 MONTH
),
deciles AS (
  SELECT month, CAST(1 + 10 * place // n AS INT) AS decile, count(*) AS tickers, avg(momentum) AS mean_momentum, avg(earned) AS mean_return
  FROM ranked GROUP BY ALL
)
SELECT *, 100 * product(1 + mean_return / 100) OVER (PARTITION BY decile ORDER BY month) AS level FROM deciles
