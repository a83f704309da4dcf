-- uses _raw_bars
-- uses _watch_returns
raw_returns AS (
  SELECT ticker, date,
    (close - lag(close) OVER (PARTITION BY ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100 AS daily_return
  FROM raw_bars
),
raw_dates AS (SELECT DISTINCT date FROM raw_returns),
raw_grid AS (
  SELECT d.date, w.ticker, coalesce(r.daily_return, 0) AS r
  FROM raw_dates d CROSS JOIN watchlist w
  LEFT JOIN raw_returns r ON r.date = d.date AND r.ticker = w.ticker
)
SELECT p.ticker1, p.ticker2,
  CASE WHEN var_pop(x.r) > 1e-18 AND var_pop(y.r) > 1e-18 THEN corr(x.r, y.r) END AS correlation
FROM watch_pairs p
JOIN raw_grid x ON x.ticker = p.ticker1
JOIN raw_grid y ON y.ticker = p.ticker2 AND y.date = x.date
GROUP BY p.ticker1, p.ticker2
