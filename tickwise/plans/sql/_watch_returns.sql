-- uses _bars
watch_returns AS (
  SELECT b.ticker, b.date,
    (b.close - lag(b.close) OVER (PARTITION BY b.ticker ORDER BY b.date))
      / NULLIF(lag(b.close) OVER (PARTITION BY b.ticker ORDER BY b.date), 0) * 100 AS daily_return
  FROM bars b WHERE b.ticker IN (SELECT ticker FROM watchlist)
),
watch_dates AS (SELECT DISTINCT date FROM watch_returns),
watch_grid AS (
  SELECT d.date, w.ticker, coalesce(r.daily_return, 0) AS r, r.ticker IS NOT NULL AS present
  FROM watch_dates d CROSS JOIN watchlist w
  LEFT JOIN watch_returns r ON r.date = d.date AND r.ticker = w.ticker
),
watch_pairs AS (
  SELECT a.ticker AS ticker1, b.ticker AS ticker2
  FROM watchlist a JOIN watchlist b ON (a.position, a.ticker) < (b.position, b.ticker)
),
watch_corr AS (
  SELECT p.ticker1, p.ticker2,
    CASE WHEN var_pop(x.r) > 1e-18 AND var_pop(y.r) > 1e-18 THEN corr(x.r, y.r) END AS correlation
  FROM watch_pairs p
  JOIN watch_grid x ON x.ticker = p.ticker1
  JOIN watch_grid y ON y.ticker = p.ticker2 AND y.date = x.date
  GROUP BY p.ticker1, p.ticker2
)
