-- uses _index_rows
refreshes AS (
  SELECT CAST(d AS DATE) AS as_of FROM generate_series(DATE '2025-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) t(d)
),
copies AS (
  SELECT r.as_of, b.ticker, b.date, b.close
  FROM refreshes r JOIN bars_and_index b
    ON b.date >= r.as_of - INTERVAL 730 DAY AND b.date < r.as_of
  WHERE b.ticker IN (SELECT ticker FROM watchlist)
),
rets AS (
  SELECT *,
    (close - lag(close) OVER (PARTITION BY as_of, ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY as_of, ticker ORDER BY date), 0) * 100 AS daily_return
  FROM copies
),
frames AS (
  SELECT *,
    stddev_samp(daily_return) OVER (PARTITION BY as_of, ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
    avg(daily_return) OVER (PARTITION BY as_of, ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30d,
    max(close) OVER (PARTITION BY as_of, ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
    row_number() OVER (PARTITION BY as_of, ticker ORDER BY date DESC) AS rn
  FROM rets
)
SELECT as_of, ticker, date, close, daily_return,
  (mean_30d - 0.02 / 252) / NULLIF(volatility_30d, 0) AS sharpe_ratio,
  volatility_30d,
  (close - peak) / NULLIF(peak, 0) * 100 AS max_drawdown
FROM frames WHERE rn = 1
