kpi_returns AS (
  SELECT *,
    (close - lag(close) OVER (PARTITION BY ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100 AS daily_return
  FROM kpi_base
),
kpi_frames AS (
  SELECT *,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS ma7,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma30,
    stddev_samp(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS volatility_30d,
    avg(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30d,
    max(close) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak,
    avg(CASE WHEN daily_return > 0 THEN daily_return ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS g,
    avg(CASE WHEN daily_return < 0 THEN -daily_return ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS l
  FROM kpi_returns
),
kpis AS (
  SELECT ticker, date, open, high, low, close, volume, daily_return, ma7, ma30, volatility_30d,
    (mean_30d - 0.02 / 252) / NULLIF(volatility_30d, 0) AS sharpe_ratio,
    (close - peak) / NULLIF(peak, 0) * 100 AS max_drawdown,
    CASE WHEN l = 0 THEN 100.0 WHEN g = 0 THEN 0.0 ELSE 100 - 100 / (1 + g / l) END AS rsi
  FROM kpi_frames
)
