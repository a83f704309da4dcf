-- uses _kpi_input_raw
-- uses _kpis
days AS (
  SELECT date, count(*) AS tickers, avg(daily_return) AS daily_return
  FROM kpis WHERE daily_return IS NOT NULL GROUP BY date
),
levels AS (
  SELECT *, 100 * product(1 + daily_return / 100) OVER (ORDER BY date) AS level,
    stddev_samp(daily_return) OVER last30 AS volatility_30d, avg(daily_return) OVER last30 AS mean_return
  FROM days WINDOW last30 AS (ORDER BY date ROWS 29 PRECEDING)
),
peaks AS (SELECT *, greatest(100, max(level) OVER (ORDER BY date)) AS peak FROM levels)
SELECT date, tickers, daily_return, level, volatility_30d,
  (mean_return - 0.02 / 252) / nullif(volatility_30d, 0) AS sharpe_ratio,
  100 * (level - peak) / peak AS max_drawdown
FROM peaks
