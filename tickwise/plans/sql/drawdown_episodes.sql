-- uses _kpi_input_bars
-- uses _kpis
kept AS (
  SELECT ticker, date, max_drawdown FROM kpis WHERE max_drawdown IS NOT NULL
),
flagged AS (
  SELECT *,
    sum(CASE WHEN max_drawdown >= 0 THEN 1 ELSE 0 END) OVER (PARTITION BY ticker ORDER BY date) AS run
  FROM kept
),
episodes AS (
  SELECT ticker, run,
    min(date) FILTER (WHERE max_drawdown < 0) AS start_date,
    arg_min(date, (max_drawdown, date)) FILTER (WHERE max_drawdown < 0) AS trough_date,
    min(max_drawdown) FILTER (WHERE max_drawdown < 0) AS trough_drawdown
  FROM flagged GROUP BY ticker, run
),
recoveries AS (
  SELECT ticker, run, min(date) AS peak_date FROM flagged WHERE max_drawdown >= 0 GROUP BY ticker, run
)
SELECT e.ticker, e.start_date, e.trough_date, e.trough_drawdown, r.peak_date AS end_date
FROM episodes e LEFT JOIN recoveries r ON r.ticker = e.ticker AND r.run = e.run + 1
WHERE e.start_date IS NOT NULL
