-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker,
  min(max_drawdown) AS worst_drawdown,
  arg_min(date, (max_drawdown, date)) FILTER (WHERE max_drawdown IS NOT NULL) AS worst_date
FROM kpis GROUP BY ticker
