-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker, date, rsi,
  CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
FROM kpis
