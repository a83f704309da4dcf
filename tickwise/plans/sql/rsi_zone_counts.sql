-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker,
  count(*) FILTER (WHERE rsi > 70) AS overbought,
  count(*) FILTER (WHERE rsi >= 30 AND rsi <= 70) AS neutral,
  count(*) FILTER (WHERE rsi < 30) AS oversold
FROM kpis GROUP BY ticker
