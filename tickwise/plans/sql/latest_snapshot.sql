-- uses _kpi_input_bars
-- uses _kpis
latest AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM kpis
)
SELECT ticker, date, close, daily_return, sharpe_ratio, volatility_30d, max_drawdown
FROM latest WHERE rn = 1
