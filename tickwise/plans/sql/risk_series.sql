-- uses _kpi_input_bars
-- uses _kpis
SELECT date, rsi, volatility_30d, max_drawdown, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS seq
FROM kpis WHERE ticker = '^QXC'
