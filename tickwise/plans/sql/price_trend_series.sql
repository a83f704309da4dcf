-- uses _kpi_input_bars
-- uses _kpis
SELECT date, close, ma7, ma30, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS seq
FROM kpis WHERE ticker = '^QXC'
