-- uses _kpi_input_raw
-- uses _kpis
SELECT * FROM kpis WHERE ticker = '^QXC' ORDER BY date
