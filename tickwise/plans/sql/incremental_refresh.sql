-- uses _kpi_input_bars
-- uses _kpis
SELECT * FROM kpis
