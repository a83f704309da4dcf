-- uses _kpi_input_raw
-- uses _kpis
SELECT * FROM kpis
