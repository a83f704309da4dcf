-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker, date, close, ma7, ma30 FROM kpis
