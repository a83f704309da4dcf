-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker, date, close, daily_return FROM kpis
