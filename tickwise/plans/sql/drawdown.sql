-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker, date, close, max_drawdown FROM kpis
