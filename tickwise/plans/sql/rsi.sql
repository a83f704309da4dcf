-- uses _kpi_input_bars
-- uses _kpis
SELECT ticker, date, daily_return, rsi FROM kpis
