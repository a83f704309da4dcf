-- uses _kpi_input_bars
-- uses _kpis
latest AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM kpis
)
SELECT ticker, date, sharpe_ratio,
  CAST(row_number() OVER (ORDER BY sharpe_ratio DESC NULLS LAST, ticker) AS INTEGER) AS rank
FROM latest WHERE rn = 1
