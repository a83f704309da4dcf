-- uses _bars
kpi_base AS (
  SELECT ticker, date, open, high, low, close, volume FROM bars
)
