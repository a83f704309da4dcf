-- uses _kpi_input_bars
-- uses _kpis
latest AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date DESC) AS rn FROM kpis
),
zoned AS (
  SELECT ticker, date, rsi,
    CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
  FROM latest WHERE rn = 1
)
SELECT * FROM zoned WHERE zone IN ('overbought', 'oversold')
