-- uses _kpi_input_bars
-- uses _kpis
zoned AS (
  SELECT ticker, date, rsi,
    CASE WHEN rsi > 70 THEN 'overbought' WHEN rsi < 30 THEN 'oversold' ELSE 'neutral' END AS zone
  FROM kpis
),
prev AS (
  SELECT *, lag(zone) OVER (PARTITION BY ticker ORDER BY date) AS previous_zone FROM zoned
)
SELECT ticker, date, rsi, zone, previous_zone FROM prev
WHERE previous_zone IS NOT NULL AND zone <> previous_zone
