-- uses _kpi_input_bars
-- uses _kpis
dirs AS (
  SELECT ticker, date, ma7, ma30,
    CASE WHEN ma7 > ma30 THEN 'up' WHEN ma7 < ma30 THEN 'down' END AS direction
  FROM kpis
),
prev AS (
  SELECT *, last_value(direction IGNORE NULLS) OVER (
    PARTITION BY ticker ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_direction
  FROM dirs
)
SELECT ticker, date, direction, ma7, ma30 FROM prev
WHERE direction IS NOT NULL AND prev_direction IS NOT NULL AND direction <> prev_direction
