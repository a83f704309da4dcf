-- uses _kpi_input_bars
-- uses _kpis
returns AS (
  SELECT ticker, date, daily_return, row_number() OVER (PARTITION BY ticker ORDER BY date) AS i
  FROM kpis WHERE daily_return IS NOT NULL
),
samples AS (
  SELECT *, list_sort(list(daily_return) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 252 PRECEDING AND 1 PRECEDING)) AS past
  FROM returns
),
limits AS (
  SELECT ticker, date, daily_return, past[3] AS value_at_risk, (past[1] + past[2] + past[3]) / 3 AS expected_shortfall
  FROM samples WHERE i > 252
)
SELECT *, daily_return < value_at_risk AS breach,
  avg(CAST(daily_return < value_at_risk AS INT)) OVER (PARTITION BY ticker) AS breach_share
FROM limits
