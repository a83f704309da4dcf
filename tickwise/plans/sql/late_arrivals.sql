-- uses _bars
firsts AS (
  SELECT ticker, date, min(landed_at) AS first_landed FROM deliveries GROUP BY ticker, date
),
lags AS (
  SELECT ticker, date, date_diff('day', date, CAST(timezone('UTC', first_landed) AS DATE)) AS lag FROM firsts
)
SELECT ticker, count(*) AS bars, count(*) FILTER (WHERE lag > 3) AS late_bars,
  CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY ticker
