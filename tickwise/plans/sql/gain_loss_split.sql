-- uses _bars
rets AS (
  SELECT ticker, date,
    (close - lag(close) OVER (PARTITION BY ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100 AS daily_return
  FROM bars
)
SELECT ticker, date, daily_return,
  CASE WHEN daily_return > 0 THEN daily_return ELSE 0 END AS gain,
  CASE WHEN daily_return < 0 THEN -daily_return ELSE 0 END AS loss
FROM rets
