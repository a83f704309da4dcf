-- uses _bars
rets AS (
  SELECT ticker, date,
    (close - lag(close) OVER (PARTITION BY ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100 AS daily_return
  FROM bars
),
joined AS (
  SELECT t.ticker, t.date, t.daily_return, b.daily_return AS rb,
    t.daily_return IS NOT NULL AND b.daily_return IS NOT NULL AS both_present
  FROM rets t LEFT JOIN rets b ON b.ticker = '^QXC' AND b.date = t.date
  WHERE t.ticker <> '^QXC'
),
framed AS (
  SELECT ticker, date, daily_return,
    covar_samp(CASE WHEN both_present THEN daily_return END, CASE WHEN both_present THEN rb END)
      OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS cov,
    var_samp(CASE WHEN both_present THEN rb END)
      OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS var
  FROM joined
)
SELECT ticker, date, daily_return, cov / NULLIF(var, 0) AS beta FROM framed
