-- uses _bars
rets AS (
  SELECT ticker, date,
    coalesce((close - lag(close) OVER (PARTITION BY ticker ORDER BY date))
      / NULLIF(lag(close) OVER (PARTITION BY ticker ORDER BY date), 0) * 100, 0) AS r
  FROM bars
),
bench AS (SELECT date, r FROM rets WHERE ticker = '^QXC'),
others AS (SELECT DISTINCT ticker FROM rets WHERE ticker <> '^QXC'),
grid AS (
  SELECT o.ticker, d.date, coalesce(t.r, 0) AS x, coalesce(b.r, 0) AS y
  FROM others o
  JOIN (SELECT ticker, date FROM rets WHERE ticker <> '^QXC'
        UNION SELECT o2.ticker, b2.date FROM others o2 CROSS JOIN bench b2) d ON d.ticker = o.ticker
  LEFT JOIN rets t ON t.ticker = o.ticker AND t.date = d.date
  LEFT JOIN bench b ON b.date = d.date
)
SELECT ticker, count(*) AS n_dates,
  CASE WHEN var_pop(x) > 1e-18 AND var_pop(y) > 1e-18 THEN corr(x, y) END AS correlation
FROM grid GROUP BY ticker
