-- uses _watch_returns
years AS (SELECT DISTINCT year(date) AS year FROM watch_dates),
ygrid AS (SELECT year(date) AS year, date, ticker, r FROM watch_grid)
SELECT CAST(y.year AS INTEGER) AS year, p.ticker1, p.ticker2,
  CASE WHEN var_pop(x.r) > 1e-18 AND var_pop(z.r) > 1e-18 THEN corr(x.r, z.r) END AS correlation
FROM years y CROSS JOIN watch_pairs p
JOIN ygrid x ON x.year = y.year AND x.ticker = p.ticker1
JOIN ygrid z ON z.year = y.year AND z.ticker = p.ticker2 AND z.date = x.date
GROUP BY y.year, p.ticker1, p.ticker2
