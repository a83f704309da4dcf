-- uses _raw_bars
tracked AS (
  SELECT ticker, CASE WHEN starts_with(ticker, '^') THEN 'indices' ELSE 'stocks' END AS dataset FROM watchlist
),
datasets AS (SELECT unnest(['indices', 'stocks']) AS dataset),
sizes AS (SELECT d.dataset, count(t.ticker) AS n FROM datasets d LEFT JOIN tracked t USING (dataset) GROUP BY d.dataset)
SELECT d.dataset, 'kpis' AS table_name, count(b.ticker) AS row_count, count(DISTINCT b.ticker) AS tickers
FROM datasets d LEFT JOIN (SELECT t.dataset, t.ticker FROM raw_bars JOIN tracked t USING (ticker)) b USING (dataset)
GROUP BY d.dataset
UNION ALL
SELECT dataset, 'correlations', n * (n - 1) // 2, CASE WHEN n > 1 THEN n ELSE 0 END FROM sizes
