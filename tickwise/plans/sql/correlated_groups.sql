-- uses _watch_returns
edges AS (
  SELECT ticker1 AS a, ticker2 AS b FROM watch_corr WHERE correlation >= 0.8
  UNION ALL SELECT ticker2, ticker1 FROM watch_corr WHERE correlation >= 0.8
),
reach(src, dst) AS (
  SELECT ticker, ticker FROM watchlist
  UNION SELECT r.src, e.b FROM reach r JOIN edges e ON e.a = r.dst
)
SELECT r.src AS ticker, arg_min(w.ticker, (w.position, w.ticker)) AS group_ticker
FROM reach r JOIN watchlist w ON w.ticker = r.dst
GROUP BY r.src
