-- uses _watch_returns
SELECT ticker1, ticker2, correlation,
  CAST(row_number() OVER (ORDER BY correlation DESC NULLS LAST, ticker1, ticker2) AS INTEGER) AS rank
FROM watch_corr
