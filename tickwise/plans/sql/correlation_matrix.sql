-- uses _watch_returns
SELECT ticker1 AS row_ticker, ticker2 AS col_ticker, correlation FROM watch_corr
UNION ALL SELECT ticker2, ticker1, correlation FROM watch_corr
UNION ALL SELECT ticker, ticker, 1.0 FROM watchlist
