-- uses _watch_returns
SELECT ticker1, ticker2, correlation FROM watch_corr
