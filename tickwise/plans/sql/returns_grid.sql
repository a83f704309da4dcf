-- uses _watch_returns
SELECT date, ticker, r AS daily_return, present FROM watch_grid
