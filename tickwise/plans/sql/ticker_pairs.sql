SELECT a.ticker AS ticker1, b.ticker AS ticker2
FROM watchlist a JOIN watchlist b ON (a.position, a.ticker) < (b.position, b.ticker)
