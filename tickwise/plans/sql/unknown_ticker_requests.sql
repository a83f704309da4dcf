SELECT request_id, requested_at, ticker FROM view_requests
WHERE ticker IS NOT NULL AND ticker NOT IN (SELECT ticker FROM watchlist)
