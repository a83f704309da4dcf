SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, page,
  count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM view_requests GROUP BY ALL
