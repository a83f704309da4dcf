SELECT time_bucket(INTERVAL 1 HOUR, requested_at, 'UTC') AS window_start, page,
  count(*) AS requests, count(DISTINCT session_id) AS sessions
FROM view_requests GROUP BY ALL
