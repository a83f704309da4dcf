WITH timed AS (
  SELECT CAST(requested_at AS DATE) AS day, page, response_ms
  FROM view_requests LEFT JOIN view_timings USING (request_id)
)
SELECT day, page, count(*) AS requests, count(response_ms) AS timed,
  quantile_disc(response_ms, 0.5) AS median_ms, quantile_disc(response_ms, 0.95) AS p95_ms,
  count(*) FILTER (WHERE response_ms > 1000) AS slow
FROM timed GROUP BY day, page
