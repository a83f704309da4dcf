WITH counts AS (
  SELECT ticker, count(*) AS requests FROM view_requests WHERE ticker IS NOT NULL GROUP BY ticker
)
SELECT ticker, requests FROM counts
WHERE requests >= 0.01 * (SELECT sum(requests) FROM counts)
