WITH counts AS (
  SELECT CAST(timezone('UTC', requested_at) AS DATE) AS day, ticker, count(*) AS requests
  FROM view_requests WHERE ticker IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY requests DESC, ticker) AS INTEGER) AS rank
  FROM counts
)
SELECT day, ticker, requests, rank FROM ranked WHERE rank <= 5
