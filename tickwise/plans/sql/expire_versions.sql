-- uses _bars
quarters AS (
  SELECT DISTINCT date_trunc('quarter', landed_at) AS quarter FROM bar_feed ORDER BY quarter DESC LIMIT 3
),
known AS (
  SELECT q.quarter, d.volume, row_number() OVER (
    PARTITION BY q.quarter, d.ticker, d.date ORDER BY d.landed_at DESC, d.source_file DESC) AS latest
  FROM quarters q JOIN deliveries d ON d.landed_at < q.quarter + INTERVAL 3 MONTH
)
SELECT CAST(quarter AS DATE) AS batch_quarter, count(*) AS bars, CAST(sum(volume) AS BIGINT) AS volume
FROM known WHERE latest = 1 GROUP BY quarter
