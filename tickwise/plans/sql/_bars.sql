deliveries AS (
  SELECT
    symbol AS ticker,
    CAST(bar_date AS DATE) AS date,
    CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE open END AS open,
    CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE high END AS high,
    CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE low END AS low,
    CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE close END AS close,
    volume,
    landed_at,
    source_file
  FROM bar_feed
),
bars_ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY ticker, date ORDER BY landed_at DESC, source_file DESC) AS rn
  FROM deliveries
),
bars AS (
  SELECT ticker, date, open, high, low, close, volume, landed_at, source_file
  FROM bars_ranked WHERE rn = 1
)
