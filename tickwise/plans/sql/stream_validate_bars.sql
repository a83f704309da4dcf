WITH tagged AS (
  SELECT *,
    CASE WHEN close IS NULL OR (CAST(close AS VARCHAR) ILIKE '%nan%') THEN 'missing_close'
         WHEN close <= 0 THEN 'nonpositive_close'
         WHEN high IS NOT NULL AND low IS NOT NULL AND high < low THEN 'high_below_low' END AS reason
  FROM bar_feed
)
SELECT symbol, bar_date, open, high, low, close, volume, source_file, landed_at, reason
FROM tagged WHERE reason IS NOT NULL
