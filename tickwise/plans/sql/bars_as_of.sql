-- uses _bars
landings AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY ticker, date, landed_at ORDER BY source_file DESC) AS in_landing
    FROM deliveries)
  WHERE in_landing = 1
),
compared AS (
  SELECT *, row_number() OVER w = 1
      OR open IS DISTINCT FROM lag(open) OVER w OR high IS DISTINCT FROM lag(high) OVER w
      OR low IS DISTINCT FROM lag(low) OVER w OR close IS DISTINCT FROM lag(close) OVER w
      OR volume IS DISTINCT FROM lag(volume) OVER w AS changed
  FROM landings
  WINDOW w AS (PARTITION BY ticker, date ORDER BY landed_at)
)
SELECT ticker, date, landed_at AS valid_from,
  lead(landed_at) OVER (PARTITION BY ticker, date ORDER BY landed_at) AS valid_to,
  open, high, low, close, volume
FROM compared WHERE changed
