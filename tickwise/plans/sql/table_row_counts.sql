-- uses _bars
SELECT 'landed_rows' AS measure, (SELECT count(*) FROM bar_feed) AS value
UNION ALL SELECT 'distinct_rows', (SELECT count(*) FROM (SELECT DISTINCT * FROM bar_feed))
UNION ALL SELECT 'bars', (SELECT count(*) FROM bars)
UNION ALL SELECT 'tickers', (SELECT count(DISTINCT ticker) FROM bars)
