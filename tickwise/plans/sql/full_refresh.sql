-- uses _raw_bars
-- uses _watch_returns
SELECT 'raw_bars' AS table_name, (SELECT count(*) FROM raw_bars) AS row_count
UNION ALL SELECT 'kpis', (SELECT count(*) FROM raw_bars)
UNION ALL SELECT 'correlations', (SELECT count(*) FROM watch_pairs)
