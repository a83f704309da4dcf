-- uses _raw_bars
-- uses _watch_returns
SELECT 'kpis' AS table_name, (SELECT count(*) FROM raw_bars) AS row_count
UNION ALL SELECT 'correlations', (SELECT count(*) FROM watch_pairs)
