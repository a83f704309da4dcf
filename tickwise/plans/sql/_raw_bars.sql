-- uses _index_rows
raw_bars AS (
  SELECT * FROM bars_and_index
  WHERE ticker IN (SELECT ticker FROM watchlist)
    AND date >= DATE '2026-01-01' - INTERVAL 730 DAY AND date < DATE '2026-01-01'
)
