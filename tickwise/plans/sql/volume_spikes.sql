-- uses _bars
framed AS (
  SELECT ticker, date, volume,
    median(volume) OVER (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS median_volume
  FROM bars
)
SELECT ticker, date, volume, median_volume, volume / median_volume AS ratio FROM framed
WHERE volume IS NOT NULL AND median_volume > 0 AND volume >= 3 * median_volume
