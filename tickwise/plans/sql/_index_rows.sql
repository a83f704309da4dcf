-- uses _bars
index_wide AS (
  SELECT '^QXC' AS ticker, CAST(date AS DATE) AS date, open_qxc AS open, high_qxc AS high, low_qxc AS low, close_qxc AS close, volume_qxc AS volume FROM index_frames
  UNION ALL SELECT '^QXM', CAST(date AS DATE), open_qxm, high_qxm, low_qxm, close_qxm, volume_qxm FROM index_frames
  UNION ALL SELECT '^QXS', CAST(date AS DATE), open_qxs, high_qxs, low_qxs, close_qxs, volume_qxs FROM index_frames
  UNION ALL SELECT '^QXT', CAST(date AS DATE), open_qxt, high_qxt, low_qxt, close_qxt, volume_qxt FROM index_frames
  UNION ALL SELECT '^QXV', CAST(date AS DATE), open_qxv, high_qxv, low_qxv, close_qxv, volume_qxv FROM index_frames
),
index_clean AS (
  SELECT ticker, date,
    CASE WHEN (CAST(open AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE open END AS open,
    CASE WHEN (CAST(high AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE high END AS high,
    CASE WHEN (CAST(low AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE low END AS low,
    CASE WHEN (CAST(close AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE close END AS close,
    CASE WHEN (CAST(volume AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE volume END AS volume_raw
  FROM index_wide
),
index_rows AS (
  SELECT ticker, date, open, high, low, close, TRY_CAST(round(volume_raw) AS BIGINT) AS volume
  FROM index_clean
  WHERE open IS NOT NULL OR high IS NOT NULL OR low IS NOT NULL OR close IS NOT NULL OR volume_raw IS NOT NULL
),
bars_and_index AS (
  SELECT ticker, date, open, high, low, close, volume FROM bars
  UNION ALL
  SELECT i.ticker, i.date, i.open, i.high, i.low, i.close, i.volume FROM index_rows i
  WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = i.ticker AND b.date = i.date)
)
