-- uses _bars
frame AS (
  SELECT CAST(date AS DATE) AS date, CASE WHEN (CAST(close_qxc AS VARCHAR) ILIKE '%nan%') THEN NULL ELSE close_qxc END AS frame_close
  FROM index_frames
),
feed AS (SELECT date, close AS feed_close FROM bars WHERE ticker = '^QXC')
SELECT coalesce(f.date, d.date) AS date, f.frame_close, d.feed_close
FROM frame f FULL OUTER JOIN feed d ON d.date = f.date
WHERE f.frame_close IS DISTINCT FROM d.feed_close
