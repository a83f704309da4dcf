-- uses _adjusted
sides AS (
  SELECT f.*,
    (SELECT max(a.date) FROM adjusted a WHERE a.ticker = f.ticker AND a.date < f.ex_date AND a.raw_close > 0 AND a.feed_close > 0) AS before_date,
    (SELECT min(a.date) FROM adjusted a WHERE a.ticker = f.ticker AND a.date >= f.ex_date AND a.raw_close > 0 AND a.feed_close > 0) AS after_date
  FROM factors f
),
changes AS (
  SELECT s.*,
    (y.raw_close / x.raw_close - 1) * 100 AS raw_return,
    (y.adjusted_close / x.adjusted_close - 1) * 100 AS expected_return,
    (y.feed_close / x.feed_close - 1) * 100 AS feed_return
  FROM sides s
  LEFT JOIN adjusted x ON x.ticker = s.ticker AND x.date = s.before_date
  LEFT JOIN adjusted y ON y.ticker = s.ticker AND y.date = s.after_date
)
SELECT action_id, ticker, ex_date, kind, before_date, after_date, raw_return, expected_return, feed_return,
  abs(feed_return - expected_return) < abs(feed_return - raw_return) AS reflected
FROM changes
