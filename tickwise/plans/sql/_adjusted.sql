-- uses _bars
traded AS (
  SELECT DISTINCT ticker, date, CASE WHEN CAST(close AS VARCHAR) ILIKE '%nan%' THEN NULL ELSE close END AS close
  FROM raw_closes
),
announced AS (
  SELECT *, row_number() OVER (PARTITION BY ticker, ex_date, kind ORDER BY announced_at DESC, action_id DESC) AS latest
  FROM corporate_actions
),
priced AS (
  SELECT a.*, (SELECT arg_max(t.close, t.date) FROM traded t
    WHERE t.ticker = a.ticker AND t.date < a.ex_date AND t.close IS NOT NULL) AS before
  FROM announced a WHERE latest = 1
),
factors AS (
  SELECT action_id, ticker, ex_date, kind, CASE kind WHEN 'split' THEN 1 / ratio ELSE 1 - amount / before END AS factor
  FROM priced
  WHERE (kind = 'split' AND ratio > 0) OR (kind = 'dividend' AND amount > 0 AND before > amount)
),
adjusted AS (
  SELECT t.ticker, t.date, t.close AS raw_close,
    t.close * coalesce((SELECT product(f.factor) FROM factors f WHERE f.ticker = t.ticker AND f.ex_date > t.date), 1) AS adjusted_close,
    b.close AS feed_close
  FROM traded t LEFT JOIN bars b ON b.ticker = t.ticker AND b.date = t.date
)
