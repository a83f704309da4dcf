-- uses _bars
cal AS (SELECT DISTINCT date FROM bars WHERE ticker = '^QXC'),
spans AS (SELECT ticker, min(date) AS first_date, max(date) AS last_date FROM bars GROUP BY ticker)
SELECT s.ticker, c.date AS missing_date
FROM spans s JOIN cal c ON c.date > s.first_date AND c.date < s.last_date
WHERE NOT EXISTS (SELECT 1 FROM bars b WHERE b.ticker = s.ticker AND b.date = c.date)
