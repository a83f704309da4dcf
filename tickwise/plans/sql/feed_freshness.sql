-- uses _bars
landed AS (SELECT symbol AS ticker, max(landed_at) AS last_landed_at FROM bar_feed GROUP BY symbol)
SELECT b.ticker, min(b.date) AS first_date, max(b.date) AS last_date, count(*) AS bars,
  any_value(l.last_landed_at) AS last_landed_at
FROM bars b JOIN landed l ON l.ticker = b.ticker GROUP BY b.ticker
