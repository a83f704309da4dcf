-- uses _kpi_input_bars
-- uses _kpis
reqs AS (
  SELECT request_id, ticker, CAST(timezone('UTC', requested_at) AS DATE) AS day
  FROM view_requests WHERE ticker IS NOT NULL
),
matched AS (
  SELECT r.request_id, r.ticker, k.date, k.close, k.daily_return, k.sharpe_ratio, k.volatility_30d, k.max_drawdown,
    row_number() OVER (PARTITION BY r.request_id ORDER BY k.date DESC NULLS LAST) AS rn
  FROM reqs r LEFT JOIN kpis k ON k.ticker = r.ticker AND k.date < r.day
)
SELECT request_id, ticker, date, close, daily_return, sharpe_ratio, volatility_30d, max_drawdown
FROM matched WHERE rn = 1
