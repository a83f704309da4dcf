-- uses _kpi_input_bars
-- uses _kpis
signals AS (
  SELECT ticker, date, close, rsi,
    count(*) FILTER (rsi > 70) OVER (PARTITION BY ticker ORDER BY date) AS sells
  FROM kpis WHERE close > 0 AND (rsi < 30 OR rsi > 70)
),
buys AS (
  SELECT ticker, sells, min(date) AS buy_date, arg_min(close, date) AS buy_close
  FROM signals WHERE rsi < 30 GROUP BY ticker, sells
)
SELECT b.ticker, buy_date, buy_close, s.date AS sell_date, s.close AS sell_close,
  100 * (s.close - buy_close) / buy_close AS trade_return
FROM buys b LEFT JOIN signals s ON s.ticker = b.ticker AND s.rsi > 70 AND s.sells = b.sells + 1
