"""Default parameters of the indicators, correlations and jobs."""

import datetime as _dt

# Rolling windows count rows (trading days that have a bar), not calendar days.
MA_SHORT_ROWS = 7
MA_LONG_ROWS = 30
VOLATILITY_ROWS = 30
RSI_ROWS = 14

# Sharpe ratio inputs: the annual risk-free rate is a fraction and is spread
# over 252 trading days, while returns are in percent (kept as specified).
TRADING_DAYS_PER_YEAR = 252
ANNUAL_RISK_FREE_RATE = 0.02

# RSI zone thresholds: above the upper one is overbought, below the lower one
# oversold, both thresholds themselves neutral.
RSI_OVERBOUGHT = 70.0
RSI_OVERSOLD = 30.0

# Extraction keeps this many calendar days before as_of (as_of excluded).
LOOKBACK_DAYS = 730
DEFAULT_AS_OF = _dt.date(2026, 1, 1)

# Ticker of the benchmark index that defines the market calendar.
BENCHMARK_TICKER = "^QXC"

# Correlation edges that link tickers into one group.
GROUP_MIN_CORRELATION = 0.8

# Tickers per block in the blocked Gram product used by the correlations.
GRAM_BLOCK_TICKERS = 256
