"""Every job and report by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickwise.plans import actions, analytics, correlations, history, incremental, indicators, quality, refresh, streams, traffic, views

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    # indicators
    "daily_return": indicators.daily_return,
    "moving_averages": indicators.moving_averages,
    "rolling_volatility": indicators.rolling_volatility,
    "rolling_sharpe": indicators.rolling_sharpe,
    "drawdown": indicators.drawdown,
    "rsi": indicators.rsi,
    "rsi_zone": indicators.rsi_zone,
    "kpi_table": indicators.kpi_table,
    "rolling_beta": indicators.rolling_beta,
    "gain_loss_split": indicators.gain_loss_split,
    "volume_spikes": indicators.volume_spikes,
    # dashboard views
    "ticker_history": views.ticker_history,
    "price_trend_series": views.price_trend_series,
    "risk_series": views.risk_series,
    "latest_snapshot": views.latest_snapshot,
    "rsi_zone_counts": views.rsi_zone_counts,
    "rsi_zone_changes": views.rsi_zone_changes,
    "ma_crossovers": views.ma_crossovers,
    "zone_alerts_latest": views.zone_alerts_latest,
    "latest_sharpe_ranking": views.latest_sharpe_ranking,
    "worst_drawdown": views.worst_drawdown,
    "drawdown_episodes": views.drawdown_episodes,
    "drawdown_recovery_days": views.drawdown_recovery_days,
    "weekly_monthly_bars": views.weekly_monthly_bars,
    "rsi_signal_trades": views.rsi_signal_trades,
    # correlations
    "ticker_pairs": correlations.ticker_pairs,
    "pairwise_correlation": correlations.pairwise_correlation,
    "correlation_matrix": correlations.correlation_matrix,
    "correlation_ranking": correlations.correlation_ranking,
    "top_correlated_pairs": correlations.top_correlated_pairs,
    "yearly_correlation": correlations.yearly_correlation,
    "benchmark_correlation": correlations.benchmark_correlation,
    "correlated_groups": correlations.correlated_groups,
    "returns_pivot": correlations.returns_pivot,
    "returns_grid": correlations.returns_grid,
    "lead_lag_pairs": correlations.lead_lag_pairs,
    # ingestion steps and feed quality
    "ingest_bars": quality.ingest_bars,
    "normalize_columns": quality.normalize_columns,
    "union_bars": quality.union_bars,
    "lookback_filter": quality.lookback_filter,
    "universe_filter": quality.universe_filter,
    "validate_bars": quality.validate_bars,
    "duplicate_deliveries": quality.duplicate_deliveries,
    "bar_revisions": quality.bar_revisions,
    "late_arrivals": quality.late_arrivals,
    "calendar_gaps": quality.calendar_gaps,
    "benchmark_consistency": quality.benchmark_consistency,
    "feed_freshness": quality.feed_freshness,
    "watchlist_coverage": quality.watchlist_coverage,
    "table_row_counts": quality.table_row_counts,
    # dashboard traffic
    "request_counts": traffic.request_counts,
    "popular_tickers": traffic.popular_tickers,
    "unknown_ticker_requests": traffic.unknown_ticker_requests,
    "request_snapshot": traffic.request_snapshot,
    "slow_views": traffic.slow_views,
    "approx_distinct_sessions": traffic.approx_distinct_sessions,
    "approx_request_heavy_hitters": traffic.approx_request_heavy_hitters,
    # splits and dividends
    "adjusted_closes": actions.adjusted_closes,
    "action_check": actions.action_check,
    # batch refresh
    "extract_bars": refresh.extract_bars,
    "transform_clean": refresh.transform_clean,
    "publish_tables": refresh.publish_tables,
    "full_refresh": refresh.full_refresh,
    "dashboard_snapshot_history": refresh.dashboard_snapshot_history,
    "scan_correlations": refresh.scan_correlations,
    "scan_kpis": refresh.scan_kpis,
    "portfolio_kpis": refresh.portfolio_kpis,
    "refresh_restatements": refresh.refresh_restatements,
    "publish_datasets": refresh.publish_datasets,
    "minimum_variance_weights": refresh.minimum_variance_weights,
    # upserts and incremental refresh
    "upsert_bars": incremental.upsert_bars,
    "incremental_refresh": incremental.incremental_refresh,
    "bars_as_of": history.bars_as_of,
    "changed_kpis": history.changed_kpis,
    "expire_versions": history.expire_versions,
    # approximate and model-based reports
    "approx_return_quantiles": analytics.approx_return_quantiles,
    "approx_correlation_screen": analytics.approx_correlation_screen,
    "return_factors": analytics.return_factors,
    "risk_clusters": analytics.risk_clusters,
    "volatility_forecast": analytics.volatility_forecast,
    "volatility_regimes": analytics.volatility_regimes,
    "similar_periods": analytics.similar_periods,
    "momentum_backtest": analytics.momentum_backtest,
    "value_at_risk": analytics.value_at_risk,
    # streaming
    "stream_upsert_bars": streams.stream_upsert_bars,
    "stream_kpis": streams.stream_kpis,
    "stream_latest_snapshot": streams.stream_latest_snapshot,
    "stream_rsi_alerts": streams.stream_rsi_alerts,
    "stream_late_bar_filter": streams.stream_late_bar_filter,
    "stream_validate_bars": streams.stream_validate_bars,
    "stream_request_counts": streams.stream_request_counts,
    "live_indicators": streams.live_indicators,
}
