"""Compare each job's output with its reference SQL. For individual services, see ``test_restarts``."""

import pytest

from tests.compare import assert_same_rows, data_dir, run_sql
from tickloom.plans import (
    candles,
    examples,
    forecasts,
    indicators,
    ingest,
    messages,
    models,
    profiles,
    quality,
    reports,
    system,
)

JOBS = [
    (ingest.decode_trade_frames, ingest.LIVE_TRADES_SQL),
    (ingest.decode_trade_pages, ingest.HISTORY_TRADES_SQL),
    (ingest.backfill_progress, ingest.BACKFILL_PROGRESS_SQL),
    (ingest.union_trade_feeds, ingest.UNION_TRADE_FEEDS_SQL),
    (ingest.rejected_payloads, ingest.REJECTED_PAYLOADS_SQL),
    (ingest.feed_handover, ingest.FEED_HANDOVER_SQL),
    (messages.read_candle_messages, messages.CANDLE_MESSAGES_SQL),
    (messages.read_indicator_messages, messages.INDICATOR_MESSAGES_SQL),
    (quality.normalize_pair, quality.NORMALIZE_PAIR_SQL),
    (quality.trade_time_mismatches, quality.TRADE_TIME_MISMATCHES_SQL),
    (quality.flag_trades, quality.FLAG_TRADES_SQL),
    (quality.flag_candles, quality.FLAG_CANDLES_SQL),
    (quality.flag_indicator_rows, quality.FLAG_INDICATOR_ROWS_SQL),
    (quality.null_non_finite, quality.NULL_NON_FINITE_SQL),
    (quality.missing_row_gate, quality.MISSING_ROW_GATE_SQL),
    (quality.value_range_gate, quality.VALUE_RANGE_GATE_SQL),
    (candles.ohlcv_candles, candles.OHLCV_CANDLES_SQL),
    (candles.event_time_candles, candles.EVENT_TIME_CANDLES_SQL),
    (candles.multi_size_candles, candles.MULTI_SIZE_CANDLES_SQL),
    (candles.running_candles, candles.RUNNING_CANDLES_SQL),
    (candles.drop_late_trades, candles.ON_TIME_TRADES_SQL),
    (candles.late_trade_impact, candles.LATE_TRADE_IMPACT_SQL),
    (candles.latest_candles, candles.LATEST_CANDLES_SQL),
    (indicators.sma, indicators.SMA_SQL),
    (indicators.ema, indicators.EMA_SQL),
    (indicators.rsi, indicators.RSI_SQL),
    (indicators.macd, indicators.MACD_SQL),
    (indicators.obv, indicators.OBV_SQL),
    (indicators.bollinger_bands, indicators.BOLLINGER_BANDS_SQL),
    (indicators.configured_indicators, indicators.CONFIGURED_INDICATORS_SQL),
    (indicators.indicator_table, indicators.INDICATOR_TABLE_SQL),
    (indicators.trailing_indicator_table, indicators.TRAILING_INDICATOR_TABLE_SQL),
    (indicators.hourly_candle_trend, indicators.HOURLY_CANDLE_TREND_SQL),
    (indicators.indicator_change_feed, indicators.INDICATOR_CHANGE_FEED_SQL),
    (indicators.filter_fresh_changes, indicators.FRESH_CHANGES_SQL),
    (reports.latest_indicators, reports.LATEST_INDICATORS_SQL),
    (reports.latest_predictions, reports.LATEST_PREDICTIONS_SQL),
    (reports.rsi_signal, reports.RSI_SIGNAL_SQL),
    (reports.sma_trend, reports.SMA_TREND_SQL),
    (reports.candlestick_series, reports.CANDLESTICK_SERIES_SQL),
    (reports.table_stats, reports.TABLE_STATS_SQL),
    (reports.pair_freshness, reports.PAIR_FRESHNESS_SQL),
    (reports.candle_gaps, reports.CANDLE_GAPS_SQL),
    (reports.indicators_long, reports.INDICATORS_LONG_SQL),
    (examples.scan_training_window, examples.TRAINING_WINDOW_SQL),
    (examples.future_target, examples.FUTURE_TARGET_SQL),
    (examples.training_frame, examples.TRAINING_FRAME_SQL),
    (examples.chronological_split, examples.CHRONOLOGICAL_SPLIT_SQL),
    (examples.expanding_folds, examples.EXPANDING_FOLDS_SQL),
    (examples.standardize_features, examples.STANDARDIZED_FEATURES_SQL),
    (profiles.value_histogram, profiles.VALUE_HISTOGRAM_SQL),
    (profiles.feature_correlations, profiles.FEATURE_CORRELATIONS_SQL),
    (profiles.quality_metrics, profiles.QUALITY_METRICS_SQL),
    (profiles.series_profile, profiles.SERIES_PROFILE_SQL),
    (profiles.series_autocorrelation, profiles.SERIES_AUTOCORRELATION_SQL),
    (profiles.partial_autocorrelation, profiles.PARTIAL_AUTOCORRELATION_SQL),
    (profiles.series_cycles, profiles.SERIES_CYCLES_SQL),
    (profiles.data_drift_report, profiles.DATA_DRIFT_SQL),
    (models.baseline_forecast, models.BASELINE_FORECAST_SQL),
    (models.promotion_gate, models.PROMOTION_GATE_SQL),
    (models.feature_importance, models.FEATURE_IMPORTANCE_SQL),
    (models.forecast_intervals, models.FORECAST_INTERVALS_SQL),
    (models.model_versions, models.MODEL_VERSIONS_SQL),
    (forecasts.trades_to_rule_forecasts, forecasts.TRADES_TO_RULE_FORECASTS_SQL),
    (forecasts.rule_forecast_backtest, forecasts.RULE_FORECAST_BACKTEST_SQL),
    (forecasts.score_rows, forecasts.SCORED_ROWS_SQL),
    (forecasts.forecast_mae, forecasts.FORECAST_MAE_SQL),
    (forecasts.accuracy_over_time, forecasts.ACCURACY_OVER_TIME_SQL),
    (system.backfill_then_live, system.BACKFILL_THEN_LIVE_SQL),
]

ORDER_DEPENDENT = (
    ingest.union_trade_feeds,
    candles.late_trade_impact,
    indicators.trailing_indicator_table,
    indicators.bollinger_bands,
    reports.candle_gaps,
    examples.future_target,
    examples.expanding_folds,
    examples.standardize_features,
    profiles.value_histogram,
    profiles.series_profile,
    profiles.series_autocorrelation,
    profiles.data_drift_report,
)


@pytest.mark.parametrize(
    ("job", "statement"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)
def test_job_matches_reference_sql(spark, job, statement):
    input_dir = data_dir("sf0.01")
    expected = run_sql(statement, input_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, input_dir), expected)


@pytest.mark.parametrize("job", ORDER_DEPENDENT)
def test_splitting_series_into_blocks_preserves_results(spark, small_blocks, job):
    input_dir = data_dir("sf0.01")
    assert_same_rows(job(spark, input_dir), run_sql(dict(JOBS)[job], input_dir))
