"""Generate rule-based and model-based forecasts and evaluate them against actual prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickloom.models import registry, scoring
from tickloom.operators import accuracy, rule
from tickloom.operators.candles import build_candles
from tickloom.operators.indicators import with_indicators
from tickloom.operators.periods import Indicators
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.plans.examples import load_labelled_rows
from tickloom.plans.indicators import FRESH_CHANGES_SQL
from tickloom.schemas import MESSAGE_SCHEMA, SERIES_KEY, WINDOW_KEY
from tickloom.sources.catalog import read_table, stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.sources.tables import AppendLog
from tickloom.streaming import forecasts as services
from tickloom.streaming.service import Service


def rule_forecast_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream one-minute indicator messages into a topic of RSI-rule forecasts."""
    output = output or new_run_dir(spark, "rule-forecasts")
    topic = AppendLog(f"{output}/forecasts", MESSAGE_SCHEMA)
    updates_df = stream_table(spark, data_dir, "indicator_updates")
    services.publish_rule_forecasts(updates_df, topic, Service(f"{output}/service"))
    return rule.decode_forecasts(topic.read(spark)).drop("input_indicators")


def trades_to_rule_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into one-minute candles in batch and compute one RSI-rule forecast per candle."""
    trades_df = read_table(spark, data_dir, "trades")
    candles_df = build_candles(trades_df).select(
        *SERIES_KEY, "window_start_ms", "close", "volume"
    )
    forecasts_df = rule.with_rule_forecast(
        with_indicators(candles_df, Indicators(rsi=(14,))).where(col("close") > 0)
    )
    return forecasts_df.select(
        "pair",
        "window_start_ms",
        "close",
        "rsi_14",
        "prediction_value",
        "signal_strength",
    )


def rule_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the RSI rule against actual prices and compare it with the baseline."""
    return rule.backtest(load_labelled_rows(spark, data_dir).to_frame())


def model_scoring_service(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score fresh rows in the indicator change stream with each pair's latest model and log the predictions."""
    output = output or new_run_dir(spark, "scoring")
    prediction_log = services.prediction_log(f"{output}/predictions")
    changes_df = stream_table(spark, data_dir, "indicator_changes")
    models_df = read_table(spark, data_dir, "model_registry")
    services.score_changes(
        changes_df, models_df, prediction_log, Service(f"{output}/service")
    )
    return prediction_log.read(spark)


def scoring_service_metrics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score the change stream and return scored counts, skip reasons and lag per pair and hour.

    Writes ``predictions``, ``metrics/hourly`` and ``metrics/batches`` (micro-batch throughput) under ``output``.
    """
    output = output or new_run_dir(spark, "measured-scoring")
    prediction_log = services.prediction_log(f"{output}/predictions")
    metrics_table = services.scoring_metrics_table(f"{output}/metrics/hourly")
    service = Service(f"{output}/service", metrics_path=f"{output}/metrics/batches")
    changes_df = stream_table(spark, data_dir, "indicator_changes")
    models_df = read_table(spark, data_dir, "model_registry")
    services.score_changes(
        changes_df, models_df, prediction_log, service, hourly=metrics_table
    )
    return services.hourly_scoring_metrics(metrics_table.read(spark))


def score_rows(
    spark: SparkSession, data_dir: str, as_of_ms: int = DEFAULT_AS_OF_MS
) -> DataFrame:
    """Score all stored one-minute indicator rows with each pair's latest model."""
    models_df = registry.choose_version(
        scoring.filter_by_horizon(
            read_table(spark, data_dir, "model_registry"), 60, 300
        )
    )
    indicators_df = read_table(spark, data_dir, "technical_indicators")
    scored_df = scoring.predictions(
        indicators_df, scoring.Scorer.of(models_df), lit(as_of_ms)
    )
    return scored_df.select(
        *WINDOW_KEY,
        "predicted_price",
        "ts_ms",
        "model_name",
        "model_version",
        "predicted_ts_ms",
    )


def forecast_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute error of the logged predictions per pair and model version."""
    predictions_df, indicators_df = (
        read_table(spark, data_dir, name)
        for name in ("predictions", "technical_indicators")
    )
    return accuracy.error_by_model(predictions_df, indicators_df)


def accuracy_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the mean absolute error of the logged predictions with the baseline per pair and hour."""
    predictions_df, indicators_df = (
        read_table(spark, data_dir, name)
        for name in ("predictions", "technical_indicators")
    )
    return accuracy.error_by_hour(predictions_df, indicators_df)


_PRICE_FACTOR_SQL = (
    "(CASE WHEN rsi_14 < 30 THEN 1.02 WHEN rsi_14 > 70 THEN 0.98 ELSE 1 END)::DOUBLE"
)
_SIGNAL_STRENGTH_SQL = (
    "(CASE WHEN rsi_14 < 30 THEN 0.5 WHEN rsi_14 > 70 THEN -0.5 ELSE 0 END)::DOUBLE"
)

RULE_FORECASTS_SQL = f"""
    SELECT seq, pair, received_ms AS prediction_timestamp_ms,
           coalesce(close, 100) * {_PRICE_FACTOR_SQL} AS prediction_value,
           if({_SIGNAL_STRENGTH_SQL} = 0, 0.5, 0.7)::DOUBLE AS confidence_score, {_SIGNAL_STRENGTH_SQL} AS signal_strength,
           'dummy_rsi_model' AS model_name, '1.0.0' AS model_version, 5 AS prediction_horizon_minutes,
           ['rsi_14', 'close'] AS features_used, 'price_direction' AS prediction_type, '1.0' AS schema_version
    FROM {sql.cleaned("indicator_updates")} WHERE candle_seconds = 60 AND pair IS NOT NULL AND prediction_value > 0"""

TRADES_TO_RULE_FORECASTS_SQL = f"""
    SELECT pair, window_start_ms, close, rsi_14, close * {_PRICE_FACTOR_SQL} AS prediction_value,
           {_SIGNAL_STRENGTH_SQL} AS signal_strength
    FROM {sql.with_indicators(sql.aggregate_candles(sql.windowed_trades()), [14])} WHERE close > 0"""

RULE_FORECAST_BACKTEST_SQL = f"""
    SELECT pair, {sql.RSI_LABEL} AS rsi_signal, count(*) AS forecasts, count(*) FILTER (target > close) AS rises,
           count(*) FILTER (target < close) AS falls, avg(abs(target - close * {_PRICE_FACTOR_SQL})) AS rule_mae,
           avg(abs(target - close)) AS baseline_mae
    FROM {sql.LABELLED_ROWS} WHERE target IS NOT NULL AND close > 0 GROUP BY ALL"""

_LATEST_MODELS_SQL = """(
    FROM model_registry
    QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) = 1)"""


def _scored_sql(relation: str) -> str:
    return f"""(
        SELECT * REPLACE (model_version::VARCHAR AS model_version), {sql.PREDICTED_PRICE} AS predicted_price,
               window_start_ms + 360000 AS predicted_ts_ms
        FROM {relation}
        JOIN {_LATEST_MODELS_SQL} ON model_name = replace(pair, '/', '-') || '_60_300'
        WHERE candle_seconds = 60 AND predicted_price IS NOT NULL)"""


SCORED_CHANGES_SQL = f"""
    SELECT seq, predicted_price, pair, received_ms AS ts_ms, model_name, model_version, predicted_ts_ms
    FROM {_scored_sql(f"({FRESH_CHANGES_SQL})")}"""

HOURLY_SCORING_METRICS_SQL = f"""
    WITH outcomes AS (
        SELECT pair, {sql.floor_to("received_ms", 3600000)} AS hour_start_ms, received_ms - window_start_ms AS lag_ms,
               CASE WHEN op NOT IN ('Insert', 'UpdateInsert') OR candle_seconds IS DISTINCT FROM 60 THEN 'ignored'
                    WHEN lag_ms >= 120000 THEN 'stale' WHEN model_name IS NULL THEN 'no_model'
                    WHEN {sql.PREDICTED_PRICE} IS NULL THEN 'failed' ELSE 'scored' END AS outcome
        FROM indicator_changes LEFT JOIN {_LATEST_MODELS_SQL} ON model_name = replace(pair, '/', '-') || '_60_300')
    SELECT pair, hour_start_ms, count(*) AS changes,
           {", ".join(f"count(*) FILTER (outcome = '{name}') AS {name}" for name in scoring.OUTCOMES)},
           avg(lag_ms) FILTER (outcome <> 'ignored') AS mean_lag_ms,
           max(lag_ms) FILTER (outcome <> 'ignored') AS max_lag_ms
    FROM outcomes GROUP BY ALL"""

SCORED_ROWS_SQL = f"""
    SELECT pair, window_start_ms, window_end_ms, predicted_price, {DEFAULT_AS_OF_MS} AS ts_ms,
           model_name, model_version, predicted_ts_ms
    FROM {_scored_sql("technical_indicators")}"""

_PREDICTIONS_WITH_ACTUALS_SQL = f"""(
    WITH closes AS {sql.cleaned("technical_indicators")}
    SELECT made.*, actual.close AS actual, earlier.close AS baseline
    FROM {sql.cleaned("predictions", ["predicted_price"])} AS made
    LEFT JOIN closes AS actual ON actual.pair = made.pair
         AND actual.window_end_ms = predicted_ts_ms AND actual.window_start_ms = predicted_ts_ms - 60000
    LEFT JOIN closes AS earlier ON earlier.pair = made.pair
         AND earlier.window_end_ms = predicted_ts_ms - 300000 AND earlier.window_start_ms = predicted_ts_ms - 360000)"""

FORECAST_MAE_SQL = f"""
    SELECT pair, model_name, model_version, count(*) AS logged, count(predicted_price - actual) AS matched,
           avg(abs(predicted_price - actual)) AS mae
    FROM {_PREDICTIONS_WITH_ACTUALS_SQL} GROUP BY ALL"""

ACCURACY_OVER_TIME_SQL = f"""
    SELECT pair, {sql.floor_to("predicted_ts_ms", 3600000)} AS hour_start_ms, count(*) AS matched,
           avg(abs(predicted_price - actual)) AS mae, avg(abs(baseline - actual)) AS baseline_mae
    FROM {_PREDICTIONS_WITH_ACTUALS_SQL} WHERE predicted_price + actual + baseline IS NOT NULL GROUP BY ALL"""
