"""End-to-end jobs that chain multiple streaming services."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.training import Training
from tickloom.operators import rule
from tickloom.plans import sql_parts as sql
from tickloom.plans.ingest import UNION_TRADE_FEEDS_SQL
from tickloom.schemas import OHLCV_COLUMNS, WINDOW_KEY
from tickloom.sources.catalog import stream_table
from tickloom.sources.scratch import new_run_dir
from tickloom.streaming.system import StreamingPipeline


def trades_to_indicator_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream trades through the candle topic into the indicator table."""
    pipeline = StreamingPipeline(
        spark, output or new_run_dir(spark, "trades-to-indicators")
    )
    pipeline.process_trades(stream_table(spark, data_dir, "trades"))
    return pipeline.indicator_table.read(spark)


def backfill_then_live(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill candles and indicators, then restart on the live feed using the saved state."""
    pipeline = StreamingPipeline(
        spark, output or new_run_dir(spark, "backfill-then-live")
    )
    pipeline.run(
        stream_table(spark, data_dir, "history_pages"),
        stream_table(spark, data_dir, "live_frames"),
    )
    return pipeline.indicator_table.read(spark).select(
        *WINDOW_KEY, *OHLCV_COLUMNS, "ema_14"
    )


def exchange_to_predictions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Training = Training(),
) -> DataFrame:
    """Run the full pipeline: backfill, live ingestion, candles, indicators, hourly retraining and live forecasts.

    Each live candle update gets an RSI rule forecast, plus a model forecast once its pair has a promoted model.
    Both are returned as prediction records, keyed by ``seq`` and ``model_name``.
    """
    pipeline = StreamingPipeline(
        spark, output or new_run_dir(spark, "system"), settings.candle_seconds, settings
    )
    pipeline.run(
        stream_table(spark, data_dir, "history_pages"),
        stream_table(spark, data_dir, "live_frames"),
    )
    rule_predictions_df = rule.to_predictions(
        rule.decode_forecasts(pipeline.forecast_topic.read(spark))
    )
    return pipeline.predictions.read(spark).unionByName(rule_predictions_df)


TRADES_TO_INDICATOR_TABLE_SQL = f"""
    SELECT {sql.INDICATOR_ROW_SELECT_LIST} FROM {sql.with_indicators(sql.aggregate_candles(sql.windowed_trades(), "NOT is_late"))}"""

_CANDLES_OF_BOTH_FEEDS = sql.aggregate_candles(
    sql.windowed_trades(trades=f"({UNION_TRADE_FEEDS_SQL})"), "NOT is_late"
)

BACKFILL_THEN_LIVE_SQL = f"""
    SELECT pair, window_start_ms, window_end_ms, open, high, low, close, volume, ema_14
    FROM {sql.with_indicators(_CANDLES_OF_BOTH_FEEDS, [14])}"""
