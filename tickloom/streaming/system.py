"""End-to-end pipeline connecting all streaming services under one root directory.

    pages, frames -> trade topic -> candle topic -> indicator topic -> rule forecasts
                                                                    -> indicator table -> hourly models -> predictions

Every stage resumes from its own checkpoint, so it is always safe to rerun the pipeline after a failure or when new data
arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tickloom.models.training import ModelStore, Training
from tickloom.operators import messages
from tickloom.operators.periods import STANDARD_INDICATORS, Indicators
from tickloom.schemas import (
    CANDLE_SCHEMA,
    INDICATOR_ROW_SCHEMA,
    MESSAGE_SCHEMA,
    TRADE_SCHEMA,
)
from tickloom.sources.scratch import meanwhile
from tickloom.sources.tables import AppendLog, PartitionLayout
from tickloom.streaming import candles, forecasts, indicators, ingest
from tickloom.streaming.service import HISTORICAL, Service


class StreamingPipeline:
    """The topics, tables and services of one deployment.

    Without ``training``, forecasting is disabled and indicators are written directly to the table. The candle topic
    receives one revision per trade, or one per window and micro-batch if ``every_trade`` is false. ``layout`` defines
    the indicator table's partitioning and must specify a ``day``; by default, hour partitions and buckets are chosen
    based on table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        candle_seconds: int = 60,
        training: Training | None = None,
        chosen: Indicators = STANDARD_INDICATORS,
        layout: PartitionLayout | None = None,
        every_trade: bool = True,
    ):
        if training and (
            missing := set(training.features) - {*CANDLE_SCHEMA.names, *chosen.columns}
        ):
            raise ValueError(
                f"models are to be trained on {sorted(missing)}, which the system does not compute"
            )
        if training and training.candle_seconds != candle_seconds:
            raise ValueError(
                f"models must be trained on the system's candles of {candle_seconds} seconds"
            )
        self.spark = spark
        self.root = root
        self.candle_seconds = candle_seconds
        self.training = training
        self.chosen = chosen
        self.every_trade = every_trade
        self.trade_topic = ingest.trade_topic(f"{root}/topics/trades")
        self.candle_topic = AppendLog(f"{root}/topics/candles", MESSAGE_SCHEMA)
        self.indicator_topic = AppendLog(f"{root}/topics/indicators", MESSAGE_SCHEMA)
        self.forecast_topic = AppendLog(f"{root}/topics/rule-forecasts", MESSAGE_SCHEMA)
        self.cursors = ingest.cursor_table(f"{root}/tables/cursors")
        self.indicator_table = indicators.indicator_table(
            f"{root}/tables/indicators", chosen, layout
        )
        self.predictions = forecasts.prediction_log(f"{root}/tables/predictions")
        self.models = ModelStore(f"{root}/models")

    def run(
        self, pages_df: DataFrame, frames_df: DataFrame, mode: str = HISTORICAL
    ) -> list[StreamingQuery]:
        """Run the backfill to completion, then restart the same stages on the live feed and return their queries."""
        self.backfill(pages_df)
        return self.follow_live(frames_df, mode)

    def backfill(self, pages_df: DataFrame) -> None:
        """Process a stream of history pages through every stage, then stop."""
        ingest.ingest_history(
            pages_df, self.trade_topic, self.cursors, self.service("backfill")
        )
        self.process_trades(self._typed(self.trade_topic, TRADE_SCHEMA))

    def follow_live(
        self, frames_df: DataFrame, mode: str = HISTORICAL
    ) -> list[StreamingQuery]:
        """Process a stream of live frames through every stage, resuming from the backfill's state."""
        ingest_query = ingest.ingest_live(
            frames_df, self.trade_topic, self.service("ingest", mode)
        )
        return [
            ingest_query,
            *self.process_trades(self._typed(self.trade_topic, TRADE_SCHEMA), mode),
        ]

    def process_trades(
        self, trades_df: DataFrame, mode: str = HISTORICAL
    ) -> list[StreamingQuery]:
        """Run all downstream stages on decoded trades: sequentially in historical mode, concurrently in live mode."""
        seconds = self.candle_seconds
        every_trade = self.every_trade
        topic, table = (
            (self.indicator_topic, None)
            if self.training
            else (None, self.indicator_table)
        )
        df = self._typed(self.candle_topic, CANDLE_SCHEMA)
        return [
            candles.publish_candles(
                trades_df,
                self.candle_topic,
                self.service("candles", mode),
                seconds,
                every_trade,
            ),
            indicators.publish_indicators(
                df, self.service("indicators", mode), topic, table, seconds, self.chosen
            ),
            *(self._forecast(mode) if self.training else []),
        ]

    def service(self, name: str, mode: str = HISTORICAL) -> Service:
        return Service(f"{self.root}/services/{name}", mode)

    def _forecast(self, mode: str) -> list[StreamingQuery]:
        df = self._typed(self.indicator_topic, self.indicator_table.schema)
        # Historical rows have no arrival time, so there is no issue time for a forecast.
        live_df = self._typed(self.indicator_topic, INDICATOR_ROW_SCHEMA).dropna(
            subset=["received_ms"]
        )
        rule_service = self.service("rule", mode)
        model_service = self.service("models", mode)
        table = self.indicator_table
        log = self.predictions
        queries = []

        def start_rule_forecasts() -> None:
            topic = self.forecast_topic
            candle_seconds = self.candle_seconds
            queries.append(
                forecasts.publish_rule_forecasts(
                    live_df, topic, rule_service, candle_seconds
                )
            )

        # Neither service reads the other's output, so they run concurrently even when processing a backlog.
        with meanwhile(self.spark, [start_rule_forecasts]):
            scoring_query = forecasts.store_retrain_and_score(
                df, table, self.models, log, model_service, self.training
            )
        return [*queries, scoring_query]

    def _typed(self, topic: AppendLog, schema: StructType) -> DataFrame:
        return messages.decode_trusted(topic.stream(self.spark), schema).drop("msg_key")
