"""Catalog of input tables. Each is a Parquet file or directory named ``<name>.parquet`` in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.schemas import ARRIVAL_SCHEMA, record
from tickloom.sources.files import stream_parquet

TABLE_SCHEMAS = {
    "pair_requests": schemas.PAIR_REQUEST_SCHEMA,
    "live_frames": schemas.LIVE_FRAME_SCHEMA,
    "history_pages": schemas.HISTORY_PAGE_SCHEMA,
    "topic_messages": schemas.ARCHIVED_MESSAGE_SCHEMA,
    "trades": record(ARRIVAL_SCHEMA, schemas.TRADE_SCHEMA),
    "candle_updates": record(ARRIVAL_SCHEMA, schemas.CANDLE_SCHEMA),
    "indicator_updates": record(ARRIVAL_SCHEMA, schemas.INDICATOR_ROW_SCHEMA),
    "indicator_changes": schemas.INDICATOR_CHANGE_SCHEMA,
    "technical_indicators": schemas.INDICATOR_ROW_SCHEMA,
    "model_registry": schemas.MODEL_SCHEMA,
    "predictions": schemas.PREDICTION_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a batch DataFrame using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table as a streaming DataFrame using its declared schema."""
    return stream_parquet(
        spark, f"{data_dir}/{table_name}.parquet", TABLE_SCHEMAS[table_name]
    )
