"""Kafka source and sink for streaming services. Both require the ``spark-sql-kafka`` connector on the classpath."""

from dataclasses import dataclass
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, unix_millis

SCHEME = "kafka://"
MAX_PARTITIONS = 2**16


def reader_options(location: str, from_earliest: bool) -> dict[str, str]:
    """Build reader options for ``kafka://broker[,broker]/topic``. Starting offsets apply only to the first run."""
    brokers, topic = _parse_location(location)
    starting_offsets = "earliest" if from_earliest else "latest"
    return {
        "kafka.bootstrap.servers": brokers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
    }


def writer_options(location: str) -> dict[str, str]:
    """Build writer options. The producer is idempotent to preserve per-partition ordering across retries."""
    brokers, topic = _parse_location(location)
    return {
        "kafka.bootstrap.servers": brokers,
        "topic": topic,
        "kafka.enable.idempotence": "true",
        "kafka.acks": "all",
    }


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique, and ordered per pair as each pair uses one partition."""
    return records_df.select(
        (col("offset") * MAX_PARTITIONS + col("partition")).alias("seq"),
        unix_millis("timestamp").alias("received_ms"),
        make_valid_utf8(col("key").cast("string")).alias("msg_key"),
        make_valid_utf8(col("value").cast("string")).alias("payload"),
    )


def stream_topic(spark: SparkSession, location: str, from_earliest: bool) -> DataFrame:
    return from_kafka_records(
        spark.readStream.format("kafka")
        .options(**reader_options(location, from_earliest))
        .load()
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka only preserves send order, so each pair's messages are sent by a single task, sorted by ``seq``.
    """
    sorted_df = messages_df.repartition("msg_key").sortWithinPartitions("seq")
    return sorted_df.selectExpr("binary(msg_key) AS key", "binary(payload) AS value")


@dataclass(frozen=True)
class KafkaTopic:
    """Kafka sink with a log-style ``append``. Delivery is at-least-once: a retried micro-batch is sent again."""

    location: str

    def append(self, df: DataFrame, label: str | None = None) -> None:
        to_kafka_records(df).write.format("kafka").options(
            **writer_options(self.location)
        ).save()


def _parse_location(location: str) -> tuple[str, str]:
    parts = urlsplit(location)
    if not location.startswith(SCHEME) or not parts.netloc or not parts.path.strip("/"):
        raise ValueError(f"expected {SCHEME}broker/topic, got {location!r}")
    return parts.netloc, parts.path.strip("/")
