"""Builders for small test inputs. All pairs, prices and payloads are synthetic."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickloom.schemas import FEATURE_COLUMNS, MEASURE_COLUMNS
from tickloom.sources.catalog import TABLE_SCHEMAS

T0 = 1_741_910_400_000
MINUTE = 60_000
NAN, INF = math.nan, math.inf


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def table(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the schema of an input table. Omitted fields are null."""
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def append_input_file(
    sf_dir: Path, table_name: str, rows: pa.Table | Iterable[dict]
) -> str:
    """Append a Parquet part file to an input table and return the data directory."""
    table_dir = sf_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / "_landing"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else arrow_table(table_name, rows),
        staging_path,
    )
    staging_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")
    return str(sf_dir)


def make_trade(
    seq: int,
    offset_ms: int | None,
    price: float | None,
    quantity: float | None = 1.0,
    pair="AAA/USD",
) -> dict:
    timestamp_ms = None if offset_ms is None else T0 + offset_ms
    fields = {
        "product_id": pair,
        "price": price,
        "quantity": quantity,
        "timestamp_ms": timestamp_ms,
    }
    return {"seq": seq, "received_ms": timestamp_ms or T0, **fields}


def candle(
    minute: int,
    close: float | None,
    volume: float = 1.0,
    pair: str | None = "AAA/USD",
    **overrides,
) -> dict:
    start_ms = T0 + minute * MINUTE
    prices = dict.fromkeys(("open", "high", "low", "close"), close)
    window = {
        "window_start_ms": start_ms,
        "window_end_ms": start_ms + MINUTE,
        "candle_seconds": 60,
    }
    return {"pair": pair, **prices, "volume": volume, **window, **overrides}


def make_indicator_rows(pair: str, count: int, seed: int = 0) -> list[dict]:
    """Generate random indicator rows in which ``macd_7`` closely predicts the change in close five rows ahead."""
    rng = np.random.default_rng(seed)
    closes = 100 + rng.normal(0, 1, count + 5).cumsum()
    rows = []
    for minute in range(count):
        noise = dict(
            zip(MEASURE_COLUMNS, rng.normal(50, 5, len(MEASURE_COLUMNS)).tolist())
        )
        signal = closes[minute + 5] - closes[minute] + 0.1 * rng.standard_t(3)
        rows.append(
            candle(minute, None, pair=pair)
            | noise
            | {"close": closes[minute], "macd_7": signal}
        )
    return rows


def example_matrix(rows: list[dict]) -> np.ndarray:
    """Return the all-finite rows of features and target (close five rows ahead) from one pair's time-ordered rows."""
    labelled = [
        [*map(row.get, FEATURE_COLUMNS), future_row["close"]]
        for row, future_row in zip(rows, rows[5:])
    ]
    values = np.array(labelled, float)
    return values[np.isfinite(values).all(axis=1)]
