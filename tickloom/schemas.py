"""Schemas of the records passed between jobs. Columns named ``*_ms`` hold UTC epoch milliseconds."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV_COLUMNS = (*PRICE_COLUMNS, "volume")
WINDOW_BOUNDS = ("window_start_ms", "window_end_ms")
WINDOW_KEY = ("pair", *WINDOW_BOUNDS)
SERIES_KEY = ("pair", "candle_seconds")
CANDLE_COLUMNS = ("pair", *OHLCV_COLUMNS, *WINDOW_BOUNDS, "candle_seconds")

STANDARD_PERIODS = (7, 14, 21, 60)
MACD_COLUMNS = ("macd_7", "macdsignal_7", "macdhist_7")
INDICATOR_COLUMNS = (
    *(
        f"{indicator}_{period}"
        for indicator in ("sma", "ema", "rsi")
        for period in STANDARD_PERIODS
    ),
    *MACD_COLUMNS,
    "obv",
)
MEASURE_COLUMNS = (*OHLCV_COLUMNS, *INDICATOR_COLUMNS)
FEATURE_COLUMNS = (*OHLCV_COLUMNS, "window_start_ms", *INDICATOR_COLUMNS)


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by ``fields``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# DataFrames are unordered, so every feed includes ``seq``, a sequence number that increases in arrival order.
ARRIVAL_SCHEMA = record(seq=LONG, received_ms=LONG)
MESSAGE_SCHEMA = record(ARRIVAL_SCHEMA, msg_key=TEXT, payload=TEXT)
ARCHIVED_MESSAGE_SCHEMA = record(ARRIVAL_SCHEMA, topic=TEXT, msg_key=TEXT, payload=TEXT)

PAIR_REQUEST_SCHEMA = record(
    request_no=LONG, product_id=TEXT, live_or_historical=TEXT, last_n_days=INT
)
LIVE_FRAME_SCHEMA = record(frame_no=LONG, received_ms=LONG, payload=TEXT)
HISTORY_PAGE_SCHEMA = record(page_no=LONG, pair=TEXT, payload=TEXT)

TRADE_SCHEMA = record(
    product_id=TEXT, price=DOUBLE, quantity=DOUBLE, timestamp=TEXT, timestamp_ms=LONG
)
CANDLE_SCHEMA = record(
    pair=TEXT,
    **dict.fromkeys(OHLCV_COLUMNS, DOUBLE),
    window_start_ms=LONG,
    window_end_ms=LONG,
    candle_seconds=INT,
)
INDICATOR_ROW_SCHEMA = record(CANDLE_SCHEMA, **dict.fromkeys(INDICATOR_COLUMNS, DOUBLE))
INDICATOR_CHANGE_SCHEMA = record(ARRIVAL_SCHEMA, record(op=TEXT), INDICATOR_ROW_SCHEMA)

# A stored model predicts ``intercept`` plus the sum of ``weight * (feature - mean) / scale`` over its terms.
MODEL_SCHEMA = record(
    run_id=LONG,
    model_name=TEXT,
    model_version=LONG,
    created_ms=LONG,
    intercept=DOUBLE,
    terms=ArrayType(record(feature=TEXT, mean=DOUBLE, scale=DOUBLE, weight=DOUBLE)),
)
# A model may also have a tree ensemble, whose leaf values are added to the linear prediction. These arrays concatenate
# perfect binary trees of equal depth, so the tree count is ``len(leaves) - len(cuts)``. Nodes are in level order.
# Node ``n`` branches to ``2n + 2`` if the scaled feature of term ``split_terms[n]`` is at least the threshold
# ``cuts[n]``, and to ``2n + 1`` otherwise.
TREE_SCHEMA = record(
    split_terms=ArrayType(INT), cuts=ArrayType(DOUBLE), leaves=ArrayType(DOUBLE)
)
# A custom model has no intercept, and its terms only define features and scaling. It stores its model type in
# ``kind``, along with either its fitted ``state`` or the ``location`` of an MLlib pipeline.
MODEL_EXTRAS_SCHEMA = record(
    tree=TREE_SCHEMA, kind=TEXT, state=BinaryType(), location=TEXT
)
EXTENDED_MODEL_SCHEMA = record(MODEL_SCHEMA, MODEL_EXTRAS_SCHEMA)
PREDICTION_SCHEMA = record(
    predicted_price=DOUBLE,
    pair=TEXT,
    ts_ms=LONG,
    model_name=TEXT,
    model_version=TEXT,
    predicted_ts_ms=LONG,
)
