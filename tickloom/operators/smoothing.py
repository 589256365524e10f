"""Indicators that depend on a series' full history, computed without loading a whole series into one task.

1. Reduce each block, in parallel, to a fixed-size summary.
2. Merge each series' summaries in order to get the initial state of every block.
3. Compute each block's indicators, in parallel, from its initial state.

Streaming jobs keep the state after the last block and resume from it in the next micro-batch. In batch jobs, series
that fit in one block skip the first two steps. Since the rows pass through Arrow anyway, the same pass also computes
the simple moving averages and on-balance volume.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickloom.operators.periods import Indicators
from tickloom.operators.recurrences import IndicatorState, Recurrences
from tickloom.operators.rows import cogroup, repartition_by_key
from tickloom.operators.series import BLOCK_COLUMN, BLOCK_ID_SCHEMA, Series
from tickloom.schemas import DOUBLE, LONG, record

INDICATOR_STATE_SCHEMA = record(
    candles=LONG, closes=ArrayType(DOUBLE), levels=ArrayType(DOUBLE)
)
_HEAD_SCHEMA = record(head_close=ArrayType(DOUBLE), head_volume=ArrayType(DOUBLE))

# Sentinel block numbers for the state before a series' first block and after its last.
_BEFORE, _AFTER = -1, 2**31 - 1


def compute_indicators(series: Series, config: Indicators) -> DataFrame:
    """Add the configured indicators to series of closed candles."""
    series = series.with_columns(is_closed=lit(True))
    states_df = memories(series.long_series(), config) if series.is_cut else None
    return compute_indicators_from_states(series, states_df, config).drop("is_closed")


def memories(
    series: Series, config: Indicators, previous_states_df: DataFrame | None = None
) -> DataFrame:
    """Compute the indicator state before each block and after the last one.

    ``previous_states_df`` is this function's output for the preceding rows. Only ``is_closed`` rows update the state.
    """
    recurrences = Recurrences(config)
    keys = list(series.keys)
    schema = record(
        series.rows.select(*keys).schema, BLOCK_ID_SCHEMA, INDICATOR_STATE_SCHEMA
    )
    state_arrow_schema = to_arrow_schema(schema)
    summary_arrow_schema = to_arrow_schema(record(schema, _HEAD_SCHEMA))
    sort_keys = [(name, "ascending") for name in series.order]

    def summarize_block(block: pa.Table) -> pa.Table:
        closed_candles = block.filter(block["is_closed"]).sort_by(sort_keys)
        close, volume, tail_state = recurrences.digest(
            closed_candles["close"].to_numpy(), closed_candles["volume"].to_numpy()
        )
        block_key = {
            name: block[name][0].as_py() for name in [*keys, *BLOCK_ID_SCHEMA.names]
        }
        head = {"head_close": close, "head_volume": volume}
        return pa.Table.from_pylist(
            [block_key | head | tail_state._asdict()], summary_arrow_schema
        )

    def accumulate_states(summaries: pa.Table) -> pa.Table:
        state, state_rows = recurrences.blank(), []
        for row in summaries.sort_by(BLOCK_COLUMN).to_pylist():
            if row[BLOCK_COLUMN] == _BEFORE:
                state = row_to_state(row)
                continue
            state_rows.append(row | state._asdict())
            close = np.array(row["head_close"])
            volume = np.array(row["head_volume"])
            state = recurrences.absorb(state, close, volume, row_to_state(row))
        return pa.Table.from_pylist(
            [*state_rows, row | state._asdict() | {BLOCK_COLUMN: _AFTER}],
            state_arrow_schema,
        )

    summaries_df = (
        series.to_blocks()
        .select(
            *keys, *BLOCK_ID_SCHEMA.names, *series.order, "close", "volume", "is_closed"
        )
        .groupBy(*series.block_keys)
        .applyInArrow(summarize_block, record(schema, _HEAD_SCHEMA))
    )
    if previous_states_df is not None:
        initial_states_df = previous_states_df.where(
            col(BLOCK_COLUMN) == _AFTER
        ).withColumn(BLOCK_COLUMN, lit(_BEFORE))
        summaries_df = summaries_df.unionByName(
            initial_states_df, allowMissingColumns=True
        )
    return (
        repartition_by_key(summaries_df, keys)
        .groupBy(*keys)
        .applyInArrow(accumulate_states, schema)
    )


def get_final_states(states_df: DataFrame) -> DataFrame:
    """Return the state after each series' last block from the output of ``memories``."""
    return states_df.where(col(BLOCK_COLUMN) == _AFTER).drop(*BLOCK_ID_SCHEMA.names)


def to_final_states(df: DataFrame, keys: list[str]) -> DataFrame:
    """Convert one state row per series to the format that ``memories`` expects for ``previous_states_df``."""
    block_columns = dict(zip(BLOCK_ID_SCHEMA.names, (lit(_AFTER), lit(False))))
    return df.select(*keys, *INDICATOR_STATE_SCHEMA.names).withColumns(block_columns)


def compute_indicators_from_states(
    series: Series, states_df: DataFrame | None, config: Indicators
) -> DataFrame:
    """Add the configured indicators to every row. Blocks missing from ``states_df`` start from an empty state."""
    recurrences = Recurrences(config)
    input_schema = series.to_frame().schema
    schema = record(input_schema, **dict.fromkeys(config.columns, DOUBLE))
    sort_keys = [(name, "ascending") for name in series.order]

    def compute_block(block: pa.Table, initial_state: pa.Table | None) -> pa.Table:
        state = (
            row_to_state(initial_state.to_pylist()[0])
            if initial_state
            else recurrences.blank()
        )
        block = block.select(input_schema.names).sort_by(sort_keys)
        values, _ = recurrences.run(
            state,
            *(block[name].to_numpy() for name in ("close", "volume", "is_closed"))
        )
        for name in config.columns:
            block = block.append_column(
                name, pa.array(values[name], mask=~np.isfinite(values[name]))
            )
        return block

    if states_df is None:
        return series.rows.groupBy(*series.block_keys).applyInArrow(
            lambda block: compute_block(block, None), schema
        )
    return cogroup(
        series.rows, states_df.where(col(BLOCK_COLUMN) != _AFTER), series.block_keys
    ).applyInArrow(compute_block, schema)


def row_to_state(row: dict) -> IndicatorState:
    return IndicatorState(
        row["candles"],
        np.array(row["closes"], dtype=float),
        np.array(row["levels"], dtype=float),
    )
