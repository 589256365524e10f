import pyarrow.parquet as pq
import pytest

from tests.builders import candle, configured, append_input_file
from tests.compare import assert_same_rows, data_dir, run_sql
from tickloom.cli import main
from tickloom.operators import messages
from tickloom.operators.periods import Indicators
from tickloom.operators.series import BLOCK_ROWS_SETTING
from tickloom.plans.indicators import INDICATOR_REVISIONS_SQL
from tickloom.schemas import INDICATOR_ROW_SCHEMA, MESSAGE_SCHEMA
from tickloom.sources.catalog import stream_table
from tickloom.sources.tables import AppendLog
from tickloom.streaming import live
from tickloom.streaming.indicators import indicator_table
from tickloom.streaming.service import Service


def test_micro_batch_updates_state_only_for_pairs_in_batch(spark, tmp_path):
    config = Indicators(sma=(2,))
    service = Service(f"{tmp_path}/home")
    output_table = indicator_table(f"{tmp_path}/table", config)
    first_batch = [candle(0, 1.0, pair=f"P{i}/USD", seq=2**60 + i) for i in range(30)]
    for rows in (first_batch, [candle(1, 3.0, pair="P7/USD", seq=2**60 + 31)]):
        updates = stream_table(
            spark, append_input_file(tmp_path, "candle_updates", rows), "candle_updates"
        )
        query = live.follow_indicators(
            updates, service, table=output_table, chosen=config
        )

    (state_metrics,) = query.lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (30, 1)
    assert output_table.read(spark).select("pair", "sma_2").dropna().collect() == [
        ("P7/USD", 2)
    ]
    with pytest.raises(ValueError, match="other settings"):
        live.follow_indicators(updates, service)


def test_backlog_too_large_for_state_store_can_be_resumed_in_blocks(spark, tmp_path):
    input_dir = data_dir("sf0.001")
    rows = pq.read_table(f"{input_dir}/candle_updates.parquet").sort_by("seq")
    command = f"indicators --format rows --input {tmp_path}/candle_updates.parquet --output {tmp_path}/topic --home"
    append_input_file(tmp_path, "candle_updates", rows[:300])
    main(f"{command} {tmp_path}/live --state-store".split())
    append_input_file(tmp_path, "candle_updates", rows[300:])
    with configured(spark, {BLOCK_ROWS_SETTING: 3}), pytest.raises(
        Exception, match="take over"
    ):
        main(f"{command} {tmp_path}/live --state-store".split())

    main(f"{command} {tmp_path}/backlog --after {tmp_path}/live".split())

    published = messages.decode_trusted(
        AppendLog(f"{tmp_path}/topic", MESSAGE_SCHEMA).read(spark), INDICATOR_ROW_SCHEMA
    )
    assert_same_rows(
        published.select("seq", *INDICATOR_ROW_SCHEMA.names),
        run_sql(INDICATOR_REVISIONS_SQL, input_dir),
    )
