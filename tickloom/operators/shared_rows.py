"""Statistics over many heavily overlapping series, such as hourly runs on a sliding window.

Duplicating a row for every series that contains it multiplies the data Spark sorts and shuffles. Instead, each row is
shuffled once, and the task that processes a pair selects each of its series from a single matrix.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.schemas import record


@dataclass(frozen=True)
class SharedExamples:
    """Complete examples, each stored once with ``place`` (position in its pair) and ``uses`` (``target`` per ``run``).

    The first of ``keys`` identifies the run and the rest identify the pair. Each pair must fit in a single block.
    """

    stored: DataFrame
    keys: tuple[str, ...]

    def summarized(
        self,
        columns: Sequence[str],
        summarize: Callable[[np.ndarray], Iterable[tuple]],
        summary_schema: StructType,
    ) -> DataFrame:
        """Apply ``summarize`` to each series' time-ordered ``columns``, returning its keys and ``summary_schema`` rows."""
        pair_keys = list(self.keys[1:])
        schema = record(
            self.stored.selectExpr(
                f"uses[0].run AS `{self.keys[0]}`", *pair_keys
            ).schema,
            summary_schema,
        )
        arrow_schema = to_arrow_schema(schema)
        is_target = np.array(columns) == "target"
        shared_columns = [name for name in columns if name != "target"]

        def summarize_pair(examples: pa.Table) -> pa.Table:
            examples, key_values = examples.sort_by("place"), [
                examples[key][0].as_py() for key in pair_keys
            ]
            uses = examples["uses"].combine_chunks()
            row_indices = pc.list_parent_indices(uses).to_numpy()
            runs, targets = (
                uses.flatten().field(name).to_numpy() for name in ("run", "target")
            )
            matrix, summary_rows = np.zeros((len(examples), len(columns))), []
            for column_index in np.flatnonzero(~is_target):
                matrix[:, column_index] = examples[columns[column_index]].to_numpy()
            for run in np.unique(runs):
                run_mask = runs == run
                values = matrix[row_indices[run_mask]]
                values[:, is_target] = targets[run_mask, None]
                summary_rows += [(run, *key_values, *row) for row in summarize(values)]
            return pa.table(
                [
                    [row[column_index] for row in summary_rows]
                    for column_index in range(len(schema))
                ],
                schema=arrow_schema,
            )

        projected_df = self.stored.select(
            *dict.fromkeys([*pair_keys, "place", "uses", *shared_columns])
        )
        return projected_df.groupBy(*pair_keys).applyInArrow(summarize_pair, schema)
