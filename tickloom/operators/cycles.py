"""Periodicity analysis of time series: partial autocorrelations, periodograms and cycle detection."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    expr,
    format_string,
    lit,
    posexplode,
    reverse,
    signum,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickloom.functions.numbers import finite_or_null, floor_div, named_struct
from tickloom.functions.times import SECOND_MS
from tickloom.operators.alerts import MIN_CYCLES
from tickloom.operators.profiling import compute_autocorrelations
from tickloom.operators.rows import drop_incomplete, sum_vectors
from tickloom.operators.series import Series
from tickloom.schemas import BOOLEAN, DOUBLE, INT, TEXT, record

CYCLE = record(
    column_name=TEXT,
    position=INT,
    period_seconds=DOUBLE,
    variance_share=DOUBLE,
    prominence=DOUBLE,
    is_cycle=BOOLEAN,
)

# A variance or power below this fraction of the total is treated as floating-point error.
TOLERANCE = 1e-12

# Half-width of the frequency band that a peak is compared with, in cycles per observed span.
NEIGHBOUR_CYCLES = 16


def partial_autocorrelations(
    examples: Series, columns: Sequence[str], max_lag: int = 60
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) per pair and column, for lags below half the pair's row count.

    Each value is the last coefficient of the Yule-Walker equations of that order, or null for a constant column. Rows
    are reduced to sums of lagged products block by block, so the recursion only sees ``max_lag`` values per column.
    """
    keys = list(examples.keys)
    bounds = {
        f"{prefix}_{name}": agg(name)
        for name in columns
        for prefix, agg in (("low", F.min), ("high", F.max))
    }
    # Min-max scale to [0, 1] to avoid overflow, and precision loss when a column's changes are small next to its mean.
    scaled_cols = {
        x: expr(f"try_divide(double({x}) - low_{x}, double(high_{x}) - low_{x})")
        for x in columns
    }
    normalized = (
        examples.narrowed(*columns)
        .totals(**bounds)
        .with_columns(**scaled_cols)
        .drop(*bounds)
        .materialized()
    )

    by_lag = sort_array(collect_list(struct("lag", "autocorrelation")))[
        "autocorrelation"
    ].alias("by_lag")
    acf_df = (
        compute_autocorrelations(normalized, columns, max_lag)
        .groupBy(*keys, "column_name")
        .agg(by_lag)
    )
    with_counts_df = acf_df.join(normalized.rows.groupBy(*keys).count(), keys)
    pacf_df = with_counts_df.select(
        "*", posexplode(_durbin_levinson(col("by_lag"))).alias("place", "partial")
    )
    lag = col("place") + 1
    pacf = finite_or_null("partial")
    clipped_pacf = (
        when(F.abs(pacf) > 1, signum(pacf))
        .otherwise(pacf)
        .alias("partial_autocorrelation")
    )
    return pacf_df.where(2 * lag < col("count")).select(
        *keys, "column_name", lag.alias("lag"), clipped_pacf
    )


def _durbin_levinson(autocorrelations: Column) -> Column:
    """Convert autocorrelations at lags 1, 2, ... to partial autocorrelations with the Durbin-Levinson recursion."""

    def solve_next_order(state: Column, correlation: Column) -> Column:
        weights = state["weights"]
        previous_correlations = reverse(F.slice(autocorrelations, 1, size(weights)))
        explained = aggregate(
            zip_with(weights, previous_correlations, lambda a, b: a * b),
            lit(0.0),
            lambda acc, x: acc + x,
        )

        def update_state(pacf: Column) -> Column:
            return named_struct(
                weights=array_append(
                    zip_with(weights, reverse(weights), lambda a, b: a - pacf * b), pacf
                ),
                unexplained=state["unexplained"] * (1 - pacf * pacf),
                partials=array_append(state["partials"], pacf),
            )

        return transform(
            array(try_divide(correlation - explained, state["unexplained"])),
            update_state,
        )[0]

    state_type = (
        "struct<weights: array<double>, unexplained: double, partials: array<double>>"
    )
    return aggregate(
        autocorrelations,
        struct(array(), lit(1.0), array()).cast(state_type),
        solve_next_order,
    )["partials"]


@dataclass(frozen=True)
class SpectrumConfig:
    """Settings for Bartlett's method (1950), which sums the periodograms of time segments of ``segment`` candles.

    Harmonic ``k``, from 1 to ``segment``, has a period of ``2 * segment / k`` candles. A cycle must repeat a few times
    within a segment to be detected. ``false_alarm`` is the approximate false positive rate per column on pure noise.
    """

    candle_seconds: int = 60
    segment: int = 4096
    false_alarm: float = 0.001

    def __post_init__(self) -> None:
        if (
            self.candle_seconds < 1
            or self.segment < 4 * MIN_CYCLES
            or not 0 < self.false_alarm < 1
        ):
            raise ValueError(
                f"a segment needs {4 * MIN_CYCLES} candles or more, and the false alarm rate is a share"
            )

    @property
    def least_prominence(self) -> float:
        """Cycle detection threshold. Noise power is exponentially distributed, with geometric mean ``mean / exp(euler_gamma)``."""
        return float(np.log(self.segment / self.false_alarm) * np.exp(np.euler_gamma))


def periodograms(
    df: DataFrame,
    columns: Sequence[str],
    config: SpectrumConfig = SpectrumConfig(),
    keys: Sequence[str] = ("pair",),
) -> DataFrame:
    """Compute ``shares``, the fraction of detrended variance at each harmonic, per pair and non-constant column.

    Incomplete rows are dropped. Phases are derived from window start times, so gaps cause no phase shift. Each UDF
    group is one segment, whose size is bounded by its duration. ``span`` is how many candles a typical segment covers.
    """
    schema = record(df.select(*keys).schema, column_name=TEXT, sums=ArrayType(DOUBLE))

    def compute_segment_periodogram(segment: pa.Table) -> pa.Table:
        slots = segment["slot"].to_numpy() % config.segment
        times, sums = slots - slots.mean(), []
        for name in columns:
            values = segment[name].to_numpy() - segment[name].to_numpy().min()
            residuals = (
                values - values.mean() - times * (times @ values) / (times @ times or 1)
            )
            amplitudes = np.fft.rfft(np.bincount(slots, residuals), 2 * config.segment)[
                1:
            ]
            totals = [
                len(slots),
                len(slots) * (np.ptp(slots) + 1),
                values @ values,
                residuals @ residuals,
            ]
            sums.append(np.append(totals, 2 * np.abs(amplitudes) ** 2 / len(slots)))
        key_table = (
            segment.select(list(keys))
            .take([0] * len(columns))
            .append_column("column_name", pa.array(columns))
        )
        return key_table.append_column("sums", pa.array(sums))

    slot = floor_div("window_start_ms", config.candle_seconds * SECOND_MS)
    segmented_df = drop_incomplete(df, ["window_start_ms", *columns]).select(
        *keys,
        slot.alias("slot"),
        floor_div(slot, config.segment).alias("segment"),
        *(col(name).cast("double") for name in columns),
    )
    group_keys = [*keys, "column_name"]
    sums = col("sums")
    summed_df = sum_vectors(
        segmented_df.groupBy(*keys, "segment").applyInArrow(
            compute_segment_periodogram, schema
        ),
        group_keys,
        "sums",
    )
    shares = transform(
        F.slice(sums, 5, config.segment), lambda power: power / sums[3]
    ).alias("shares")
    return summed_df.where(finite_or_null(sums[3]) > TOLERANCE * sums[2]).select(
        *group_keys, (sums[1] / sums[0]).alias("span"), shares
    )


def strongest_cycles(
    spectra: DataFrame, config: SpectrumConfig = SpectrumConfig(), count: int = 3
) -> DataFrame:
    """Return the ``count`` most prominent peaks per row of ``periodograms``, flagging the statistically significant ones.

    Prices have most of their power at long periods, whether or not they are cyclic. A peak's ``prominence`` is
    therefore its power divided by the geometric mean of the power at the surrounding frequencies.
    """
    keys = [
        name
        for name in spectra.columns
        if name not in ("column_name", "span", "shares")
    ]
    schema = record(spectra.select(*keys).schema, CYCLE)
    arrow_schema = to_arrow_schema(schema)

    def find_peaks_in_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            peak_rows = [
                row | peak
                for row, shares in zip(
                    batch.drop_columns("shares").to_pylist(), batch["shares"]
                )
                for peak in _find_peaks(
                    shares.values.to_numpy(), row["span"], config, count
                )
            ]
            yield pa.RecordBatch.from_pylist(peak_rows, arrow_schema)

    return spectra.mapInArrow(find_peaks_in_batches, schema)


def cycle_alerts(
    examples: Series, features: Sequence[str], config: SpectrumConfig = SpectrumConfig()
) -> DataFrame:
    """Return a ``cyclic`` alert for each feature with a significant cycle, in the schema of ``alerts.feature_alerts``."""
    top_peaks_df = strongest_cycles(
        periodograms(examples.rows, features, config, examples.keys), config, count=1
    )
    return top_peaks_df.where("is_cycle").select(
        *examples.keys,
        "column_name",
        lit("cyclic").alias("alert"),
        col("prominence").alias("statistic"),
        lit(config.least_prominence).alias("threshold"),
        format_string("%.1f minutes", col("period_seconds") / 60).alias("detail"),
    )


def _find_peaks(
    shares: np.ndarray, span: float, config: SpectrumConfig, count: int
) -> Iterator[dict]:
    bins_per_cycle = int(np.ceil(2 * config.segment / span))
    peak_bins = (
        np.flatnonzero((shares[1:-1] > shares[:-2]) & (shares[1:-1] >= shares[2:])) + 1
    )
    peak_bins = peak_bins[peak_bins + 1 >= MIN_CYCLES * bins_per_cycle]
    half_width = np.minimum(NEIGHBOUR_CYCLES * bins_per_cycle, peak_bins)
    start = peak_bins - half_width
    stop = np.minimum(peak_bins + half_width + 1, len(shares))
    log_cumsum = np.append(0, np.log(shares + TOLERANCE).cumsum())
    prominences = shares[peak_bins] / np.exp(
        (log_cumsum[stop] - log_cumsum[start]) / (stop - start)
    )
    for rank, peak in enumerate(
        np.argsort(-prominences.round(6), kind="stable")[:count], 1
    ):
        yield {
            "position": rank,
            "period_seconds": 2
            * config.segment
            * config.candle_seconds
            / (peak_bins[peak] + 1),
            "variance_share": shares[peak_bins[peak]],
            "prominence": prominences[peak],
            "is_cycle": prominences[peak] >= config.least_prominence,
        }
