"""Alerts for features that are likely to cause problems for a linear model.

Each test is a small regression that needs only the covariances between the features, their first and lagged
differences, time and a few Fourier terms. Cross-product sums are computed per block in parallel, then aggregated by
Spark into one matrix per pair.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from tickloom.functions.times import DAY_MS, HOUR_MS, MINUTE_MS
from tickloom.operators.rows import sum_vectors
from tickloom.operators.series import Series
from tickloom.operators.shared_rows import SharedExamples
from tickloom.schemas import DOUBLE, FEATURE_COLUMNS, TEXT, record

ALERT = record(
    column_name=TEXT, alert=TEXT, statistic=DOUBLE, threshold=DOUBLE, detail=TEXT
)

# The 5 percent critical value of the Dickey-Fuller test with a constant, as a polynomial in 1 / n (MacKinnon, 2010).
UNIT_ROOT_CRITICAL = (-2.86154, -2.8903, -4.234)

# A feature is seasonal if one of these cycles, observed at least MIN_CYCLES times, explains at least SEASONAL_SHARE of
# its detrended variance.
CYCLES_MS = {
    "15 minutes": 15 * MINUTE_MS,
    "30 minutes": 30 * MINUTE_MS,
    "1 hour": HOUR_MS,
    "4 hours": 4 * HOUR_MS,
    "8 hours": 8 * HOUR_MS,
    "12 hours": 12 * HOUR_MS,
    "1 day": DAY_MS,
    "1 week": 7 * DAY_MS,
}
MIN_CYCLES = 4
SEASONAL_SHARE = 0.3

REDUNDANT_CORRELATION = 0.9

# Relative tolerance below which a residual variance is treated as floating-point error.
_TOLERANCE = 1e-9


def feature_alerts(
    examples: Series,
    features: Sequence[str] = FEATURE_COLUMNS,
    candle_seconds: int = 60,
    min_unit_root_rows: int = 20,
    shared: SharedExamples | None = None,
) -> DataFrame:
    """Return one row per pair, feature and ``alert``, with the ``statistic`` that crossed its ``threshold``.

    - ``constant``: the feature has a single value. No other alert is raised for it.
    - ``non_stationary``: an augmented Dickey-Fuller test with one lag fails to reject a unit root.
    - ``seasonal``: a sinusoid with the period named in ``detail`` explains much of the detrended variance.
      Phases are derived from window timestamps, so gaps in a series do not distort them.
    - ``redundant``: the feature is strongly correlated with the one named in ``detail``.
    - ``untested``: the pair has too few rows for the test named in ``detail``. The other tests still apply.

    Every test uses all rows, but the Dickey-Fuller test uses the first two rows of a series only as lags.
    If overlapping series are also passed as ``shared`` rows, each row is shuffled at most once.
    """

    def compute_series_alerts(values: np.ndarray) -> Iterator[tuple]:
        current = values - values.min(axis=0)
        indices = np.arange(len(values))
        has_lags = indices >= 2
        sums = _products(
            current,
            current[indices - has_lags],
            current[indices - 2 * has_lags],
            has_lags,
        )
        return _generate_alerts(sums, features, candle_seconds, min_unit_root_rows)

    if shared:
        return shared.summarized(
            ["window_start_ms", *features], compute_series_alerts, ALERT
        )

    keys = list(examples.keys)
    schema = record(examples.rows.select(*keys).schema, ALERT)
    arrow_schema = to_arrow_schema(schema)

    def run_tests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            alert_rows = [
                key_values | dict(zip(ALERT.names, alert))
                for key_values, sums in zip(
                    batch.select(keys).to_pylist(), batch["sums"]
                )
                for alert in _generate_alerts(
                    sums.values.to_numpy(), features, candle_seconds, min_unit_root_rows
                )
            ]
            yield pa.RecordBatch.from_pylist(alert_rows, arrow_schema)

    return _product_sums(examples, features).mapInArrow(run_tests, schema)


def _product_sums(examples: Series, features: Sequence[str]) -> DataFrame:
    """Compute each pair's cross-product sums, once over all rows and once over the rows that have both lags.

    The variables are the intercept, time, the Fourier terms, the features, and their first and lagged differences.
    """
    keys = list(examples.keys)
    schema = record(examples.rows.select(*keys).schema, sums=ArrayType(DOUBLE))

    def with_lags(df: DataFrame, window: WindowSpec) -> DataFrame:
        lags = concat(*(F.lag("values", lag).over(window) for lag in (1, 2)))
        recent = concat("values", coalesce(lags, concat("values", "values")))
        return df.withColumns({"recent": recent, "has_past": lags.isNotNull()})

    def aggregate_block(block: pa.Table) -> pa.Table:
        recent = (
            block["recent"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(block), 3, -1)
        )
        sums = _products(
            recent[:, 0], recent[:, 1], recent[:, 2], block["has_past"].to_numpy()
        )
        return block.select(keys).slice(0, 1).append_column("sums", pa.array([sums]))

    # Subtract each column's minimum to preserve precision and make constant columns exactly 0.
    columns = ["window_start_ms", *features]
    with_minimums = examples.narrowed(*columns).totals(
        **{f"least_{name}": F.min(name) for name in columns}
    )
    values = expr(
        f"array({', '.join(f'double({name} - least_{name})' for name in columns)})"
    )
    shifted = with_minimums.with_columns(values=values).narrowed("values")
    lagged = shifted.looking_back(2, ["values"], with_lags).rows.select(
        *examples.block_keys, "recent", "has_past"
    )
    sums = lagged.groupBy(*examples.block_keys).applyInArrow(aggregate_block, schema)
    return sum_vectors(sums, keys, "sums") if examples.is_cut else sums


def _products(
    current: np.ndarray, lag1: np.ndarray, lag2: np.ndarray, has_lags: np.ndarray
) -> np.ndarray:
    """Compute the flattened cross-product sums from rows of time and feature values and their first two lags."""
    angles = 2 * np.pi * current[:, :1] / np.array(list(CYCLES_MS.values()))
    time_terms = [np.ones(len(current)), current[:, 0], np.sin(angles), np.cos(angles)]
    design_matrix = np.column_stack(
        [*time_terms, current[:, 1:], (current - lag1)[:, 1:], (lag1 - lag2)[:, 1:]]
    )
    lagged_rows = design_matrix[has_lags]
    initial_rows = design_matrix[~has_lags]
    lagged_products = lagged_rows.T @ lagged_rows
    return np.ravel([lagged_products + initial_rows.T @ initial_rows, lagged_products])


def _covariance(products: np.ndarray) -> np.ndarray:
    """Convert cross-product sums to a covariance matrix, zeroing the entries of numerically constant columns."""
    row_count = max(products[0, 0], 1)
    covariance = (
        products / row_count - np.outer(products[0], products[0]) / row_count**2
    )
    has_variance = np.diag(covariance) > _TOLERANCE * np.diag(products) / row_count
    return np.where(np.outer(has_variance, has_variance), covariance, 0)


def _generate_alerts(
    sums: np.ndarray,
    features: Sequence[str],
    candle_seconds: int,
    min_unit_root_rows: int,
) -> Iterator[tuple]:
    feature_offset = 2 + 2 * len(CYCLES_MS)
    products, lagged_products = sums.reshape(2, feature_offset + 3 * len(features), -1)
    row_count = products[0, 0]
    adf_row_count = max(lagged_products[0, 0], 4)
    covariance = _covariance(products)
    lagged_cov = _covariance(lagged_products)
    has_variance = np.diag(covariance) > 0
    basis = np.eye(len(covariance))
    critical_value = sum(
        coef / adf_row_count**power for power, coef in enumerate(UNIT_ROOT_CRITICAL)
    )
    detectable_periods_ms = [
        period_ms
        for period_ms in CYCLES_MS.values()
        if 2 * candle_seconds * 1000 < period_ms
    ]
    min_seasonal_rows = (
        MIN_CYCLES * min(detectable_periods_ms) / (candle_seconds * 1000)
    )
    fourier_terms = {
        name: basis[[2 + index, 2 + len(CYCLES_MS) + index]]
        for index, (name, period_ms) in enumerate(CYCLES_MS.items())
        if min(detectable_periods_ms)
        <= period_ms
        <= row_count * candle_seconds * 1000 / MIN_CYCLES
    }

    levels, diffs, lagged_diffs = basis[feature_offset:].reshape(
        3, len(features), 1, len(basis)
    )
    adf_r2, slopes = _partial_r_squared(lagged_cov, diffs, levels - diffs, lagged_diffs)
    adf_stats = np.sign(slopes[:, 0]) * np.sqrt(
        (adf_row_count - 3) * adf_r2 / np.maximum(1 - adf_r2, _TOLERANCE)
    )
    seasonal_r2 = {
        cycle: _partial_r_squared(covariance, levels, terms, basis[1:2])[0]
        for cycle, terms in fourier_terms.items()
    }
    col_indices = feature_offset + np.arange(len(features))
    feature_cov = covariance[np.ix_(col_indices, col_indices)]
    varying_indices = np.flatnonzero(has_variance[col_indices]).tolist()
    with np.errstate(invalid="ignore"):
        abs_corr = np.minimum(
            np.abs(feature_cov)
            / np.sqrt(np.outer(np.diag(feature_cov), np.diag(feature_cov))),
            1.0,
        ).tolist()

    for i, (name, col_index) in enumerate(zip(features, col_indices)):
        if products[col_index, col_index] == 0:
            yield name, "constant", 1.0, 1.0, None
            continue

        if row_count < min_unit_root_rows:
            yield name, "untested", row_count, float(
                min_unit_root_rows
            ), "non_stationary"
        elif adf_stats[i] > critical_value:
            yield name, "non_stationary", adf_stats[i], critical_value, None

        max_r2, cycle = max(
            ((r2[i], cycle) for cycle, r2 in seasonal_r2.items()), default=(0.0, None)
        )
        if not fourier_terms:
            yield name, "untested", row_count, min_seasonal_rows, "seasonal"
        elif max_r2 >= SEASONAL_SHARE:
            yield name, "seasonal", max_r2, SEASONAL_SHARE, cycle

        correlations = [
            (abs_corr[i][j], features[j]) for j in varying_indices if j != i
        ]
        max_corr, correlated_feature = max(correlations, default=(0.0, None))
        if max_corr >= REDUNDANT_CORRELATION:
            yield name, "redundant", max_corr, REDUNDANT_CORRELATION, correlated_feature


def _partial_r_squared(
    covariance: np.ndarray,
    responses: np.ndarray,
    predictors: np.ndarray,
    controls: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the partial R-squared and slopes of each response on its predictors, adjusted for its control variable.

    Each variable is a row of weights on the columns of ``covariance``. The other arguments hold one matrix of such rows
    per regression; a single matrix of predictors or controls is broadcast to all regressions.
    """
    parts = [
        np.broadcast_to(part, (len(responses), *part.shape[-2:]))
        for part in (controls, responses, predictors)
    ]
    variables = np.concatenate(parts, axis=1)
    joint_cov = variables @ covariance @ variables.mT
    control_var = joint_cov[:, :1, :1]
    residual_cov = joint_cov - np.divide(
        joint_cov[:, :1].mT * joint_cov[:, :1],
        control_var,
        out=np.zeros_like(joint_cov),
        where=control_var > 0,
    )
    is_testable = (
        residual_cov[:, 1, 1] > _TOLERANCE * joint_cov[:, 1, 1]
    ) & np.isfinite(residual_cov).all(axis=(1, 2))
    # Use the identity matrix for degenerate regressions, so their R-squared and slopes are 0.
    residual_cov[~is_testable] = np.eye(residual_cov.shape[-1])
    slopes = (
        np.linalg.pinv(residual_cov[:, 2:, 2:], rtol=None) @ residual_cov[:, 2:, 1:2]
    )[..., 0]
    return ((slopes * residual_cov[:, 2:, 1]).sum(axis=1) / residual_cov[:, 1, 1]).clip(
        0.0, 1.0
    ), slopes
