"""Profiling jobs for training data, stored features and raw trades."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickloom.models.drift import DriftCheck, measure_drift
from tickloom.operators import alerts, cycles, profiling
from tickloom.operators.rows import filter_series
from tickloom.plans import DEFAULT_AS_OF_MS
from tickloom.plans import sql_parts as sql
from tickloom.plans.examples import load_complete_examples, load_labelled_rows
from tickloom.schemas import FEATURE_COLUMNS, MEASURE_COLUMNS, PRICE_COLUMNS
from tickloom.sources.catalog import read_table
from tickloom.sources.scratch import new_run_dir

_MONITORED_COLUMNS = ("close", "volume", "rsi_14")


def value_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Compute equal-width histograms of close and target for each pair."""
    return profiling.histograms(
        load_complete_examples(spark, data_dir), ["close", "target"], bins
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of open, high, low, close and target for each pair."""
    return profiling.correlations(
        load_complete_examples(spark, data_dir), [*PRICE_COLUMNS, "target"]
    )


def quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each pair's complete, training and test rows, missing values and distinct candles."""
    return profiling.compute_quality_metrics(load_labelled_rows(spark, data_dir))


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every feature and the target in each pair's training data."""
    return profiling.exact_profile(
        load_complete_examples(spark, data_dir), [*FEATURE_COLUMNS, "target"]
    )


def series_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 60
) -> DataFrame:
    """Compute the autocorrelation (ACF) of close, volume and RSI for each pair."""
    return profiling.compute_autocorrelations(
        load_complete_examples(spark, data_dir), ["close", "volume", "rsi_14"], max_lag
    )


def partial_autocorrelation(
    spark: SparkSession, data_dir: str, max_lag: int = 60
) -> DataFrame:
    """Compute the partial autocorrelation (PACF) of every feature and the target for each pair."""
    return cycles.partial_autocorrelations(
        load_complete_examples(spark, data_dir), [*FEATURE_COLUMNS, "target"], max_lag
    )


def series_cycles(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = _MONITORED_COLUMNS,
    segment: int = cycles.SpectrumConfig.segment,
) -> DataFrame:
    """Find the three most prominent periodogram peaks, at any period, in each pair's one-minute close, volume and RSI."""
    indicators_df = filter_series(
        read_table(spark, data_dir, "technical_indicators"), 60
    )
    spectrum_config = cycles.SpectrumConfig(segment=segment)
    return cycles.strongest_cycles(
        cycles.periodograms(indicators_df, columns, spectrum_config), spectrum_config
    )


def series_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag constant, non-stationary, seasonal, cyclic or redundant features in each pair's training data."""
    complete_examples = load_complete_examples(spark, data_dir).materialized()
    return alerts.feature_alerts(complete_examples).unionByName(
        cycles.cycle_alerts(complete_examples, MEASURE_COLUMNS)
    )


def approx_series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles and distinct counts for every stored one-minute feature in a single pass."""
    indicators_df = read_table(spark, data_dir, "technical_indicators")
    return profiling.compute_approx_profile(
        filter_series(indicators_df, 60), MEASURE_COLUMNS
    )


def approx_trade_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw trades by pair and day, with approximate price and size quantiles."""
    return profiling.compute_daily_trade_profile(read_table(spark, data_dir, "trades"))


def data_drift_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pairs: Sequence[str] | None = None,
    as_of_ms: int = DEFAULT_AS_OF_MS,
    lookback_days: int = DriftCheck.lookback_days,
    threshold: float = DriftCheck.threshold,
) -> DataFrame:
    """Flag the columns of each pair's training data that have drifted since its latest model was trained.

    The report is saved with its timestamp and the models compared, along with a list of pairs lacking a model or examples.
    """
    indicators_df, models_df = (
        read_table(spark, data_dir, name)
        for name in ("technical_indicators", "model_registry")
    )
    drift = measure_drift(
        indicators_df, models_df, as_of_ms, DriftCheck(lookback_days, threshold), pairs
    )
    report_df = drift.store(output or new_run_dir(spark, "drift"))
    return report_df.select(
        "pair",
        "column_name",
        "model_version",
        "reference_rows",
        "current_rows",
        "psi",
        "drifted",
    )


def _unpivot_sql(columns: list[str]) -> str:
    return f"""(
        SELECT pair, position, unnest({columns}) AS column_name, unnest([{", ".join(columns)}]::DOUBLE[]) AS value
        FROM {sql.EXAMPLES})"""


VALUE_HISTOGRAM_SQL = f"""
    WITH cells AS {_unpivot_sql(["close", "target"])},
    ranges AS (
        SELECT pair, column_name, if(min(value) = max(value), 0.5, 0) AS margin,
               min(value) - margin AS lo, max(value) + margin AS hi, avg(value) AS mean
        FROM cells GROUP BY pair, column_name),
    counts AS (
        SELECT pair, column_name, least(floor((value - lo) / (hi - lo) * 50), 49)::INTEGER AS bin, count(*) AS filled
        FROM cells JOIN ranges USING (pair, column_name) GROUP BY ALL)
    SELECT pair, column_name, bin, lo + bin * (hi - lo) / 50 AS bin_low, lo + (bin + 1) * (hi - lo) / 50 AS bin_high,
           coalesce(filled, 0) AS row_count, mean
    FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM ranges) LEFT JOIN counts USING (pair, column_name, bin)"""

FEATURE_CORRELATIONS_SQL = f"""
    WITH cells AS {_unpivot_sql([*PRICE_COLUMNS, "target"])}
    SELECT pair, a.column_name AS column_a, b.column_name AS column_b,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells AS a JOIN cells AS b USING (pair, position) GROUP BY ALL"""

QUALITY_METRICS_SQL = f"""
    SELECT pair, count(*) FILTER (missing = 0) AS total_rows, total_rows * 4 // 5 AS train_rows,
           total_rows - train_rows AS test_rows, sum(missing)::BIGINT AS missing_cells,
           count(DISTINCT (open, high, low, close)) FILTER (missing = 0) AS unique_ohlc
    FROM (SELECT *, len([x FOR x IN [{", ".join(MEASURE_COLUMNS)}, target] IF x IS NULL]) AS missing FROM {sql.LABELLED_ROWS})
    GROUP BY pair"""

SERIES_PROFILE_SQL = f"""
    SELECT pair, column_name, count(*) AS row_count, count(*) FILTER (value = 0) AS zeros,
           count(DISTINCT value) AS distinct_values, min(value) AS min, max(value) AS max, avg(value) AS mean,
           stddev_samp(value) AS stddev, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS p75,
           if(distinct_values > 1, avg(d ** 3) / avg(d ** 2) ** 1.5, NULL) AS skewness,
           if(distinct_values > 1, avg(d ** 4) / avg(d ** 2) ** 2 - 3, NULL) AS kurtosis
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY pair, column_name) AS d
          FROM {_unpivot_sql([*FEATURE_COLUMNS, "target"])})
    GROUP BY pair, column_name"""

SERIES_AUTOCORRELATION_SQL = f"""
    WITH centred AS (
        SELECT *, value - avg(value) OVER series AS d, min(value) OVER series < max(value) OVER series AS varies
        FROM {_unpivot_sql(["close", "volume", "rsi_14"])} WINDOW series AS (PARTITION BY pair, column_name)),
    scaled AS (SELECT *, sum(d * d) OVER (PARTITION BY pair, column_name) AS squares FROM centred),
    lagged AS (SELECT *, unnest(range(1, 61))::INTEGER AS lag FROM scaled)
    SELECT a.pair, a.column_name, lag, sum(a.d * b.d / squares) FILTER (a.varies) AS autocorrelation
    FROM lagged AS a JOIN centred AS b
      ON a.pair = b.pair AND a.column_name = b.column_name AND b.position = a.position + lag
    GROUP BY ALL"""

PARTIAL_AUTOCORRELATION_SQL = f"""
    WITH RECURSIVE shifted AS (
        SELECT pair, column_name, position, value - min(value) OVER (PARTITION BY pair, column_name) AS value
        FROM {_unpivot_sql([*FEATURE_COLUMNS, "target"])}),
    listed AS (
        SELECT pair, column_name, list(value ORDER BY position) AS x, avg(value) AS mean FROM shifted GROUP BY ALL),
    centred AS (SELECT pair, column_name, [value - mean FOR value IN x] AS d FROM listed WHERE len(x) > 2),
    plain AS (
        SELECT pair, column_name,
               list(list_dot_product(d[: -1 - j], d[1 + j :]) / nullif(list_dot_product(d, d), 0) ORDER BY j) AS r
        FROM (SELECT *, unnest(range(1, least(61, (len(d) + 1) // 2))) AS j FROM centred) GROUP BY ALL),
    orders AS (
        SELECT pair, column_name, r, 1 AS lag, [r[1]] AS a, 1 - r[1] ** 2 AS unexplained FROM plain
        UNION ALL
        SELECT pair, column_name, r, lag + 1, list_append([a[j] - p * a[lag + 1 - j] FOR j IN range(1, lag + 1)], p),
               unexplained * (1 - p ** 2)
        FROM (SELECT *, (r[lag + 1] - list_sum([a[j] * r[lag + 1 - j] FOR j IN range(1, lag + 1)])) / unexplained AS p
              FROM orders WHERE lag < len(r)))
    SELECT pair, column_name, lag, a[lag] AS partial_autocorrelation FROM orders"""

SERIES_CYCLES_SQL = f"""
    WITH cells AS (
        SELECT pair, {sql.floor_to("window_start_ms", 4096 * 60000)} AS segment,
               (window_start_ms - segment) // 60000 AS slot, unnest({list(_MONITORED_COLUMNS)}) AS column_name,
               unnest([{", ".join(_MONITORED_COLUMNS)}]) AS given
        FROM technical_indicators WHERE candle_seconds = 60 AND {sql.all_finite(_MONITORED_COLUMNS)}),
    shifted AS (
        SELECT *, given - min(given) OVER part AS value, slot - avg(slot) OVER part AS t, count(*) OVER part AS n,
               max(slot) OVER part - min(slot) OVER part + 1 AS span
        FROM cells WINDOW part AS (PARTITION BY pair, column_name, segment)),
    detrended AS (
        SELECT *, value - avg(value) OVER part
                  - t * coalesce(sum(t * value) OVER part / nullif(sum(t * t) OVER part, 0), 0) AS d
        FROM shifted WINDOW part AS (PARTITION BY pair, column_name, segment)),
    totals AS (
        SELECT pair, column_name, sum(d * d) AS squares, ceil(8192 / avg(span))::INT AS per_cycle
        FROM detrended GROUP BY ALL HAVING squares > 1e-12 * sum(value * value)),
    powers AS (
        SELECT pair, column_name, k,
               2 * (sum(d * cos(pi() * k * slot / 4096)) ** 2 + sum(d * sin(pi() * k * slot / 4096)) ** 2) / n AS power
        FROM detrended, range(1, 4097) AS harmonics(k) GROUP BY pair, column_name, segment, n, k),
    shares AS (
        SELECT pair, column_name, k, per_cycle, least(16 * per_cycle, k - 1) AS reach, sum(power / squares) AS share
        FROM powers JOIN totals USING (pair, column_name) GROUP BY ALL),
    peaks AS (
        SELECT *, share / exp(avg(ln(share + 1e-12)) OVER (
                      PARTITION BY pair, column_name ORDER BY k ROWS BETWEEN reach PRECEDING AND reach FOLLOWING
                  )) AS prominence
        FROM shares WINDOW along AS (PARTITION BY pair, column_name ORDER BY k)
        QUALIFY share > lag(share) OVER along AND share >= lead(share) OVER along AND k >= 4 * per_cycle)
    SELECT pair, column_name,
           (row_number() OVER (PARTITION BY pair, column_name ORDER BY round(prominence, 6) DESC, k))::INT AS position,
           8192 * 60 / k AS period_seconds, share AS variance_share, prominence,
           prominence >= {cycles.SpectrumConfig().least_prominence} AS is_cycle
    FROM peaks QUALIFY position <= 3"""

DATA_DRIFT_SQL = f"""
    WITH latest AS (
        FROM model_registry
        QUALIFY row_number() OVER (PARTITION BY model_name ORDER BY model_version DESC, run_id DESC) = 1),
    sides AS (
        SELECT model_name, model_version, unnest([true, false]) AS is_reference,
               unnest([created_ms, {DEFAULT_AS_OF_MS}]) AS time_ms
        FROM latest),
    labelled AS (
        SELECT *, lead(close, 5) OVER series AS target
        FROM technical_indicators JOIN sides ON model_name = replace(pair, '/', '-') || '_60_300'
        WHERE candle_seconds = 60 AND window_end_ms <= time_ms AND window_start_ms > time_ms - 10 * 86400000
        WINDOW series AS (PARTITION BY pair, is_reference ORDER BY window_start_ms, window_end_ms)),
    cells AS (
        SELECT pair, model_version, is_reference, unnest({[*FEATURE_COLUMNS, "target"]}) AS column_name,
               unnest([{", ".join(FEATURE_COLUMNS)}, target]::DOUBLE[]) AS value
        FROM labelled WHERE {sql.all_finite([*MEASURE_COLUMNS, "target"])}),
    listed AS (
        SELECT pair, column_name, list(value ORDER BY value) AS sorted FROM cells WHERE is_reference GROUP BY ALL),
    deciles AS (
        SELECT pair, column_name, [sorted[k * (len(sorted) - 1) // 10 + 1] FOR k IN range(1, 10)] AS edges FROM listed),
    binned AS (SELECT *, len([e FOR e IN edges IF e < value]) AS bin FROM cells JOIN deciles USING (pair, column_name)),
    counts AS (
        SELECT pair, column_name, model_version, bin,
               count(*) FILTER (is_reference) AS earlier, count(*) FILTER (NOT is_reference) AS later
        FROM binned GROUP BY ALL),
    shares AS (
        SELECT *, sum(earlier) OVER own::BIGINT AS reference_rows, sum(later) OVER own::BIGINT AS current_rows,
               greatest(earlier / reference_rows, 0.0001) AS r, greatest(later / current_rows, 0.0001) AS c
        FROM counts WINDOW own AS (PARTITION BY pair, column_name))
    SELECT pair, column_name, model_version, reference_rows, current_rows, sum((c - r) * ln(c / r)) AS psi,
           psi >= 0.1 AS drifted
    FROM shares WHERE current_rows > 0 GROUP BY pair, column_name, model_version, reference_rows, current_rows"""
