"""SQL fragments shared by the jobs' DuckDB queries."""

from collections.abc import Iterable

from tickloom.schemas import (
    CANDLE_COLUMNS,
    FEATURE_COLUMNS,
    INDICATOR_COLUMNS,
    MEASURE_COLUMNS,
    OHLCV_COLUMNS,
)

CANDLE_SELECT_LIST = ", ".join(CANDLE_COLUMNS)
INDICATOR_ROW_SELECT_LIST = ", ".join((*CANDLE_COLUMNS, *INDICATOR_COLUMNS))


def finite_or_null(expr: str) -> str:
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def all_finite(columns: Iterable[str]) -> str:
    return (
        "coalesce(" + " AND ".join(f"isfinite({name})" for name in columns) + ", false)"
    )


def cleaned(table: str, double_columns: Iterable[str] = MEASURE_COLUMNS) -> str:
    """Build a subquery that replaces NaN and infinite values with null."""
    return f"(SELECT * REPLACE ({', '.join(f'{finite_or_null(name)} AS {name}' for name in double_columns)}) FROM {table})"


def floor_to(expr: str, step: int | str) -> str:
    return f"({expr} - (({expr} % {step}) + {step}) % {step})"


def whole_second_time(epoch_ms: str) -> str:
    return f"epoch_ms({floor_to(epoch_ms, 1000)})"


JSON_BODY = "CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END"


def json_text(expr: str) -> str:
    return f"CASE WHEN json_type({expr}) = 'VARCHAR' THEN ({expr}) ->> '$' END"


def json_double(expr: str) -> str:
    return finite_or_null(f"try_cast(({expr}) ->> '$' AS DOUBLE)")


def json_integer(expr: str, sql_type: str = "BIGINT") -> str:
    decimal_expr = f"try_cast(({expr}) ->> '$' AS DECIMAL(38, 12))"
    return f"CASE WHEN {decimal_expr} % 1 = 0 THEN try_cast({decimal_expr} AS {sql_type}) END"


RSI_LABEL = "CASE WHEN rsi_14 > 70 THEN 'OVERBOUGHT' WHEN rsi_14 < 30 THEN 'OVERSOLD' ELSE 'NEUTRAL' END"
TREND_LABEL = "CASE WHEN sma_7 > sma_21 THEN 'BULLISH' ELSE 'BEARISH' END"

COMPLETE_UPDATES = f"""(
    SELECT * FROM candle_updates
    WHERE {all_finite(OHLCV_COLUMNS)} AND pair IS NOT NULL AND candle_seconds IS NOT NULL
      AND window_start_ms IS NOT NULL AND window_end_ms IS NOT NULL)"""

# One-minute candle updates, flagged as closed when the pair's next update belongs to a different window.
MARKED_UPDATES = f"""(
    SELECT *, lead(seq) OVER arrival IS NULL AS is_open,
           coalesce(lead(window_start_ms) OVER arrival <> window_start_ms
                    OR lead(window_end_ms) OVER arrival <> window_end_ms, false) AS is_closed
    FROM {COMPLETE_UPDATES} WHERE candle_seconds = 60
    WINDOW arrival AS (PARTITION BY pair ORDER BY seq))"""


def windowed_trades(candle_seconds: int = 60, trades: str = "trades") -> str:
    """Build a subquery that assigns valid trades to tumbling windows and flags late arrivals."""
    window_start = floor_to("timestamp_ms", candle_seconds * 1000)
    return f"""(
        SELECT *, product_id AS pair, {window_start} AS window_start_ms, {window_start} + {candle_seconds * 1000} AS window_end_ms,
               {candle_seconds} AS candle_seconds,
               coalesce(max(timestamp_ms) OVER earlier >= {window_start} + {candle_seconds * 1000}, false) AS is_late
        FROM {trades}
        WHERE product_id IS NOT NULL AND timestamp_ms IS NOT NULL AND {all_finite(["price", "quantity"])}
        WINDOW earlier AS (PARTITION BY product_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))"""


def aggregate_candles(
    windowed_sql: str, condition: str = "true", order: str = "seq"
) -> str:
    return f"""(
        SELECT pair, first(price ORDER BY {order}) AS open, max(price) AS high, min(price) AS low,
               last(price ORDER BY {order}) AS close, sum(quantity) AS volume,
               window_start_ms, window_end_ms, candle_seconds
        FROM {windowed_sql} WHERE {condition} GROUP BY ALL)"""


def with_indicators(
    candles: str,
    periods: Iterable[int] = (7, 14, 21, 60),
    order: str = "window_start_ms",
    is_closed: str = "true",
) -> str:
    """Build a subquery that recomputes all indicators from each row and its preceding closed candles."""

    def build_history_sql(column: str) -> str:
        return f"list_append(coalesce(list({column}) FILTER ({is_closed}) OVER earlier, []), {column})"

    def build_ema_sql(values: str, period: int, alpha: str) -> str:
        seeded = f"list_prepend(list_avg({values}[:{period}]), {values}[{period + 1}:])"
        return f"if(len({values}) >= {period}, list_reduce({seeded}, lambda a, x: a + {alpha} * (x - a)), NULL)"

    def build_averages_sql(p: int) -> str:
        return f"""
            if(len(closes) >= {p}, list_avg(closes[-{p}:]), NULL) AS sma_{p},
            {build_ema_sql("closes", p, f"2 / {p + 1}")} AS ema_{p},
            {build_ema_sql("gains", p, f"1 / {p}")} AS gain_{p}, {build_ema_sql("losses", p, f"1 / {p}")} AS loss_{p}"""

    window_clause = f"""WINDOW earlier AS (
        PARTITION BY pair, candle_seconds ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    rsi_exprs = (
        f"if(gain_{p} + loss_{p} = 0, 0, 100 * gain_{p} / (gain_{p} + loss_{p})) AS rsi_{p}"
        for p in periods
    )
    return f"""(
        WITH listed AS (
            SELECT *, {build_history_sql("close")} AS closes, {build_history_sql("volume")} AS volumes FROM {candles} {window_clause}),
        changed AS (SELECT *, [closes[i + 1] - closes[i] FOR i IN range(1, len(closes))] AS changes FROM listed),
        sided AS (
            SELECT *, [greatest(d, 0) FOR d IN changes] AS gains, [greatest(-d, 0) FOR d IN changes] AS losses
            FROM changed),
        averaged AS (
            SELECT * EXCLUDE (closes, volumes, changes, gains, losses), len(closes) AS candle,
                   {", ".join(map(build_averages_sql, periods))},
                   {build_ema_sql("closes[8:]", 7, "2 / 8")} - {build_ema_sql("closes", 14, "2 / 15")} AS line,
                   volumes[1] + list_sum([sign(changes[i]) * volumes[i + 1] FOR i IN range(1, len(closes))]) AS obv
            FROM sided),
        lined AS (SELECT *, {build_history_sql("line")}[14:] AS lines FROM averaged {window_clause})
        SELECT *, {", ".join(rsi_exprs)}, if(candle >= 26, line, NULL) AS macd_7,
               if(candle >= 26, {build_ema_sql("lines", 9, "2 / 10")}, NULL) AS macdsignal_7,
               macd_7 - macdsignal_7 AS macdhist_7
        FROM lined)"""


LABELLED_ROWS = f"""(
    SELECT *, lead(close, 5) OVER (PARTITION BY pair ORDER BY window_start_ms, window_end_ms) AS target
    FROM {cleaned("technical_indicators")} WHERE candle_seconds = 60)"""

EXAMPLES = f"""(
    SELECT *, row_number() OVER (PARTITION BY pair ORDER BY window_start_ms, window_end_ms) AS position,
           count(*) OVER (PARTITION BY pair) * 4 // 5 AS train_rows,
           if(position <= train_rows, 'train', 'test') AS split
    FROM {LABELLED_ROWS} WHERE {all_finite([*MEASURE_COLUMNS, "target"])})"""

_FEATURE_LOOKUP = f"[{', '.join(FEATURE_COLUMNS)}][list_position({list(FEATURE_COLUMNS)}, term.feature)]"
_WEIGHTED_TERMS = f"[coalesce(term.weight * ({_FEATURE_LOOKUP} - term.mean) / term.scale, 'NaN') FOR term IN terms]"
PREDICTED_PRICE = finite_or_null(
    f"intercept + coalesce(list_sum({_WEIGHTED_TERMS}), 0)"
)
