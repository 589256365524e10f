"""Numeric column helpers that treat null, NaN and infinite values as missing."""

import math
import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    lit,
    nanvl,
    pmod,
    struct,
    try_subtract,
)


def column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def named_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))


def finite_or_null(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    if isinstance(value, str):
        return expr(finite_or_null_sql(value))
    # Modulo infinity preserves finite values and maps infinities to NaN, so the expression is evaluated only once.
    return nanvl(value % math.inf, lit(None))


def finite_or_null_sql(col_name: str) -> str:
    """Return ``finite_or_null`` as SQL, which for wide rows is much faster to send to the JVM than a Column tree."""
    # Spark orders NaN above infinity, so one comparison covers both.
    return f"if(abs(`{col_name}`) < double('Infinity'), `{col_name}`, NULL)"


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round an integer value down to the nearest multiple of ``step``."""
    value = column(value)
    return try_subtract(value, pmod(value, lit(step)))


def floor_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward negative infinity. Exact for all 64-bit values."""
    value = column(value)
    return call_function("div", value, lit(divisor)) - (value % divisor < 0).cast(
        "long"
    )


def ceil_div(value: Column | str, divisor: Column | int) -> Column:
    """Divide by a positive integer, rounding toward positive infinity."""
    value = column(value)
    return call_function("div", value, lit(divisor)) + (value % divisor > 0).cast(
        "long"
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row. Conditions must not be null."""
    return reduce(operator.add, (condition.cast("int") for condition in conditions))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(operator.or_, conditions)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(operator.and_, conditions)
