"""Column expressions shared by the text operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    element_at,
    from_json,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from tickloom.functions.numbers import column

_SCAN_BLOCK = 256


def clean_text(text: Column | str = "text") -> Column:
    """Cast to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column(text).cast("string"), lit("")))


def row_key() -> Column:
    """Build the ``key`` column for joining results back to documents, even if ``doc_id`` is null or duplicated."""
    return struct("doc_id", xxhash64(clean_text()).alias("text_hash")).alias("key")


def plain_words(text: Column | str = "text") -> Column:
    """Tokenize text into lowercase alphanumeric words."""
    return regexp_extract_all(lower(clean_text(text)), lit(r"[\p{L}\p{N}]+"), 0)


def constant(value: list | dict, data_type: str) -> Column:
    """Build a nested literal of ``data_type``, sent to the JVM as a single JSON string regardless of size."""
    return from_json(lit(json.dumps(value)), data_type)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Spark does not eliminate common subexpressions in lambdas."""
    return transform(array(value), lambda bound: body(bound))[0]


def offsets(lengths: Column) -> Column:
    """Return the prefix sums of ``lengths``: each element's 0-based start offset, followed by the total."""

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: concat(acc, array(element_at(acc, -1) + x)),
        )

    def scan_blocks(blocks: Column) -> Column:
        return aggregate(
            blocks,
            array(lit(0)),
            lambda acc, block: concat(
                acc, F.slice(scan(block, element_at(acc, -1)), 2, _SCAN_BLOCK)
            ),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(0), size(values), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start + 1, _SCAN_BLOCK))

    # Each scan step copies the accumulator, so append a block at a time to limit copying on long arrays.
    return scan_blocks(let(lengths, split_into_blocks))
