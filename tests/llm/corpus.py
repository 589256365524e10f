"""Builders for small test corpora. All words, texts and personal data are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !?",
    "﻿é 😀 é\x00x İ ǅ",
    "x" * 50_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "key row words seed position counts spans answer verdict kept score length rank block size part".split()


def create_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with extra columns that collide with the operators' internal names."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def edge_case_rows(first_id: int, text: str) -> list[tuple]:
    """Return a row per edge-case text, plus ``text`` in two identical rows and in one with a null ID."""
    duplicate_row = (first_id + len(EDGE_CASE_TEXTS), text)
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        duplicate_row,
        duplicate_row,
        (None, text),
    ]


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=repr)


def random_words(
    count: int, seed: int, syllables: str = "ba de fi go ku la me ni po ru sa te vi zo"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed))


def substitute_words(
    words: list[str], positions: Iterable[int], suffix: str = "x"
) -> list[str]:
    positions = set(positions)
    return [
        f"{word}{suffix}" if i in positions else word for i, word in enumerate(words)
    ]
