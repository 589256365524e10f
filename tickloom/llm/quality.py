"""Quality filtering with a learned decision list over text statistics.

Words are delimited by ASCII whitespace. Two fixed base checks run first: a text must have at least 20 words, and at
most 30% of them may fall within repeated n-grams. The learned rules are then applied to the texts that pass.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, lit

from tickloom.llm.decision_list import (
    RuleLearningConfig,
    Rule,
    first_match,
    learn_rules,
)
from tickloom.llm.sampling import labelled_sample
from tickloom.llm.words import (
    Words,
    arrow_to_numpy,
    sizes_to_offsets,
    code_points,
    map_text_chunks,
    reduce_segments,
)

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

# Character groups to count: markup and shell symbols, sentence punctuation, exclamation and question marks, and digits.
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_stops": ".,;:",
    "n_exclamations": "!?",
    "n_digits": "0123456789",
}

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (
    *BASE_COUNTS,
    "n_stops",
    "n_exclamations",
    "n_digits",
    "n_lines",
    "n_upper_words",
    "n_doubled_words",
)

# Ratio features available to the rules, as (numerator, denominator) pairs of counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "digit_share": ("n_digits", "word_chars"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "doubled_word_share": ("n_doubled_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
}


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct of ``COUNTS`` computed over the full text. All counts are 0 for null or empty text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts the words covered
    by 8-grams that occur more than once, including their first occurrence.
    """
    return map_text_chunks(_count, ", ".join(f"{name} long" for name in COUNTS), text)


def fit_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    config: RuleLearningConfig = RuleLearningConfig(),
) -> list[Rule]:
    """Learn rejection rules from up to ``max_documents`` documents with a ``quality`` label, where 0 means low quality.

    Returns no rules if there are no usable labels, in which case only the base checks apply.
    """
    sample_df = labelled_sample(documents, labels, "quality", max_documents)
    stats_df = sample_df.select("priority", "label", text_statistics().alias("counts"))
    features = _features(col("counts"))
    table = (
        stats_df.where(~_fails_base_checks(col("counts")))
        .withColumns(features)
        .drop("counts")
        .toArrow()
    )
    table = table.sort_by([(name, "ascending") for name in table.column_names])
    return learn_rules(
        {name: table[name].to_numpy() for name in features},
        table["label"].to_numpy() == 0,
        config,
    )


def evaluate_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``BASE_COUNTS``, ``base_failed``, ``kept`` and the first rejecting ``rule`` for each row.

    Null or empty text has no words, so it fails the base checks. Duplicate rows are preserved and other columns are
    ignored. Text is never truncated, and empty input yields no rows.
    """
    counts = col("counts")
    return documents.select("doc_id", text_statistics().alias("counts")).select(
        "doc_id",
        *(counts[name].alias(name) for name in BASE_COUNTS),
        _fails_base_checks(counts).alias("base_failed"),
        _passes_quality_checks(counts, rules).alias("kept"),
        first_match(rules, _features(counts)).alias("rule"),
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter to the rows that ``evaluate_quality`` marks as ``kept``, preserving all columns. Requires no shuffle."""
    return documents.where(_passes_quality_checks(text_statistics(), rules))


def _features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numerator] / greatest(counts[denominator], lit(1))
        for name, (numerator, denominator) in RATIOS.items()
    }
    return {"n_words": counts["n_words"].cast("double"), **ratios}


def _fails_base_checks(counts: Column) -> Column:
    n_words = counts["n_words"]
    return (n_words < MIN_WORDS) | (
        100 * counts["n_repeat_words"] > MAX_REPEATED_PERCENT * n_words
    )


def _passes_quality_checks(counts: Column, rules: Sequence[Rule]) -> Column:
    return ~_fails_base_checks(counts) & first_match(rules, _features(counts)).isNull()


def _count(texts: pa.Array) -> pa.StructArray:
    words = Words.of(texts)
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    codepoints = code_points("".join(arrow_to_numpy(words.vocabulary)))
    word_offsets = sizes_to_offsets(lengths)
    repeats_previous = np.diff(words.codes, prepend=-1) == 0
    repeats_previous[words.bounds[:-1][words.counts > 0]] = False
    lines_per_text = [
        list(filter(bytes.strip, text.split(b"\n")))
        for text in arrow_to_numpy(texts.cast(pa.binary()))
    ]
    counts = {
        "n_words": words.counts,
        "word_chars": words.total(lengths),
        "n_lines": [len(lines) for lines in lines_per_text],
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": _count_repeated_words(words),
        "n_upper_words": words.total(
            arrow_to_numpy(pc.utf8_is_upper(words.vocabulary))
        ),
        "n_doubled_words": reduce_segments(repeats_previous, words.bounds),
    }
    for name, characters in _COUNTED_CHARACTERS.items():
        positions = np.flatnonzero(
            np.isin(codepoints, code_points(characters), kind="sort")
        )
        vocab_indices = np.searchsorted(word_offsets, positions, side="right") - 1
        counts[name] = words.total(np.bincount(vocab_indices, minlength=len(lengths)))
    return pa.StructArray.from_arrays(
        [pa.array(counts[name], pa.int64()) for name in COUNTS], COUNTS
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, hashes = words.shingles(REPEAT_WINDOW)
    # Add the text index to the hash so identical shingles in different texts get different keys.
    keys = hashes + words.owners[starts].astype(np.uint64)
    sorted_keys = np.sort(keys)
    duplicate_keys = sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]]
    starts = starts[arrow_to_numpy(pc.is_in(pa.array(keys), pa.array(duplicate_keys)))]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[starts + offset] = True
    return reduce_segments(is_covered, words.bounds)
