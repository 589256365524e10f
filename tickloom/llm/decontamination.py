"""Detect benchmark contamination with spaced seeds (Ma, Tromp and Li, 2002), using only DataFrame functions.

A seed is a hash of the words selected by a mask, so it tolerates substitutions at the skipped positions. A matching seed
aligns a training document with a benchmark item, and the surrounding windows are then compared word by word.

Benchmarks repeat question stems such as "which of the following best describes", which produce hot seeds shared by many
items. To avoid comparing against every such item, their windows are rejoined on masks long enough to match only real
overlaps.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_get,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    forall,
    get,
    isnotnull,
    least,
    lit,
    pmod,
    posexplode_outer,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tickloom.llm.expressions import constant, plain_words, row_key
from tickloom.llm.frames import skew_join
from tickloom.operators.rows import with_optimization_barrier
from tickloom.sources.scratch import materialize

# Items shorter than the window are allowed one fewer substitution per this many missing words, rounded up.
_WORDS_PER_SUBSTITUTION = 3


def _places(mask: str) -> list[int]:
    return [index for index, bit in enumerate(mask) if bit == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """A document overlaps an item if ``window`` consecutive words match with at most ``substitutions`` mismatches.

    Words are case-insensitive runs of letters and digits. Items shorter than the window must appear in full and allow
    fewer substitutions: by default one for 10 or more words, and none otherwise. Items with fewer than ``shortest``
    words would cause false positives, so they are skipped with a warning and reported by ``untestable_items``. The
    masks are validated to detect every overlap at every length.

    Seeds are prefiltered with a Bloom filter before the join. The filter is the only broadcast data and has at most
    ``filter_words`` rows of 16 bytes, regardless of benchmark size. Allow about one row per benchmark word. Hot seeds,
    with more than ``crowd`` occurrences in the benchmark, use the long-mask join. Neither setting affects the result.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")
    shortest: int = 5
    filter_words: int = 2**20
    crowd: int = 32

    def __post_init__(self):
        if not 1 <= self.shortest <= self.reach <= self.window:
            raise ValueError(
                "the shortest item, the shortest mask and the window must be in ascending order"
            )
        for size in range(self.reach, self.window + 1):
            seed_positions = [
                {shift + offset for offset in _places(mask)}
                for mask in self.masks
                for shift in range(size - len(mask) + 1)
            ]
            for substituted in combinations(range(size), self.tolerance(size)):
                if not any(
                    positions.isdisjoint(substituted) for positions in seed_positions
                ):
                    raise ValueError(
                        f"the masks miss {size} words of which {substituted} are substituted"
                    )

    @property
    def reach(self) -> int:
        """Length of the shortest mask. Shorter items are matched with a contiguous seed of ``shortest`` words."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """Maximum offset of a seed within a window, in words."""
        return self.window - self.reach

    def tolerance(self, size: int) -> int:
        """Return the number of substitutions allowed in an overlap of ``size`` words."""
        allowed = self.substitutions + (size - self.window) // _WORDS_PER_SUBSTITUTION
        return max(allowed, 0) if size >= self.reach else 0


def untestable_items(
    benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``item_id`` and ``n_words`` for items too short to search for, including null and empty items."""
    word_counts = benchmark.select("item_id", F.size(plain_words()).alias("n_words"))
    return word_counts.where(col("n_words") < config.shortest).distinct()


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id, item_id, first_word`` (0-based), ``n_words`` and ``substitutions`` for each matching window."""
    item_hashes = benchmark.select(
        "item_id", xxhash64(plain_words()).alias("wording")
    ).distinct()
    windows = _find_matching_windows(documents, benchmark, config).withColumn(
        "wording", col("item.wording")
    )
    matches = skew_join(windows.distinct(), item_hashes, ["wording"])
    return matches.select(
        "key.doc_id", "item_id", "first_word", "n_words", "substitutions"
    ).distinct()


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_windows`` (summed over items) and ``n_items`` for each input row.

    Texts are never truncated. Null and empty texts on either side match nothing. An empty benchmark leaves every row
    clean, and empty input produces no rows. Each row is evaluated on its own text, even if its id is null or duplicated.
    Distinct items with the same words count separately, while duplicate items count once. Other columns are ignored.
    """
    windows = (
        _find_matching_windows(documents, benchmark, config)
        .select("key", "item", "first_word")
        .distinct()
    )
    copies = col("item.copies")
    aggregations = F.sum(col("count") * copies).alias("n_windows"), F.sum(copies).alias(
        "n_items"
    )
    match_counts = (
        windows.groupBy("key", "item").count().groupBy("key").agg(*aggregations)
    )
    count_cols = [
        coalesce(name, lit(0)).alias(name) for name in ("n_windows", "n_items")
    ]
    joined = documents.select(row_key()).join(match_counts, "key", "left")
    return joined.select(
        "key.doc_id", isnotnull("n_items").alias("contaminated"), *count_cols
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, preserving all columns."""
    contaminated = (
        _find_matching_windows(documents, benchmark, config).select("key").distinct()
    )
    return (
        documents.select(row_key(), struct("*").alias("row"))
        .join(contaminated, "key", "left_anti")
        .select("row.*")
    )


def compare_windows(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return one row per window comparison, with its ``substitutions``. The row count measures the work done."""
    tokenized = benchmark.select(plain_words().alias("words"), "item_id").distinct()
    item = struct(
        xxhash64("words").alias("wording"), col("count").alias("copies")
    ).alias("item")
    unique_texts = tokenized.groupBy("words").count().select(item, "words")
    size = F.size("words")
    n_skipped, n_short = unique_texts.agg(
        F.sum(when(size.between(1, config.shortest - 1), col("item.copies"))),
        count_if(size.between(config.shortest, config.reach - 1)),
    ).first()
    if n_skipped:
        warnings.warn(
            f"{n_skipped} benchmark items are too short to search for; see untestable_items",
            stacklevel=4,
        )
    contiguous_masks = ["1" * config.shortest] if n_short else []

    item_seeds = _generate_seeds(unique_texts, config.masks)
    if n_short:
        item_seeds = item_seeds.union(
            _generate_seeds(
                unique_texts.where(size < config.reach), contiguous_masks
            ).where("position = 0")
        )
    window_size = least(size, lit(config.window)).alias("n_words")
    items = item_seeds.select(
        "seed", "item", _seed_context(config).alias("expected"), window_size
    ).distinct()
    doc_seeds = _generate_seeds(
        documents.select(row_key(), plain_words().alias("words")),
        [*config.masks, *contiguous_masks],
    )
    candidates = _apply_bloom_filter(doc_seeds, item_seeds, config).select(
        "key", "position", "seed", _seed_context(config).alias("found")
    )

    hot_seeds = items.groupBy("seed").agg(
        count("*").alias("places"), collect_set("n_words").alias("sizes")
    )
    hot_seeds = hot_seeds.where(col("places") > config.crowd).select(
        "seed", explode("sizes").alias("n_words")
    )
    if hot_seeds.isEmpty():
        return _compare_hit_windows(skew_join(candidates, items, ["seed"]), config)
    candidates, items, hot_seeds = map(materialize, (candidates, items, hot_seeds))
    rare_items, hot_items = (
        items.join(hot_seeds.select("seed"), "seed", how)
        for how in ("left_anti", "left_semi")
    )
    hot_comparisons = _join_on_long_masks(
        skew_join(candidates, hot_seeds, ["seed"]), hot_items, config
    )
    return _compare_hit_windows(
        skew_join(candidates, rare_items, ["seed"]), config
    ).unionByName(hot_comparisons)


def _find_matching_windows(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig
) -> DataFrame:
    tolerances = lit([config.tolerance(size) for size in range(config.window + 1)])
    return compare_windows(documents, benchmark, config).where(
        col("substitutions") <= tolerances[col("n_words")]
    )


def _generate_seeds(texts: DataFrame, masks: Sequence[str]) -> DataFrame:
    """Generate one seed row per word position and mask that fits. Generated code passes ``words`` by reference."""
    words = col("words")
    position = col("position")
    seeds = [
        when(
            position + len(mask) <= F.size(words),
            xxhash64(
                lit(int(mask, 2)),
                *(words[position + offset] for offset in _places(mask)),
            ),
        )
        for mask in masks
    ]
    tokenized = with_optimization_barrier(texts, *texts.columns)
    positions = tokenized.select(
        "*", posexplode_outer(words).alias("position", "word")
    ).drop("word")
    return positions.select("*", explode(array(*seeds)).alias("seed")).where(
        isnotnull("seed")
    )


def _seed_context(config: OverlapConfig) -> Column:
    """Return the words spanned by all windows that can contain a seed, null-padded at the text boundaries."""
    # This runs inside the codegen loop over all words. Hashing them here makes the whole loop several times slower.
    return array(
        *(
            get("words", col("position") + offset)
            for offset in range(-config.lead, config.window)
        )
    )


def _apply_bloom_filter(
    doc_seeds: DataFrame, item_seeds: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Prefilter document seeds with a Bloom filter built from the benchmark item seeds."""
    slot = pmod("seed", lit(config.filter_words)).alias("slot")
    bits = (
        expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in (40, 46, 52)
    )
    bitmask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = item_seeds.groupBy(slot).agg(bit_or(bitmask).alias("marks"))
    return (
        doc_seeds.select("*", slot)
        .join(broadcast(bloom), "slot")
        .where(col("marks").bitwiseAND(bitmask) == bitmask)
    )


def _explode_window_offsets(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    """Explode each hit into one row per possible window start offset within its seed context."""
    return hits.withColumn("shift", explode(sequence(lit(0), lit(config.lead))))


def _slice_window(context_col: str) -> Column:
    return F.slice(context_col, col("shift") + 1, col("n_words"))


def _first_word(config: OverlapConfig) -> Column:
    return (col("position") - config.lead + col("shift")).alias("first_word")


def _hamming_distance(doc_window: Column | str, item_window: Column | str) -> Column:
    """Count mismatched words between two windows. Returns null if either window extends beyond its text."""
    mismatches = zip_with(
        doc_window, item_window, lambda left, right: (left != right).cast("int")
    )
    return aggregate(mismatches, lit(0), lambda acc, x: acc + x).alias("substitutions")


def _compare_hit_windows(hits: DataFrame, config: OverlapConfig) -> DataFrame:
    distance = _hamming_distance(_slice_window("found"), _slice_window("expected"))
    return _explode_window_offsets(hits, config).select(
        "key", "item", _first_word(config), "n_words", distance
    )


def _join_on_long_masks(
    hits: DataFrame, items: DataFrame, config: OverlapConfig
) -> DataFrame:
    """Join windows on every mask that skips exactly the allowed number of words, so only real overlaps match."""
    gap_masks = [
        [
            sum(1 << index for index in skipped)
            for skipped in combinations(range(size), config.tolerance(size))
        ]
        for size in range(config.window + 1)
    ]

    def hash_windows(
        df: DataFrame, context_col: str, *id_cols: Column | str
    ) -> DataFrame:
        windows = _explode_window_offsets(df, config).select(
            *id_cols, "n_words", _slice_window(context_col).alias(context_col)
        )
        full_windows = windows.where(forall(context_col, isnotnull)).distinct()
        gap_mask = explode(constant(gap_masks, "array<array<long>>")[col("n_words")])
        seed_words = F.filter(
            context_col, lambda _word, index: bit_get("gap", index) == 0
        )
        return (
            full_windows.withColumn("gap", gap_mask)
            .withColumn("seed", xxhash64("gap", seed_words))
            .drop("gap")
        )

    join_inputs = hash_windows(hits, "found", "key", _first_word(config)), hash_windows(
        items, "expected", "item"
    )
    pairs = skew_join(*join_inputs, ["seed", "n_words"])
    return pairs.select(
        "key", "item", "first_word", "n_words", _hamming_distance("found", "expected")
    )
