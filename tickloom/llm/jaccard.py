"""An exact Jaccard self-join on word n-grams by vertical partitioning (Rong et al., 2017).

The global n-gram ordering is partitioned into fragments, which splits every set into segments. The intersection size
of two sets is computed independently for each fragment, and the partial counts are summed per pair.

Candidate pairs are pruned if they cannot reach the threshold from their first common n-gram (the prefix and position
filters of Xiao et al., 2008), or if their bitmap sketches prove that they differ too much (the bitmap filter of
Sandes et al., 2017). Nothing is capped or estimated, but n-grams are compared by their hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm.components import connected_components
from tickloom.llm.frames import skew_join
from tickloom.llm.shingle_sets import HASH_BITS, shingle_sets, text_key
from tickloom.operators.rows import repartition_by_key
from tickloom.sources.scratch import materialize

_CELL_KEYS = ["shingle", "component", "size", "reach"]
_TILE_CELLS = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Two texts match if their sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.
    Words are split on ASCII whitespace, and A to Z are lowercased. A text shorter than ``width`` words yields one
    shingle, and a text without words yields the empty set and never matches.

    The other two settings affect only execution: each power-of-two range of n-gram frequency is split into
    ``2 ** fragment_bits`` fragments, and a task shingles ``block_bytes`` of text at a time.
    """

    width: int = 5
    threshold: float = 0.8
    fragment_bits: int = 1
    block_bytes: int = 4 * 2**20

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as an exact fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def near_duplicate_groups(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each input row to a group of near-duplicates.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the row's connected component.

    A null or empty text forms its own group. Duplicate rows are preserved, and rows that share an id are each grouped
    by their own text. A row with a null id is matched normally but never supplies a group's id. Texts are never
    truncated, an empty input returns no rows, and other columns are ignored.
    """
    return _assign_groups(documents, similarity).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Texts without words are all retained. Rows with the same id and text are deduplicated.
    """
    key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key")
    )
    groups = _assign_groups(documents, similarity)
    representatives = groups.where(col("doc_id").eqNullSafe(col("component_id")))
    representatives = representatives.select(struct("doc_id", "text_key").alias("key"))
    rows = documents.select(key.alias("key"), struct("*").alias("row"))
    return (
        rows.join(representatives, "key", "left_semi")
        .dropDuplicates(["key"])
        .select("row.*")
    )


def similar_pairs(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Find all matching pairs of distinct texts, and map each document to the smallest id with the same text.

    Returns ``(left_id, right_id, intersection, union)`` and ``(doc_id, representative_id)``. Pairs use representative
    ids. The pair count is quadratic in the group size, so prefer ``near_duplicate_groups`` if only groups are needed.
    """
    sets = shingle_sets(
        documents, similarity.width, similarity.ratio, similarity.block_bytes
    )
    singleton_prefixes = _explode_prefixes(
        sets.withColumn("component", col("set_id")), similarity, "component"
    )
    edges = _verify(
        _plausible(_pairs_across_components(singleton_prefixes), sets, similarity),
        sets,
        similarity,
    )
    for side in ("low", "high"):
        edges = skew_join(
            edges,
            sets.select(col("set_id").alias(side), col("first_id").alias(f"{side}_id")),
            [side],
        )
    sorted_ids = sort_array(array("low_id", "high_id"))
    members = _join_to_documents(
        documents, sets.select("text_key", col("first_id").alias("representative_id"))
    )
    return (
        edges.select(
            sorted_ids[0].alias("left_id"),
            sorted_ids[1].alias("right_id"),
            "intersection",
            "union",
        ),
        members.select("doc_id", "representative_id"),
    )


def _assign_groups(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sets = shingle_sets(
        documents, similarity.width, similarity.ratio, similarity.block_bytes
    )
    texts = materialize(
        _with_component(
            sets.drop("shared", "parities"), _find_components(sets, similarity)
        )
    )
    component_ids = texts.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    text_groups = skew_join(texts, component_ids, ["component"]).select(
        "text_key", col("size").alias("n_shingles"), "component_id"
    )
    component_id = when(col("n_shingles") > 0, col("component_id")).otherwise(
        col("doc_id")
    )
    return _join_to_documents(documents, text_groups).withColumn(
        "component_id", component_id
    )


def _join_to_documents(documents: DataFrame, text_attributes: DataFrame) -> DataFrame:
    keys = documents.select(col("doc_id").cast("long"), text_key().alias("text_key"))
    return skew_join(keys, text_attributes, ["text_key"])


def _find_components(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return ``(node, component)`` for all matched sets without enumerating every pair within a group.

    The first pass compares each set with one hub per prefix n-gram, which connects most of a group in linear time.
    The second pass compares the remaining candidate pairs, but only those whose sets are not yet connected.
    """
    hub_pairs = materialize(_pairs_with_hubs(_explode_prefixes(sets, similarity)))
    components = connected_components(_verify(hub_pairs, sets, similarity))

    prefixes = materialize(
        _explode_prefixes(
            _with_component(_filter_candidate_sets(sets), components),
            similarity,
            "component",
        )
    )
    remaining_pairs = materialize(
        _pairs_across_components(prefixes).join(hub_pairs, ["low", "high"], "left_anti")
    )
    if not remaining_pairs.count():
        return components
    candidate_pairs = materialize(_plausible(remaining_pairs, sets, similarity))
    if not candidate_pairs.count():
        return components
    cross_component_edges = materialize(
        _verify(candidate_pairs, sets, similarity).select("low", "high")
    )
    if not cross_component_edges.count():
        return components
    star_edges = components.select(
        col("component").alias("low"), col("node").alias("high")
    ).where("low < high")
    return connected_components(star_edges.unionByName(cross_component_edges))


def _with_component(sets: DataFrame, components: DataFrame) -> DataFrame:
    labelled = sets.join(
        components.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    return labelled.withColumn("component", coalesce("component", "set_id"))


def _filter_candidate_sets(sets: DataFrame) -> DataFrame:
    return sets.where(size("shared") > 0)


def _explode_prefixes(
    sets: DataFrame, similarity: SimilarityConfig, *extra_cols: str
) -> DataFrame:
    """Return one row per prefix n-gram, meaning one that could be the first common n-gram of a matching pair.

    The overlap is then bounded by the number of n-grams from that position on. ``reach`` is the size of the largest
    set that could match with this overlap, so two sets can match only if neither size exceeds the other's ``reach``.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    sets = _filter_candidate_sets(sets).withColumn(
        "listed", size("shared").cast("long")
    )
    prefix_length = expr(
        f"listed - (size * {numerator} + {denominator - 1}) div {denominator} + 1"
    ).cast("int")
    exploded_prefix = posexplode(F.slice("shared", 1, prefix_length)).alias(
        "position", "shingle"
    )
    max_match_size = expr(
        f"(listed - position) * {numerator + denominator} div {numerator} - size"
    ).alias("reach")
    return sets.select("set_id", "size", "listed", *extra_cols, exploded_prefix).select(
        "shingle", "set_id", "size", max_match_size, *extra_cols
    )


def _passes_size_filter(other: Column) -> Column:
    return (col("size") <= other["reach"]) & (other["size"] <= col("reach"))


def _distinct_pairs(
    rows: DataFrame, left: Column | str, right: Column | str
) -> DataFrame:
    return rows.select(
        least(left, right).alias("low"), greatest(left, right).alias("high")
    ).distinct()


def _pairs_with_hubs(prefixes: DataFrame) -> DataFrame:
    """Pair the sets for each prefix n-gram with its hub: the set with the smallest fraction of rarer n-grams."""
    centrality = col("reach") / col("size")
    hub = F.max(struct(centrality, "set_id", "size", "reach")).alias("hub")
    hubs = prefixes.where(centrality >= 1).groupBy("shingle").agg(hub)
    joined = skew_join(prefixes, hubs, ["shingle"])
    joined = joined.where(
        (col("set_id") != col("hub.set_id")) & _passes_size_filter(col("hub"))
    )
    return _distinct_pairs(joined, "set_id", "hub.set_id")


def _pairs_across_components(prefixes: DataFrame) -> DataFrame:
    """Return all pairs of sets in different components that share a prefix n-gram and pass the size filter.

    Rows with the same filter keys form a cell. Cells are joined first, and only matching cells are expanded to sets.
    The smaller set of a pair must satisfy ``size <= reach``, which prunes most peripheral sets of a large group. To
    mitigate skew, the cells of a frequent n-gram are salted into buckets (``tile``) that are joined by many tasks.
    """
    cells = prefixes.select(*_CELL_KEYS).distinct()
    salt_counts = (
        cells.groupBy("shingle")
        .agg(ceil(count("*") / _TILE_CELLS).alias("tiles"))
        .where("tiles > 1")
    )
    cells = skew_join(cells, salt_counts, ["shingle"], "left").fillna(1, ["tiles"])
    smaller = col("smaller")
    all_salts = explode(sequence(lit(0), col("tiles") - 1)).alias("tile")
    replicated = cells.where("size <= reach").select(
        "shingle", all_salts, struct(*_CELL_KEYS).alias("smaller")
    )
    salted = repartition_by_key(
        cells.select(*_CELL_KEYS, pmod(xxhash64(*_CELL_KEYS), "tiles").alias("tile")),
        ["shingle", "tile"],
    )
    is_match = (col("component") != smaller["component"]) & (
        smaller["size"] <= col("size")
    )
    matches = salted.join(replicated, ["shingle", "tile"]).where(
        is_match & _passes_size_filter(smaller)
    )
    larger_sets = skew_join(matches, prefixes, _CELL_KEYS).select(
        col("set_id").alias("partner"), "smaller.*"
    )
    return _distinct_pairs(
        skew_join(larger_sets, prefixes, _CELL_KEYS), "set_id", "partner"
    )


def _plausible(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Prune candidate pairs with the bitmap filter. This shuffles about a tenth as much data as exact verification.

    Each bit that differs between two sketches implies an n-gram in only one set, so there are no false negatives.
    """
    numerator, denominator = similarity.ratio.as_integer_ratio()
    # Two sets match if their lists' symmetric difference, scaled by ``numerator + denominator``, is within their summed allowances.
    allowance = size("shared").cast("long") * (
        numerator + denominator
    ) - 2 * numerator * col("size")
    sketches = _filter_candidate_sets(sets).select("set_id", allowance, "parities")
    for side in ("low", "high"):
        pairs = skew_join(
            pairs, sketches.toDF(side, f"{side}_allowance", f"{side}_parities"), [side]
        )
    distance = _sketch_hamming_distance(col("low_parities"), col("high_parities"))
    is_candidate = distance * (numerator + denominator) <= col("low_allowance") + col(
        "high_allowance"
    )
    return pairs.where(is_candidate).select("low", "high")


def _sketch_hamming_distance(left: Column, right: Column) -> Column:
    """Compute the Hamming distance between two sketches.

    The longer sketch is XOR-folded to the shorter one's length, which is equivalent to building it at that length.
    """
    width = least(size(left), size(right))
    zero = lit(0).cast("long")

    def xor_fold(sketch: Column, start: Column) -> Column:
        indices = sequence(start, size(sketch) - 1, width)
        return aggregate(
            indices, zero, lambda acc, index: acc.bitwiseXOR(get(sketch, index))
        )

    def add_word_distance(acc: Column, index: Column) -> Column:
        return acc + bit_count(xor_fold(left, index).bitwiseXOR(xor_fold(right, index)))

    return aggregate(sequence(lit(0), width - 1), zero, add_word_distance)


def _split_into_segments(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Split each set at fragment boundaries into ``(set_id, size, fragment, segment)`` rows."""
    fragment_ids = transform(
        "shared",
        lambda shingle: shiftright(shingle, HASH_BITS - similarity.fragment_bits),
    )
    sets = _filter_candidate_sets(sets).withColumn("homes", fragment_ids)
    starts = transform(
        array_distinct("homes"),
        lambda fragment_id: array_position("homes", fragment_id).cast("int"),
    )
    sets = sets.withColumn("starts", starts)

    def build_segment(start: Column, index: Column) -> Column:
        stop = coalesce(get("starts", index + 1), size("shared") + 1)
        segment = F.slice("shared", start, stop - start)
        return struct(
            element_at("homes", start).alias("fragment"), segment.alias("segment")
        )

    return sets.select("set_id", "size", inline(transform("starts", build_segment)))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs that meet the Jaccard threshold, with their ``intersection`` and ``union`` sizes."""
    segments = _split_into_segments(sets, similarity)
    joined = skew_join(
        pairs, segments.toDF("low", "low_size", "fragment", "low_segment"), ["low"]
    )
    joined = skew_join(
        joined,
        segments.toDF("high", "high_size", "fragment", "high_segment"),
        ["high", "fragment"],
    )
    intersection = F.sum(size(array_intersect("low_segment", "high_segment")))
    union = F.max(col("low_size") + col("high_size")) - intersection
    overlaps = joined.groupBy("low", "high").agg(
        intersection.alias("intersection"), union.alias("union")
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    return overlaps.where(denominator * col("intersection") >= numerator * col("union"))
