import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.compare import assert_same_rows, data_dir, run_sql
from tests.llm.corpus import create_df, sorted_rows, with_conflicting_columns
from tickloom.llm.negatives import MiningConfig, mine_hard_negatives
from tickloom.llm.queries import HARD_NEGATIVES_SQL, hard_negatives
from tickloom.llm.searches import HIGHEST, LOWEST
from tickloom.llm.shared_lists import AnchorSearch, cluster_anchors


def brute_force(
    rows: list[tuple], anchor_interval: int, config: MiningConfig = MiningConfig()
) -> list[tuple]:
    quantized = {
        vec_id: (label, [math.floor(config.scale * value) for value in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(value is not None and math.isfinite(value) for value in vector)
    }
    triples = []
    for anchor, (anchor_label, anchor_vec) in quantized.items():
        if anchor % anchor_interval == 0:
            scores = {
                other: sum(a * b for a, b in zip(anchor_vec, vector))
                for other, (_, vector) in quantized.items()
            }
            ranked = sorted(
                quantized.keys() - {anchor}, key=lambda other: (-scores[other], other)
            )
            for positive in [
                other for other in ranked if quantized[other][0] == anchor_label
            ][: config.positives]:
                low, high = (
                    config.least_percent * scores[positive],
                    config.most_percent * scores[positive],
                )
                candidates = (
                    other for other in ranked if quantized[other][0] != anchor_label
                )
                negatives = [
                    other for other in candidates if low <= 100 * scores[other] <= high
                ]
                for rank, negative in enumerate(negatives[: config.negatives], 1):
                    triples.append(
                        (
                            anchor,
                            positive,
                            rank,
                            negative,
                            scores[positive],
                            scores[negative],
                        )
                    )
    return sorted_rows(triples)


def mine(
    spark,
    rows: list[tuple],
    anchor_interval: int,
    config: MiningConfig = MiningConfig(),
) -> list[tuple]:
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, "vec_id long, embedding array<double>, label string")
    )
    return sorted_rows(
        mine_hard_negatives(embeddings_df, col("vec_id") % anchor_interval == 0, config)
    )


def make_clustered_embeddings(count: int, seed: int, noise: float) -> np.ndarray:
    centroids = np.random.default_rng(0).normal(size=(20, 16))
    rng = np.random.default_rng(seed)
    return (
        centroids[rng.integers(20, size=count)] + rng.normal(0, noise, (count, 16))
    ) * rng.uniform(1, 1.2)


ROWS = [
    (i, vector.tolist(), "abc"[i % 3])
    for i, vector in enumerate(make_clustered_embeddings(400, 1, 0.4), -50)
]
ROWS += [(1000 + i, ROWS[0][1], "ab"[i % 2]) for i in range(200)]
ROWS += [(2000, [0.0] * 16, "a"), (2010, [], "b"), (2011, [0.001], "c")]
ROWS += [(2020, [3.0, -2.0], "a"), (2021, [1.0] * 40, "b")]
ROWS += [
    (2030, ROWS[1][1], "alone"),
    (2040, [1.0] * 16, "opposed"),
    (2041, [-1.0] * 16, "opposed"),
    ROWS[0],
    ROWS[10],
]
ROWS += [
    (3000, None, "a"),
    (3010, [1.0, None], "a"),
    (3020, [math.nan], "a"),
    (3030, [math.inf], "b"),
]
ROWS += [(3040, ROWS[2][1], None), (None, ROWS[3][1], "a")]


def test_triples_match_brute_force_with_duplicates_ties_and_edge_cases(spark):
    expected = brute_force(ROWS, 10)
    assert len(expected) > 1000 and mine(spark, ROWS, 10) == expected


def test_custom_config_with_small_blocks_and_clusters(spark):
    config = MiningConfig(
        2,
        7,
        least_percent=33,
        most_percent=95,
        scale=3,
        cluster_size=3,
        block_bytes=12_000,
    )
    assert mine(spark, ROWS, 10, config) == brute_force(ROWS, 10, config)


def test_scores_are_exact_beyond_double_precision(spark):
    rows = [(i, [2.0**22, i / 256], "ab"[i % 2]) for i in range(1, 21)]
    assert mine(spark, rows, 5) == brute_force(rows, 5) != []
    with pytest.raises(Exception, match="too long for 64-bit scores"):
        mine(spark, [(0, [1e20], "a"), (1, [1e20], "a")], 5)


def test_empty_inputs_return_no_triples_and_invalid_config_raises(spark):
    assert mine(spark, [], 1) == mine(spark, [(0, [], "a"), (1, [], "a")], 1) == []
    with pytest.raises(ValueError):
        MiningConfig(least_percent=90, most_percent=80)


@pytest.mark.parametrize(("noise", "most_scored"), [(0.1, 0.15), (5.0, 1.0)])
def test_anchor_search_early_termination_preserves_exact_top_k(noise, most_scored):
    anchors, candidates = (
        np.floor(64 * make_clustered_embeddings(count, count, noise))
        for count in (400, 8000)
    )
    bounds = np.full((400, 1), LOWEST), np.full((400, 1), HIGHEST)
    search = AnchorSearch(
        anchors,
        np.full(400, -1),
        np.zeros(400),
        cluster_anchors(anchors, 16),
        *bounds,
        True,
        5,
        stride=64,
    )

    search.visit(candidates, np.arange(8000), np.zeros(8000))

    assert (
        search.leaders.ids
        == np.argsort(-anchors @ candidates.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert search.scored_pairs <= most_scored * 400 * 8000


def test_job_matches_reference_sql(spark):
    expected = run_sql(HARD_NEGATIVES_SQL, data_dir("sf0.1"))
    assert expected.num_rows > 0
    assert_same_rows(hard_negatives(spark, data_dir("sf0.1")), expected)
