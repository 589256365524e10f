import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    random_words,
    edge_case_rows,
    random_text,
    substitute_words,
)
from tickloom.llm import jaccard, shingle_sets
from tickloom.llm.components import connected_components
from tickloom.llm.frames import read_table
from tickloom.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
    similar_pairs,
)
from tickloom.llm.queries import jaccard_components


def shingles(text: str | None, width: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_pairs(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return (left index, right index, intersection size, union size) for pairs that meet the Jaccard threshold."""
    sets = [shingles(text, width) for _, text in rows]
    intersections = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    candidates = (
        (a, b, overlap, len(sets[a]) + len(sets[b]) - overlap)
        for a, b, overlap in intersections
        if overlap
    )
    return [pair for pair in candidates if Fraction(*pair[2:]) >= Fraction(threshold)]


def brute_force_groups(rows: list[tuple], width: int, threshold: str) -> list[tuple]:
    groups = list(range(len(rows)))
    for a, b, *_ in brute_force_pairs(rows, width, threshold):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    component_ids = {}
    for group, (doc_id, _) in zip(groups, rows):
        if doc_id is not None:
            component_ids[group] = min(doc_id, component_ids.get(group, doc_id))
    return sorted_rows(
        (doc_id, len(shingles(text, width)), component_ids.get(group))
        for group, (doc_id, text) in zip(groups, rows)
    )


def make_near_duplicate_chains(seed: int) -> list[tuple]:
    """Generate chains of near duplicates by slightly editing earlier texts, giving similarities near the threshold."""
    rng = random.Random(seed)
    boilerplate = random_words(25, 0)
    texts = [boilerplate + random_words(rng.randint(5, 120), i + 1) for i in range(8)]
    for i in range(220):
        words = rng.choice(texts)
        words = substitute_words(
            words, rng.sample(range(len(words)), rng.randint(0, 3)), f"x{i % 3}"
        )
        texts.append(
            words[: len(words) - rng.randint(0, 3)] + random_words(rng.randint(0, 3), i)
        )
    rng.shuffle(texts)
    return [(i - 50, " ".join(words)) for i, words in enumerate(texts)]


def test_job_matches_brute_force(spark):
    sf_dir = data_dir("sf0.001")
    rows = read_table(spark, sf_dir, "documents").select("doc_id", "text").collect()
    assert sorted_rows(jaccard_components(spark, sf_dir)) == brute_force_groups(
        rows, 4, "0.85"
    )


@pytest.mark.parametrize(
    "width, threshold, fragment_bits", [(4, "0.85", 1), (2, "0.7", 4)]
)
def test_groups_match_brute_force_across_many_blocks(
    spark, width, threshold, fragment_bits
):
    rows = make_near_duplicate_chains(width)
    rows += [
        (300, "Two Words"),
        (301, "two\twords "),
        (302, "É"),
        (303, "é"),
        (303, "one"),
        (None, "nameless"),
    ]
    rows += [
        (304, random_text(60_000, 1)),
        (305, f"{random_text(60_000, 1)} more"),
        (306, ""),
        *edge_case_rows(400, rows[0][1]),
    ]
    config = SimilarityConfig(
        width, float(threshold), fragment_bits, block_bytes=50_000
    )
    assert sorted_rows(
        near_duplicate_groups(documents(spark, rows), config)
    ) == brute_force_groups(rows, width, threshold)


def test_relays_preserve_shingle_sets_with_message_count_linear_in_blocks(
    spark, monkeypatch
):
    docs = documents(spark, make_near_duplicate_chains(3))
    original_answered = shingle_sets._answered
    message_counts = []

    def collect_sets() -> list[tuple]:
        return sorted_rows(
            shingle_sets.shingle_sets(docs, 4, Fraction(4, 5), block_bytes=4000)
        )

    baseline = collect_sets()
    num_blocks = len({set_id >> 32 for set_id, *_ in baseline})
    monkeypatch.setattr(shingle_sets, "_FAN_OUT", 4)
    monkeypatch.setattr(
        shingle_sets,
        "_answered",
        lambda *args: message_counts.append(args[0].count())
        or original_answered(*args),
    )
    assert collect_sets() == baseline and num_blocks > 25
    assert len(message_counts) == 3 and max(message_counts) < 5 * num_blocks


def test_finds_all_similar_pairs_of_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "_TILE_CELLS", 8)
    words = [f"w{i}" for i in range(24)]
    boundary_rows = [
        (500, " ".join(words)),
        (501, " ".join(words[:20])),
        (502, " ".join(words[5:])),
    ]
    rows = make_near_duplicate_chains(9) + boundary_rows
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    unique_rows = sorted((doc_id, text) for text, doc_id in min_id_by_text.items())
    expected = [
        (unique_rows[a][0], unique_rows[b][0], *sizes)
        for a, b, *sizes in brute_force_pairs(unique_rows, 5, "0.8")
    ]
    assert [pair for pair in expected if pair[0] >= 500] == [(500, 501, 16, 20)]

    pairs_df, members_df = similar_pairs(documents(spark, rows))
    assert sorted_rows(pairs_df) == sorted_rows(expected)
    assert sorted_rows(members_df) == sorted_rows(
        (doc_id, min_id_by_text[text]) for doc_id, text in rows
    )


def test_large_near_duplicate_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts, original_verify = [], jaccard._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_verify", verify_spy)
    words = random_words(200, 0)
    rows = [
        (i, " ".join(substitute_words(words, [i % 200], f"x{i}"))) for i in range(1500)
    ]
    assert {
        row.component_id
        for row in near_duplicate_groups(documents(spark, rows)).collect()
    } == {0}
    assert sum(pair_counts) < 20 * len(rows)


def test_sketches_prune_most_pairs_just_below_threshold(spark, monkeypatch):
    counts, original_filter = [], jaccard._plausible

    def filter_spy(pairs_df, *args):
        filtered_df = original_filter(pairs_df, *args)
        counts.append((pairs_df.count(), filtered_df.count()))
        return filtered_df

    monkeypatch.setattr(jaccard, "_plausible", filter_spy)
    words = random_words(200, 0)
    rng = random.Random(0)
    rows = [
        (i, " ".join(substitute_words(words, rng.sample(range(200), 4))))
        for i in range(500)
    ]
    assert sorted_rows(
        near_duplicate_groups(documents(spark, rows), SimilarityConfig(4, 0.85))
    ) == brute_force_groups(rows, 4, "0.85")
    ((num_candidates, num_retained),) = counts
    assert num_candidates > 10 * len(rows) and 0 < num_retained < num_candidates / 10


def test_sketches_of_very_different_sizes_cause_no_false_negatives(spark):
    words = [f"w{i}" for i in range(700)]
    rows = [
        (size, " ".join(words[:size]))
        for size in (3, 15, 16, 17, 33, 64, 65, 150, 257, 640, 700)
    ]
    expected = [
        (rows[a][0], rows[b][0], *sizes)
        for a, b, *sizes in brute_force_pairs(rows, 1, "0.1")
    ]
    assert sorted_rows(
        similar_pairs(documents(spark, rows), SimilarityConfig(1, 0.1))[0]
    ) == sorted_rows(expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_text(100, 1)
    other_text = random_text(100, 2)
    rows = [
        (5, text),
        (3, f"{text} more"),
        (9, text),
        (None, text),
        (7, other_text),
        (7, other_text),
        (1, None),
        (2, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows))
    assert sorted_rows(deduplicated_df) == sorted_rows(
        documents(spark, [rows[1], rows[4], *rows[6:]])
    )


def test_empty_table_has_no_groups(spark):
    assert near_duplicate_groups(documents(spark, []).limit(0)).collect() == []


def test_connected_components_handles_long_shuffled_path(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [sorted(edge) for edge in zip(path, path[1:])] + [(100, 101)]
    components_df = connected_components(create_df(spark, edges, "low long, high long"))
    assert dict(components_df.collect()) == dict.fromkeys(path, 0) | {
        100: 100,
        101: 100,
    }
