import re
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
    with_conflicting_columns,
)
from tickloom.llm.decontamination import (
    OverlapConfig,
    compare_windows,
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
    untestable_items,
)
from tickloom.llm.frames import read_table
from tickloom.llm.queries import benchmark_contamination

ITEM = [f"item{i}" for i in range(13)]


def benchmark(spark, rows):
    return with_conflicting_columns(create_df(spark, rows, "item_id long, text string"))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def brute_force_overlaps(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    overlaps = set()
    for doc_id, doc_words in ((doc_id, split_words(text)) for doc_id, text in rows):
        for item_id, item_words in (
            (item_id, split_words(text)) for item_id, text in items
        ):
            size = min(len(item_words), 13)
            for start in range(len(doc_words) - size + 1):
                for item_start in range(len(item_words) - size + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(
                            doc_words[start : start + size], item_words[item_start:]
                        )
                    )
                    if size >= 5 and mismatches <= (size >= 10) + (size == 13):
                        overlaps.add((doc_id, item_id, start, size, mismatches))
    return overlaps


def test_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    rows = [
        (i, " ".join(substitute_words(ITEM, positions)))
        for i, positions in enumerate(substitutions)
    ]
    flags_df = flag_contaminated(
        documents(spark, rows), benchmark(spark, [(1, " ".join(ITEM))])
    )
    assert [row.contaminated for row in flags_df.orderBy("doc_id").collect()] == [
        len(positions) == 2 for positions in substitutions
    ]


@pytest.mark.parametrize("filter_words", [1, 2**20])
def test_overlaps_match_brute_force(spark, filter_words):
    items = [(i, random_text(20 + 5 * i, i)) for i in range(4)]
    rows = []
    for i in range(40):
        leaked_words = substitute_words(
            items[i % 4][1].split()[i % 7 :], range(i % 3, 40, 2 + i % 9)
        )
        rows.append(
            (
                i,
                f"{random_text(i % 6, 50)} {', '.join(leaked_words).title()} {random_text(i % 5, 51)}",
            )
        )
    overlaps_df = find_overlaps(
        documents(spark, rows),
        benchmark(spark, items),
        OverlapConfig(filter_words=filter_words),
    )
    assert (
        sorted_rows(overlaps_df) == sorted_rows(brute_force_overlaps(rows, items)) != []
    )


@pytest.mark.parametrize("crowd", [0, 2, 1000])
def test_finds_items_of_all_testable_lengths_including_duplicates(spark, crowd):
    words = [f"word{i}" for i in range(15)]
    items = [
        (100 * copy + size, " ".join(words[:size]))
        for size in range(4, 16)
        for copy in (0, 1)
    ]
    substitutions = [
        (),
        *combinations(range(15), 1),
        (2, 12),
        (0, 1),
        (11, 13),
        (1, 5, 9),
    ]
    rows = [
        (i, f"ba {' '.join(substitute_words(words, positions))}")
        for i, positions in enumerate(substitutions)
    ]
    with pytest.warns(UserWarning, match="2 benchmark items are too short"):
        overlaps_df = find_overlaps(
            documents(spark, rows), benchmark(spark, items), OverlapConfig(crowd=crowd)
        )
    assert sorted_rows(overlaps_df) == sorted_rows(brute_force_overlaps(rows, items))
    assert sorted_rows(untestable_items(benchmark(spark, items))) == [(104, 4), (4, 4)]


def test_shared_prefix_scales_linearly_without_missing_matches(spark):
    prefix = "which of the following statements best describes the main"

    def build_inputs(count: int) -> tuple:
        texts = [
            " ".join([prefix, *(f"w{i}x{position}" for position in range(8))])
            for i in range(2 * count)
        ]
        doc_texts = [texts[i + count * (i % 10 > 0)] for i in range(count)]
        return documents(spark, enumerate(doc_texts)), benchmark(
            spark, [*enumerate(texts[:count]), (-1, texts[0])]
        )

    assert (
        compare_windows(*build_inputs(200)).count()
        == 2 * compare_windows(*build_inputs(100)).count()
    )
    flagged_df = (
        flag_contaminated(*build_inputs(100))
        .where("contaminated")
        .select("doc_id", "n_items")
    )
    assert sorted(flagged_df.collect()) == [
        (0, 2),
        *((doc_id, 1) for doc_id in range(10, 100, 10)),
    ]


def test_job_flags_exactly_the_documents_containing_benchmark_items(spark):
    sf_dir = data_dir("sf0.01")
    items = [
        " ".join(split_words(row.text))
        for row in read_table(spark, sf_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: " ".join(split_words(row.text))
        for row in read_table(spark, sf_dir, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert {
        row.doc_id: row.contaminated
        for row in benchmark_contamination(spark, sf_dir).collect()
    } == expected


def test_handles_edge_case_rows_and_short_items(spark):
    item_text = " ".join(ITEM)
    short_item = random_words(9, 5, "qu wy xo")
    items = [
        (1, item_text),
        (1, item_text),
        (None, " ".join(short_item)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    clean = [
        (1, random_text(50, 1)),
        (3, " ".join(substitute_words(short_item, [8]))),
        *edge_case_rows(10, random_text(30, 2)),
    ]
    contaminated = [
        (1, item_text),
        (None, item_text),
        (2, f"ba {' '.join(short_item)} de"),
        (4, f"{random_text(300_000, 3)} {item_text}"),
    ]
    docs = documents(spark, clean + contaminated)
    items = benchmark(spark, items)
    expected = [(doc_id, False, 0, 0) for doc_id, _ in clean] + [
        (doc_id, True, 1, 1) for doc_id, _ in contaminated
    ]
    assert sorted_rows(flag_contaminated(docs, items)) == sorted_rows(expected)
    assert sorted_rows(drop_contaminated(docs, items)) == sorted_rows(
        documents(spark, clean)
    )


def test_handles_empty_tables(spark):
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, [(1, " ".join(ITEM))])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            documents(spark, [(1, " ".join(ITEM))]), benchmark(spark, [])
        ).count()
        == 1
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss"):
        OverlapConfig(masks=("111111",))
