import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, data_dir, run_sql
from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tickloom.llm import lexical_search
from tickloom.llm.lexical_search import (
    RankingConfig,
    group_equivalent_bags,
    rank_documents,
)
from tickloom.llm.queries import BENCHMARK_SEARCH_SQL, benchmark_search

BAG_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"


def terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def brute_force(
    rows: list[tuple], items: list[tuple], config: RankingConfig = RankingConfig()
) -> list[tuple]:
    bags = [(doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)]
    num_docs = len(bags)
    total_terms = sum(bag.total() for _, bag in bags)
    doc_freq = Counter(term for _, bag in bags for term in bag)
    terms_by_item = defaultdict(set)
    for item_id, text in items:
        terms_by_item[item_id].update(terms(text))

    def score(bag: Counter, query: set[str]) -> int:
        m = 100 - config.b + config.b * bag.total() * num_docs // total_terms
        idf = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freq[term] + 1))
            )
            for term in query
        }
        term_freq = {term: bag[term] for term in query if term in bag}
        return sum(
            idf[term] * (10**9 * tf // (1000 * tf + config.k1 * m))
            for term, tf in term_freq.items()
        )

    results = []
    for item_id, query in terms_by_item.items():
        top_docs = sorted(
            (-score(bag, query), doc_id) for doc_id, bag in bags if doc_id is not None
        )[: config.top]
        results += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return sorted_rows(results)


def search(
    spark,
    rows: list[tuple],
    items: list[tuple],
    config: RankingConfig = RankingConfig(),
) -> list[tuple]:
    benchmark_df = with_conflicting_columns(
        create_df(spark, items, "item_id long, text string")
    )
    return sorted_rows(rank_documents(documents(spark, rows), benchmark_df, config))


ROWS = [
    *((i, random_text(5 + i % 40, i)) for i in range(150)),
    *((1000 - i, "ba de fi BA") for i in range(80)),
    # These documents have tied scores across equivalence classes with interleaved doc IDs.
    *((2000 + i, f"rare {('ku', 'la', 'me')[i % 3]} filler{i}") for i in range(40)),
    *edge_case_rows(3000, "Ünï-code_text İ x 12"),
    (4000, random_text(60_000, 7)),
]
ITEMS = [
    *((i, random_text(8, 500 + i)) for i in range(8)),
    *[
        (20, "rare"),
        (21, "ba ba ba"),
        (22, "absent"),
        (23, "ünï Ünï 12"),
        (23, "one"),
        (24, "ku la me"),
    ],
    *edge_case_rows(30, "TEXT, é!"),
]


def test_rankings_match_brute_force_with_duplicates_ties_and_edge_cases(spark):
    assert search(spark, ROWS, ITEMS) == brute_force(ROWS, ITEMS)


def test_custom_config_with_small_blocks_and_chunks(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "_CELLS", 200)
    config = RankingConfig(top=3, k1=12, b=75, block_bytes=500)
    assert search(spark, ROWS, ITEMS, config) == brute_force(ROWS, ITEMS, config)


def test_equivalence_classes_keep_lowest_ids_and_do_not_merge_on_hash_collision(
    spark, monkeypatch
):
    bags = [(doc_id, 10, [1, 2], [1, 1]) for doc_id in range(500, 0, -1)]
    bags += [
        (600, 10, [1, 2], [1, 2]),
        (601, 10, [1, 3], [1, 1]),
        (602, 20, [1, 2], [1, 1]),
        (603, 10, [], []),
    ]
    monkeypatch.setattr(F, "xxhash64", lambda *_: lit(0))
    classes_df = group_equivalent_bags(
        create_df(spark, bags, BAG_SCHEMA), 100, 1000, RankingConfig(top=3)
    )
    actual = sorted(classes_df.select("members", "m").collect())
    assert actual == [([1, 2, 3], 100), ([600], 100), ([601], 100), ([602], 190)]
    plan = classes_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange.*WindowGroupLimit.*Partial", plan, re.DOTALL)


def test_empty_inputs_return_no_results_and_invalid_config_raises(spark):
    assert (
        search(spark, [], ITEMS[:2])
        == search(spark, ROWS[:2], [])
        == search(spark, [(1, None)], [(1, "ba")])
        == []
    )
    with pytest.raises(ValueError):
        RankingConfig(b=101)


def test_job_matches_reference_sql(spark):
    expected = run_sql(BENCHMARK_SEARCH_SQL, data_dir("sf0.01"))
    assert expected.num_rows > 0
    assert_same_rows(benchmark_search(spark, data_dir("sf0.01")), expected)
