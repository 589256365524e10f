import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    random_words,
    edge_case_rows,
    random_text,
)
from tickloom.llm.decision_list import first_match, learn_rules
from tickloom.llm.frames import read_table
from tickloom.llm.quality import drop_low_quality, fit_quality_rules, evaluate_quality
from tickloom.llm.queries import quality_filter_results


def reference_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    base_failed = len(words) < 20 or 100 * num_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        base_failed,
    )


def test_counts_match_reference_on_edge_cases(spark):
    passage = random_text(15, 1)
    rows = [
        (1, f"{passage} {random_text(70, 2)} {passage}"),
        (2, f"{passage} {random_text(69, 2)} {passage}"),
        (3, "a\na\n a\n\n\n \n \na\r\n<#> é|"),
        (4, "go " * 9),
        (5, "go " * 8),
        (6, random_text(500_000, 3)),
        *edge_case_rows(10, random_text(20, 4)),
    ]
    result_df = evaluate_quality(documents(spark, rows), [])
    expected = [
        (doc_id, *reference_counts(text), not reference_counts(text)[-1], None)
        for doc_id, text in rows
    ]
    assert sorted_rows(result_df) == sorted_rows(expected)
    assert [reference_counts(text)[-1] for _, text in rows[:2]] == [False, True]


def test_job_matches_reference_counts_and_labels(spark):
    sf_dir = data_dir("sf0.01")
    results = {
        row.doc_id: row for row in quality_filter_results(spark, sf_dir).collect()
    }
    for row in read_table(spark, sf_dir, "documents").collect():
        assert results[row.doc_id][1:7] == reference_counts(row.text)
    labels = [
        row
        for row in read_table(spark, sf_dir, "labels").collect()
        if not results[row.doc_id].base_failed
    ]
    assert np.mean([results[row.doc_id].kept == row.quality for row in labels]) > 0.98


def test_sequential_covering_learns_conjunction_and_threshold_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    x_train, x_test = ({name: rng.random(3000) for name in "abcd"} for _ in range(2))
    y_train, y_test = (
        (x["a"] > 0.6) & (x["b"] <= 0.4) | (x["c"] > 0.9) for x in (x_train, x_test)
    )
    rules = learn_rules(x_train, y_train ^ (rng.random(3000) < 0.03))
    assert 2 <= len(rules) <= 5

    rows = zip(*(column.tolist() for column in (*x_test.values(), y_test)))
    test_df = create_df(
        spark, rows, "a double, b double, c double, d double, wanted boolean"
    )
    is_matched = first_match(rules, {name: col(name) for name in "abcd"}).isNotNull()
    assert test_df.where(is_matched != col("wanted")).count() < 45


def test_learned_rules_drop_unlabelled_low_quality_rows_and_preserve_columns(spark):
    def make_text(doc_id: int) -> str:
        words = random_words(40 + doc_id, doc_id)
        return {0: "!! ".join(words).upper(), 1: " | ".join(words)}.get(
            doc_id % 5, " ".join(words)
        )

    corpus_df = documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)])
    labels = [(doc_id, int(doc_id % 5 > 1)) for doc_id in range(100)]
    labels_df = create_df(
        spark,
        [*labels, labels[0], (None, 0), (102, None), (999, 0)],
        "doc_id long, quality int",
    )
    filtered_df = drop_low_quality(corpus_df, fit_quality_rules(corpus_df, labels_df))
    assert sorted_rows(filtered_df) == sorted_rows(corpus_df.where("doc_id % 5 > 1"))


def test_empty_input_produces_no_rules_or_rows(spark):
    empty_df = documents(spark, [])
    assert (
        fit_quality_rules(empty_df, create_df(spark, [], "doc_id long, quality int"))
        == []
    )
    assert (
        evaluate_quality(empty_df, []).count()
        == drop_low_quality(empty_df, []).count()
        == 0
    )
