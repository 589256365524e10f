import math
import random
import re
import unicodedata
import zlib
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    random_words,
    edge_case_rows,
    random_text,
    with_conflicting_columns,
)
from tickloom.llm.crf import Crf, fit_crf
from tickloom.llm.frames import read_table
from tickloom.llm.queries import toxicity_scores
from tickloom.llm.toxicity import (
    ToxicityModel,
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tickloom.llm.words import HASH_MULTIPLIER, Words

LABELS_SCHEMA = "doc_id long, toxic int"
SPANS_SCHEMA = "doc_id long, start int, end int"
# Synthetic insults: one fixed word, and one stem with varying suffixes.
INSULTS = ["wretchx", *(f"grump{suffix}" for suffix in "a el or ish ux yn im".split())]


@pytest.fixture(scope="module")
def model(spark):
    rows, rng = [], random.Random(0)
    for doc_id in range(300):
        words = random_words(80, doc_id)
        for _ in range(rng.randint(1, 3) if doc_id % 5 == 0 else 0):
            words.insert(
                rng.randrange(80), rng.choice([INSULTS[0], rng.choice(INSULTS)])
            )
        rows.append((doc_id, " ".join(words)))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(310)]
    labels = create_df(spark, [*labels, labels[0], (None, 1), (1, None)], LABELS_SCHEMA)
    return fit_toxicity_model(
        documents(spark, rows + edge_case_rows(300, random_text(9, 1))), labels
    )


def reference_keys(word: str) -> list[int]:
    keys = [xxhash.xxh3_64_intdigest(word.encode())]
    for key, chars, affix_lengths in (
        (0, word, range(3, 9)),
        (1 << 32, word[::-1], range(4, 7)),
    ):
        for length, char in enumerate(chars[:-1], 1):
            key = (key + ord(char)) * int(HASH_MULTIPLIER) % 2**64
            keys += [key] * (length in affix_lengths)
    return keys


def reference_prediction(
    model: ToxicityModel, text: str | None
) -> tuple[float, list[tuple]]:
    """Compute the toxicity score and spans of a short text by enumerating all tag sequences."""
    normalized = "".join(
        char.lower()[0] if unicodedata.category(char)[0] in "LMN" else " "
        for char in text or ""
    )
    words = list(re.finditer("[^ ]+", normalized))
    weights = dict(zip(model.keys.tolist(), model.crf.weights[1:]))
    if not words:
        return 0.0, []
    scores = [
        sum(weights.get(key, 0) for key in reference_keys(word[0])) for word in words
    ]
    paths = np.array(list(product((0, 1), repeat=len(words))))
    potentials = np.exp(
        [
            path @ scores + model.crf.transitions[[0, *path], [*path, 0]].sum()
            for path in paths
        ]
    )
    marginals = potentials @ paths / potentials.sum()
    logit = model.calibration @ [1, marginals.max(), math.log1p(marginals @ marginals)]
    runs = [
        list(run)
        for is_toxic, run in groupby(range(len(words)), lambda i: marginals[i] > 0.5)
        if is_toxic
    ]
    return 1 / (1 + math.exp(-logit)), [
        (words[run[0]].start(), words[run[-1]].end()) for run in runs
    ]


def test_scores_and_spans_match_brute_force(spark, model):
    rng = random.Random(1)
    vocab = [*INSULTS[:3], "Grumpoid,", "“WRETCHX”", "😀", "İ-é", *random_words(20, 5)]
    rows = [
        (doc_id, " ".join(rng.choices(vocab, k=rng.randint(1, 6))))
        for doc_id in range(150)
    ]
    texts = dict(rows + edge_case_rows(200, "bade wretchx"))
    scored = score_toxicity(documents(spark, texts.items()), model).collect()
    assert len(scored) == len(texts) and {row.predicted for row in scored} == {0, 1}
    for row in scored:
        score, spans = reference_prediction(model, texts[row.doc_id])
        assert (
            row.score == pytest.approx(score)
            and [span[:2] for span in row.spans] == spans
        )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    texts = ["a b c a d b e", "", "c", "e e a", "b d"]
    words = Words.of(pa.array(texts))
    crf = Crf(rng.normal(0, 2, 6), rng.normal(0, 1, (2, 2)))
    expected = []
    for text in filter(None, texts):
        scores = crf.weights[["abcde".index(word) + 1 for word in text.split()]]
        paths = np.array(list(product((0, 1), repeat=len(scores))))
        potentials = np.exp(
            [
                path @ scores + crf.transitions[[0, *path], [*path, 0]].sum()
                for path in paths
            ]
        )
        expected += list(potentials @ paths / potentials.sum())
    assert crf.marginals(words, np.arange(1, 6)[None]) == pytest.approx(expected)


def test_crf_learns_dependencies_between_adjacent_tags():
    words = Words.of(pa.array(["calm rude maybe calm", "calm calm maybe calm"] * 30))
    features = np.arange(1, 4)[None]
    tags = np.array([0, 1, 1, 0, 0, 0, 0, 0] * 30)
    crf = fit_crf(words, features, tags, steps=200, rate=1.0, ridge=0.01, seed=0)
    assert crf.marginals(words, features) == pytest.approx(tags, abs=0.1)


def test_job_is_accurate_on_held_out_documents(spark):
    sf_dir = data_dir("sf0.1")
    rows = (
        toxicity_scores(spark, sf_dir)
        .join(read_table(spark, sf_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    held_out = [row for row in rows if row.held_out]
    assert np.mean([row.predicted for row in held_out if row.toxic]) > 0.9
    assert np.mean([row.toxic for row in held_out if row.predicted]) > 0.95


def test_spans_locate_toxic_words_including_unseen_variants(spark, model):
    rows = [
        (1, "😀 İ bade,\n“Wretchx”! kula meni (grumpoid)"),
        (2, random_text(200_000, 900)),
        (3, f"{random_text(400_000, 901)} wretchx"),
        (4, "wretchx"),
    ]
    scored = (
        score_toxicity(documents(spark, rows).coalesce(1), model)
        .orderBy("doc_id")
        .collect()
    )
    span_texts = [
        [text[span.start : span.end] for span in row.spans]
        for (_, text), row in zip(rows, scored)
    ]
    assert span_texts == [["Wretchx", "grumpoid"], [], ["wretchx"], ["wretchx"]]
    assert [row.predicted for row in scored] == [1, 0, 1, 1]


def test_training_handles_extreme_class_imbalance(spark):
    words_sql = ", ".join(
        f"'w' || pmod(xxhash64(id, {position}), 500)" for position in range(12)
    )
    text_sql = f"concat_ws(' ', {words_sql}, if(id % 2000 = 0, 'wretchx', NULL), 'end') AS text"
    corpus_df = spark.range(400_000).selectExpr(
        "id AS doc_id", text_sql, "int(id % 2000 = 0) AS toxic"
    )
    fitted_model = fit_toxicity_model(corpus_df, corpus_df.where("doc_id < 200000"))
    scored = score_toxicity(
        corpus_df.where("doc_id >= 200000 AND doc_id % 100 = 0"), fitted_model
    ).collect()
    assert len(scored) == 2000 and all(
        row.predicted == (row.doc_id % 2000 == 0) for row in scored
    )


def test_span_annotations_stay_aligned_in_passages_sampled_from_long_texts(spark):
    doc_segments = [
        [random_text(6, 100 * doc_id + position) for position in range(60)]
        for doc_id in range(40)
    ]
    rows = [
        (i, (" wretchx " if i % 2 else " ").join(segments))
        for i, segments in enumerate(doc_segments)
    ]
    spans = [
        (doc_id, *match.span())
        for doc_id, text in rows
        for match in re.finditer("wretchx", text)
    ]
    labels_df = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(40)], LABELS_SCHEMA
    )
    config = ToxicityTrainingConfig(text_bytes=900)
    fitted_model = fit_toxicity_model(
        documents(spark, rows), labels_df, config, create_df(spark, spans, SPANS_SCHEMA)
    )
    scored = score_toxicity(
        documents(spark, [(1, f"bade wretchx {random_text(200, 7)}")]), fitted_model
    ).first()
    assert [span[:2] for span in scored.spans] == [(5, 12)]


def test_learns_toxic_phrases_of_benign_words_from_span_annotations(spark):
    # The insult is synthetic. Only toxic documents contain "signature", so document labels alone would flag it too.
    phrase, rows, spans = "soggy turnip", [], []
    for doc_id in range(200):
        prefix = f"😀 {random_text(30, doc_id)} "
        suffix = random_text(30, doc_id + 1000)
        if doc_id % 4:
            rows.append(
                (doc_id, f"{prefix}{['soggy', 'turnip', 'ba'][doc_id % 3]} {suffix}")
            )
        else:
            rows.append((doc_id, f"{prefix}{phrase} {suffix} signature"))
            spans.append((doc_id, len(prefix) + 1, len(prefix) + len(phrase)))
    labels_df = create_df(
        spark, [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(210)], LABELS_SCHEMA
    )
    edge_cases = [
        spans[0],
        (None, 0, 5),
        (0, None, 9),
        (0, 5, 5),
        (0, 9, 3),
        (0, 5000, 6000),
        (1, 0, 50),
        (200, -3, 4),
    ]
    spans_df = with_conflicting_columns(
        create_df(spark, spans + edge_cases, SPANS_SCHEMA)
    )
    model = fit_toxicity_model(
        documents(spark, rows + edge_case_rows(200, random_text(9, 1))),
        labels_df,
        spans=spans_df,
    )

    texts = [
        "bade Soggy turnip! kula",
        "bade soggy kula meni turnip",
        "bade kula signature",
    ]
    scored = (
        score_toxicity(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [[(span.start, span.end) for span in row.spans] for row in scored] == [
        [(5, 17)],
        [],
        [],
    ]
    assert [row.predicted for row in scored] == [1, 0, 0]


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 0)]])
def test_model_trained_on_empty_spans_flags_nothing(spark, labels):
    corpus_df = documents(spark, [(1, "some words"), (2, "other text")])
    model = fit_toxicity_model(
        corpus_df,
        create_df(spark, labels, LABELS_SCHEMA),
        spans=create_df(spark, [], SPANS_SCHEMA),
    )
    assert [
        (row.predicted, row.spans) for row in score_toxicity(corpus_df, model).collect()
    ] == [(0, [])] * 2


def test_edge_case_rows_are_not_flagged(spark, model):
    rows = edge_case_rows(0, random_text(30, 7))
    scored = score_toxicity(documents(spark, rows), model).collect()
    assert len(scored) == len(rows)
    assert all(0 <= row.score < 0.5 and row.spans == [] for row in scored)
    assert score_toxicity(documents(spark, [(1, None)]), model).first().score == 0
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)], [(1, 1), (2, 0)]])
def test_insufficient_training_data_warns_and_flags_nothing(spark, labels):
    corpus_df = documents(spark, [(1, "some words"), (2, "other text")])
    with pytest.warns(UserWarning, match="flag nothing"):
        scored_df = score_toxicity(
            corpus_df,
            fit_toxicity_model(corpus_df, create_df(spark, labels, LABELS_SCHEMA)),
        )
    assert [(row.predicted, row.spans) for row in scored_df.collect()] == [(0, [])] * 2
