import zlib
from dataclasses import replace

import numpy as np
import pytest

from tests.compare import data_dir
from tests.llm.corpus import (
    documents,
    create_df,
    sorted_rows,
    random_words,
    edge_case_rows,
    with_conflicting_columns,
)
from tickloom.llm.frames import read_table
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.queries import document_languages
from tickloom.llm.sampling import collect_texts, labelled_sample

SYLLABLES = {
    "north": "kra sto vik en ul ber sk",
    "south": "la mi no ra ción be en",
    "east": "ша ко ми ра ну",
}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def make_language_text(language: str, num_words: int, seed: int) -> str:
    return " ".join(random_words(num_words, seed, SYLLABLES[language]))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, make_language_text(language, 60, i), language)
        for i, language in enumerate([*SYLLABLES] * 30)
    ]
    invalid_rows = [
        (100, None, "north"),
        (101, "123", "digits"),
        (102, make_language_text("east", 9, 0), None),
        (None, "la", "east"),
    ]
    return fit_language_model(
        with_conflicting_columns(
            create_df(spark, rows + invalid_rows + rows[:2], LABELLED_SCHEMA)
        )
    )


def test_job_is_accurate_and_calibrated_on_held_out_documents(spark):
    sf_dir = data_dir("sf0.01")
    rows = (
        document_languages(spark, sf_dir)
        .join(read_table(spark, sf_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    accuracy = np.mean([row.lang_pred == row.lang for row in rows if row.held_out])
    assert accuracy > 0.98
    assert np.mean([row.score for row in rows if row.held_out]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_prediction_uses_full_text(spark, model):
    text = f"{make_language_text('north', 20_000, 1)} {make_language_text('south', 400_000, 2)}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "south"
    )


def test_unknown_script_is_rejected_but_still_gets_a_prediction(spark, model):
    rows = [
        (1, "αυτό είναι ένα κείμενο σε άλλη γραφή"),
        (2, make_language_text("east", 30, 500).upper()),
    ]
    unknown_script, known_script = (
        identify_languages(documents(spark, rows), model).orderBy("doc_id").collect()
    )
    assert unknown_script.rejected and unknown_script.lang_pred in SYLLABLES
    assert not known_script.rejected and known_script.lang_pred == "east"


def test_handles_edge_case_rows(spark, model):
    assert set(model.languages) == set(SYLLABLES)
    rows = edge_case_rows(0, make_language_text("north", 30, 7))
    predictions = identify_languages(documents(spark, rows), model).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert sorted_rows(row for row in predictions if row.lang_pred == "und") == [
        (n, "und", 0, True) for n in (0, 1, 2, 4)
    ]
    assert [row.lang_pred for row in predictions if row.doc_id in (7, None)] == [
        "north"
    ] * 3
    assert identify_languages(documents(spark, []), model).collect() == []


def test_scores_match_reference_and_ties_break_alphabetically(spark, model):
    def hash_subword(subword: str) -> int:
        value = 0
        for character in subword:
            value = (value + ord(character)) * 0x9E3779B9 % 2**32
        return value >> 14

    text = "En ber ción"
    padded = [f" {word} " for word in text.lower().split()]
    subwords = [
        word[i : i + size]
        for word in padded
        for size in range(1, 5)
        for i in range(len(word) - size + 1)
    ]
    buckets = [hash_subword(subword) for subword in subwords if subword != " "]
    exp_logits = np.exp(
        model.table[:, buckets].mean(axis=1)
        * model.scale
        * len(buckets) ** model.growth
    )
    prediction = identify_languages(documents(spark, [(1, text)]), model).first()
    assert prediction[1:3] == (
        model.languages[exp_logits.argmax()],
        pytest.approx(exp_logits.max() / exp_logits.sum(), rel=1e-5),
    )
    tied_prediction = identify_languages(
        documents(spark, [(1, text)]), replace(model, table=0 * model.table)
    ).first()
    assert tied_prediction[1:3] == ("east", pytest.approx(1 / 3))


def test_learns_language_with_only_very_long_texts(spark):
    rows = [(i, make_language_text("north", 60, i), "north") for i in range(30)]
    rows += [
        (100 + i, make_language_text("east", 1000, i) * 200, "east") for i in range(3)
    ]
    fitted_model = fit_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    unseen_df = documents(
        spark,
        enumerate(
            make_language_text(language, 40, 99) for language in ("north", "east")
        ),
    )
    assert [
        row.lang_pred
        for row in sorted(identify_languages(unseen_df, fitted_model).collect())
    ] == ["north", "east"]


def test_handles_empty_and_single_row_training_data(spark):
    assert fit_language_model(create_df(spark, [], LABELLED_SCHEMA)) is None
    single_row_df = create_df(spark, [(1, "word", "only")], LABELLED_SCHEMA)
    assert identify_languages(single_row_df, None).first().lang_pred == "und"
    assert (
        identify_languages(single_row_df, fit_language_model(single_row_df))
        .first()
        .lang_pred
        == "only"
    )


def test_samples_are_bounded_balanced_and_independent_of_partitioning(spark):
    df = create_df(
        spark,
        [(n, f"text {n:05d}", "rare" if n < 10 else "common") for n in range(3000)],
        LABELLED_SCHEMA,
    )
    sample_df = labelled_sample(df, df, "lang", 100, balanced=True)
    assert dict(sample_df.groupBy("label").count().collect()) == {
        "rare": 10,
        "common": 90,
    }
    repartitioned_sample_df = labelled_sample(
        df.repartition(7), df.repartition(5), "lang", 100, balanced=True
    )
    assert len(collect_texts(sample_df, 255)) == 25
    assert collect_texts(sample_df, 255) == collect_texts(repartitioned_sample_df, 255)
