import pytest

from tests.llm.corpus import create_df, sorted_rows, random_words
from tickloom.llm.language import fit_language_model, identify_languages
from tickloom.llm.licenses import fit_license_model
from tickloom.llm.model_files import load_model, save_model
from tickloom.llm.pii import fit_pii_model
from tickloom.llm.quality import fit_quality_rules
from tickloom.llm.toxicity import fit_toxicity_model, score_toxicity


@pytest.fixture(scope="module")
def corpus(spark):
    """Build synthetic labelled documents. Every third one is in a second language, pipe-separated and toxic."""
    rows = []
    for doc_id in range(90):
        if doc_id % 3:
            rows.append((doc_id, " ".join(random_words(40, doc_id)), "aa", 1, 0))
        else:
            rows.append(
                (
                    doc_id,
                    " | ".join(["wretchx", *random_words(40, doc_id, "qu wy xo jh")]),
                    "bb",
                    0,
                    1,
                )
            )
    return create_df(
        spark, rows, "doc_id long, text string, lang string, quality int, toxic int"
    )


def save_and_reload(spark, model, base_dir):
    save_model(spark, model, f"{base_dir}/model")
    return load_model(spark, f"{base_dir}/model")


@pytest.mark.parametrize(
    "fit",
    [
        lambda df: fit_quality_rules(df, df),
        fit_pii_model,
        lambda df: fit_license_model(),
    ],
)
def test_reloaded_model_equals_original(spark, tmp_path, corpus, fit):
    model = fit(corpus)
    assert model and save_and_reload(spark, model, tmp_path) == model


@pytest.mark.parametrize(
    "fit, apply",
    [
        (fit_language_model, identify_languages),
        (lambda df: fit_toxicity_model(df, df), score_toxicity),
    ],
)
def test_reloaded_array_backed_model_produces_same_scores(
    spark, tmp_path, corpus, fit, apply
):
    model = fit(corpus)
    assert sorted_rows(
        apply(corpus, save_and_reload(spark, model, tmp_path))
    ) == sorted_rows(apply(corpus, model))


def test_save_does_not_overwrite_existing_model(spark, tmp_path):
    assert save_and_reload(spark, None, tmp_path) is None
    with pytest.raises(FileExistsError):
        save_and_reload(spark, [], tmp_path)


def test_load_rejects_unknown_types(spark, tmp_path):
    # Hand-crafted model file that references an unsupported type.
    create_df(spark, [('{"Popen": {"dict": {}}}',)], "model string").write.parquet(
        f"{tmp_path}/model"
    )
    with pytest.raises(ValueError, match="Popen"):
        load_model(spark, f"{tmp_path}/model")
