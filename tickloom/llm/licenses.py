"""Licence notice detection using a sparse word n-gram logistic regression on paragraphs, with DataFrame functions only.

Each licence family is scored against an unknown class trained on other licences, negations and non-granting mentions,
so a paragraph can grant several families or none. A prediction is kept only if one of that family's templates confirms
it: the template's distinguishing words must appear in order, and not as the prefix of a longer matching template.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_prepend,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    exp,
    explode,
    get,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickloom.llm import license_texts as texts
from tickloom.llm.calibration import acceptance_threshold, fit_logistic, sigmoid
from tickloom.llm.expressions import constant, plain_words, row_key, clean_text
from tickloom.llm.frames import literal_table
from tickloom.llm.license_texts import UNKNOWN
from tickloom.llm.words import sizes_to_offsets
from tickloom.operators.rows import with_optimization_barrier

MAX_TEMPLATES = 2000

# English stop words. N-grams made up entirely of stop words are not used as features.
_STOP_WORDS = set(
    "a and any are as at be been by can has in is it may no not of or that the this to with".split()
)

# A paragraph ends at a blank line, or at a line that ends a sentence. Other line breaks are treated as line wrapping.
PARAGRAPH_BREAK = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|[ \t\r]*+\n)"

_START_TOKEN = "^"
_FOLDS = 3


class _Example(NamedTuple):
    """A training paragraph, the families it grants, and the wording index that determines its cross-validation fold."""

    text: str
    families: set[str]
    wording: int | None


@dataclass(frozen=True)
class LicenseModel:
    """``weights[k][f]`` is the weight of ``ngrams[f]`` in the calibrated log-odds of ``families[k]`` versus unknown.

    ``templates`` maps each template to its family. The last two fields are measured on held-out wordings.
    """

    families: list[str]
    ngrams: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: dict[str, str]
    min_probability: float
    held_out_precision: float | None = None
    held_out_recall: float | None = None


def fit_license_model(
    notices: Sequence[tuple[str, str]] = (),
    precision: float = 0.9,
    steps: int = 70,
    seed: int = 0,
) -> LicenseModel:
    """Fit on the built-in names and wordings, plus up to ``MAX_TEMPLATES`` custom ``(family, key phrase)`` notices.

    Three-fold cross-validation, grouped by wording, calibrates the probabilities and selects the lowest threshold (at
    least 0.5) at which confirmed predictions reach ``precision``. The final model is trained on all wordings.
    """
    if len(notices) > MAX_TEMPLATES or not all(
        normalize_words(text) for _, text in notices
    ):
        raise ValueError(f"expected at most {MAX_TEMPLATES} notices, each with words")
    sentences = [*_flatten_by_family(texts.SENTENCES), *notices]
    templates = {
        template: family
        for family, phrases in texts.TEMPLATES.items()
        for template in phrases.split(", ")
    }
    templates |= {" ".join(normalize_words(text)): family for family, text in sentences}
    families = sorted(set(templates.values()))
    examples = _generate_examples(sentences, np.random.default_rng(seed))

    tokenized = [normalize_words(example.text) for example in examples]
    ngrams = sorted(set().union(*map(word_ngrams, tokenized)))
    feature_ids = {ngram: index for index, ngram in enumerate(ngrams)}
    rows = [
        [*sorted(map(feature_ids.get, word_ngrams(words))), len(ngrams)]
        for words in tokenized
    ]
    targets = np.array(
        [[family in example.families for family in families] for example in examples]
    )
    pattern = re.compile(template_pattern(templates))
    matched_families = (
        {templates[match] for match in pattern.findall(" ".join(words))}
        for words in tokenized
    )
    is_confirmed = np.array(
        [[family in matched for family in families] for matched in matched_families]
    )

    folds = np.array(
        [
            -1 if example.wording is None else example.wording % _FOLDS
            for example in examples
        ]
    )
    cv_logits = np.zeros(targets.shape)
    for fold in range(_FOLDS):
        cv_logits[folds == fold] = _fit_sparse(
            rows, targets, is_confirmed, folds != fold, steps
        )[1][folds == fold]
    eval_mask = is_confirmed & (folds >= 0)[:, None]
    logits = cv_logits[eval_mask]
    labels = targets[eval_mask]
    shift, scale = fit_logistic(
        logits[:, None], labels, np.ones(len(labels)), ridge=1.0
    )
    probs = sigmoid(shift + scale * logits)
    threshold = max(acceptance_threshold(probs, labels, precision), 0.5)
    true_positives = int(labels[probs >= threshold].sum())
    num_accepted = int((probs >= threshold).sum())
    metrics = true_positives / max(num_accepted, 1), true_positives / int(
        targets[folds >= 0].sum()
    )

    weights = (
        scale
        * _fit_sparse(rows, targets, is_confirmed, np.ones(len(rows), bool), steps)[0]
    )
    coefficients = (
        weights[:-1].T.round(4).tolist(),
        (weights[-1] + shift).round(4).tolist(),
    )
    return LicenseModel(families, ngrams, *coefficients, templates, threshold, *metrics)


def find_license_notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each confirmed notice: ``doc_id, paragraph`` (0-based), ``license, probability`` and its ``template``."""
    return _detect_notices(documents, model).select(
        "key.doc_id", "paragraph", "license", "probability", "template"
    )


def scan_licenses(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return each row's ``doc_id``, its primary notice's ``license, probability, template``, and all its ``licenses``.

    The primary notice is the first grant in the text, even if later ones score higher, because licence texts often go
    on to name other licences. "All rights reserved" is primary only when no licence is granted.

    Texts are never truncated. A text with no confirmed notice, including a null or empty one, is labelled ``unknown``
    with null details and no licences. Each row is classified by its own text, even if its id is null or duplicated.
    Empty input returns no rows, and other columns are ignored.
    """
    precedence = col("license") == "proprietary", "paragraph", "place"
    primary = F.min(struct(*precedence, "license", "probability", "template")).alias(
        "best"
    )
    notices = (
        _detect_notices(documents, model)
        .groupBy("key")
        .agg(primary, sort_array(collect_set("license")).alias("all"))
    )
    return (
        documents.select(row_key())
        .join(notices, "key", "left")
        .select(
            "key.doc_id",
            coalesce("best.license", lit(UNKNOWN)).alias("license"),
            "best.probability",
            "best.template",
            coalesce("all", array()).alias("licenses"),
        )
    )


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, replacing each numeric token with 0."""
    return [
        re.sub(r"^[0-9]+$", "0", word) for word in re.findall(r"[^\W_]+", text.lower())
    ]


def word_ngrams(words: Sequence[str]) -> set[str]:
    """Return unigrams and bigrams. A start token distinguishes a heading from a name within a sentence."""
    ngrams = [*zip(words), *pairwise([_START_TOKEN, *words])]
    return {" ".join(ngram) for ngram in ngrams if not _STOP_WORDS.issuperset(ngram)}


def template_pattern(templates: Mapping[str, str]) -> str:
    """Build a regex that matches the longest template starting at a word boundary in space-separated text."""
    return f"(?<![^ ])(?:{'|'.join(sorted(templates, key=len, reverse=True))})(?![^ ])"


def _flatten_by_family(by_family: Mapping[str, Sequence[str]]) -> list[tuple[str, str]]:
    return [
        (family, text)
        for family, family_texts in by_family.items()
        for text in family_texts
    ]


def _generate_examples(
    sentences: Sequence[tuple[str, str]], rng: np.random.Generator
) -> list[_Example]:
    """Build examples from the sentences and from wordings filled with licence names. Some get boilerplate appended."""
    names = _flatten_by_family(texts.NAMES)
    tags = _flatten_by_family(texts.IDENTIFIERS)
    examples = [
        _Example(text, {family}, None) for family, text in sentences for _ in range(30)
    ]
    examples += [
        _Example(text, set(), None) for text in texts.COUNTEREXAMPLES for _ in range(10)
    ]
    for wordings, fillers in (
        (texts.GRANTS, names),
        (texts.TAGS, 4 * tags),
        (texts.MENTIONS, names),
    ):
        for wording_id, wording in enumerate(wordings):
            is_grant = wordings is not texts.MENTIONS
            is_heading = wording.startswith("{}")
            for index in rng.permutation(len(fillers))[
                : None if is_heading else len(fillers) // 2
            ]:
                family, name = fillers[index]
                text = wording.format(name, subject=rng.choice(texts.SUBJECTS))
                examples.append(
                    _Example(text, {family} if is_grant else set(), wording_id)
                )
    for wordings, fillers in (
        (texts.DUAL_LICENSE_GRANTS, names),
        (texts.DUAL_LICENSE_TAGS, tags),
    ):
        for wording_id, wording in enumerate(wordings):
            for pair_indices in rng.integers(len(fillers), size=(150, 2)):
                pair_families, pair_names = zip(
                    *(fillers[index] for index in pair_indices)
                )
                examples.append(
                    _Example(
                        wording.format(*pair_names), set(pair_families), wording_id
                    )
                )

    suffixes = [
        *((UNKNOWN, text) for text in texts.BOILERPLATE),
        ("proprietary", "All rights reserved"),
    ]
    suffixes += [(UNKNOWN, "")] * len(suffixes)
    sampled_suffixes = (
        suffixes[index] for index in rng.integers(len(suffixes), size=len(examples))
    )
    return [
        _Example(
            f"{example.text.removeprefix('the ')} {text}",
            example.families | {family},
            example.wording,
        )
        for example, (family, text) in zip(examples, sampled_suffixes)
    ]


def _fit_sparse(
    rows: Sequence[list[int]],
    targets: np.ndarray,
    is_confirmed: np.ndarray,
    train_mask: np.ndarray,
    steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit with Adam and return each family's weights relative to the unknown class, and the log-odds of all rows.

    Each row lists its feature indices, with the intercept last. Errors that template matching would not catch are
    weighted far more heavily than those it would filter out.
    """
    features = np.concatenate(rows)
    sizes = np.fromiter(map(len, rows), int)
    rows_by_feature = np.repeat(np.arange(len(rows)), sizes)[
        np.argsort(features, kind="stable")
    ]
    row_starts = sizes_to_offsets(sizes)[:-1]
    feature_starts = sizes_to_offsets(np.bincount(features))[:-1]
    # Grant wording is common to all families, so a lower L2 penalty encourages learning it in the unknown class.
    ridge = np.append(np.full(targets.shape[1], 1.0), 0.03).astype(np.float32)[:, None]
    loss_weights = (np.where(is_confirmed, 1.0, 0.02) * train_mask[:, None]).T.astype(
        np.float32
    )
    weights, first_moment, second_moment = np.zeros(
        (3, len(loss_weights) + 1, len(feature_starts)), np.float32
    )

    def compute_log_odds() -> np.ndarray:
        return np.add.reduceat(
            (weights[:-1] - weights[-1]).take(features, axis=1), row_starts, axis=1
        )

    for step in range(1, steps + 1):
        errors = loss_weights * (sigmoid(compute_log_odds()) - targets.T)
        loss_gradient = np.add.reduceat(
            errors.take(rows_by_feature, axis=1), feature_starts, axis=1
        )
        gradient = (
            np.vstack([loss_gradient, -loss_gradient.sum(axis=0)]) + ridge * weights
        )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.05 * (gradient**2 - second_moment)
        weights -= (
            0.4
            * (1 - step / (steps + 1))
            * first_moment
            / np.sqrt(second_moment + 1e-3)
        )
    return (weights[:-1] - weights[-1]).T.astype(float), compute_log_odds().T


def _candidate_paragraphs(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Return the ``words`` and ``templates`` of each paragraph that matches at least one template."""
    paragraphs = with_optimization_barrier(
        documents.select(row_key(), clean_text().alias("text")), "key"
    )
    paragraphs = paragraphs.select(
        "key", posexplode(split("text", PARAGRAPH_BREAK)).alias("paragraph", "text")
    )
    tokenized = with_optimization_barrier(
        paragraphs.select("key", "paragraph", plain_words().alias("words")), "words"
    )
    # Prefilter on one keyword per template, which is much cheaper than matching the full templates.
    keywords = sorted({max(template.split(), key=len) for template in model.templates})
    normalized = transform(
        "words", lambda word: when(word.rlike("^[0-9]+$"), "0").otherwise(word)
    )
    candidates = tokenized.where(
        exists("words", lambda word: word.isin(keywords))
    ).withColumn("words", normalized)
    matches = regexp_extract_all(
        array_join("words", " "), lit(template_pattern(model.templates)), 0
    )
    with_templates = with_optimization_barrier(candidates, "words").withColumn(
        "templates", array_distinct(matches)
    )
    return with_optimization_barrier(with_templates, "templates").where(
        size("templates") > 0
    )


def _extract_features(documents: DataFrame, model: LicenseModel) -> DataFrame:
    """Collect each candidate paragraph's n-gram feature ids. The vocabulary size bounds both the join and the set."""
    paragraph_cols = ["key", "paragraph", "templates"]
    prefixed = _candidate_paragraphs(documents, model).withColumn(
        "words", array_prepend("words", _START_TOKEN)
    )
    words = with_optimization_barrier(prefixed, "words").select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    # xxhash64 ignores nulls, so the last word of a paragraph just emits its unigram hash twice.
    hashes = array(
        xxhash64("word"), xxhash64("word", get("words", col("position") + 1))
    )
    ngrams = words.select(*paragraph_cols, explode(hashes).alias("hash"))

    entries = [
        {"feature": index, "words": ngram.split()}
        for index, ngram in enumerate(model.ngrams)
    ]
    vocabulary = literal_table(
        documents.sparkSession, entries, "feature: int, words: array<string>"
    )
    vocabulary = vocabulary.select(
        "feature", xxhash64(get("words", 0), get("words", 1)).alias("hash")
    )
    known_ngrams = ngrams.join(broadcast(vocabulary), "hash")
    return known_ngrams.groupBy(*paragraph_cols).agg(
        sort_array(collect_set("feature")).alias("features")
    )


def _detect_notices(documents: DataFrame, model: LicenseModel) -> DataFrame:
    def get_family_id(template: Column) -> Column:
        family_ids = {
            text: model.families.index(family)
            for text, family in model.templates.items()
        }
        return constant(family_ids, "map<string, int>")[template]

    family = col("family")
    weights = constant(model.weights, "array<array<double>>")
    with_families = _extract_features(documents, model).withColumn(
        "confirmed", transform("templates", get_family_id)
    )
    exploded = with_families.select(
        "*", posexplode("confirmed").alias("place", "family")
    )
    deduped = exploded.where(array_position("confirmed", family) == col("place") + 1)
    log_odds = aggregate(
        "features",
        lit(model.intercepts)[family],
        lambda acc, index: acc + weights[family][index],
    )
    template = get("templates", "place")
    name = lit(model.families)[family]
    scored = deduped.withColumns(
        {"probability": 1 / (1 + exp(-log_odds)), "template": template, "license": name}
    )
    return with_optimization_barrier(scored, "probability").where(
        col("probability") >= model.min_probability
    )
