"""Language identification by averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from tickloom.llm.calibration import acceptance_threshold, log_loss, softmax
from tickloom.llm.expressions import clean_text
from tickloom.llm.sampling import collect_texts, labelled_sample
from tickloom.llm.words import (
    Words,
    arrow_to_numpy,
    sizes_to_offsets,
    code_points,
    normalize_characters,
    map_text_chunks,
    concat_ranges,
    reduce_segments,
)

UNDETERMINED = "und"

_LONGEST_SUBWORD = 4
# Names and loanwords are out of vocabulary for any model, so this fraction of unseen subwords is always tolerated.
_UNSEEN_TOLERANCE = 0.1
_BUCKET_BITS = 18
_NO_SUBWORD = 2**_BUCKET_BITS
# 2^32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


@dataclass(frozen=True)
class LanguageTrainingConfig:
    """Training settings. The sample covers every language and is capped at ``max_documents`` texts and ``max_bytes``.

    A text larger than ``text_bytes`` is represented by passages sampled throughout it.
    """

    max_documents: int = 4000
    max_bytes: int = 12 * 2**20
    text_bytes: int = 256 * 2**10
    dimensions: int = 16
    steps_per_language: int = 150
    batch_size: int = 64
    learning_rate: float = 2.0
    precision: float = 0.99
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``table[k, b]`` is the embedding of bucket ``b`` times the softmax weights of language ``k``.

    The mean over ``n`` subwords is multiplied by ``scale * n ** growth``, since a longer text is better evidence. A
    prediction is rejected if its score is below ``min_score``, or if its subword coverage (the fraction of subwords
    seen in training) is below ``min_familiar``.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    is_seen: np.ndarray
    scale: float = 1.0
    growth: float = 0.0
    min_score: float = 0.0
    min_familiar: float = 0.0

    def evidence(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the raw logits, subword count (at least 1) and subword coverage of each text."""
        buckets, offsets = _hash_subwords(words.vocabulary)

        def sum_per_text(subword_values: np.ndarray) -> np.ndarray:
            return words.total(
                reduce_segments(subword_values.sum(axis=0), offsets).astype(np.float64)
            )

        subword_counts = np.maximum(sum_per_text(buckets != _NO_SUBWORD), 1)
        logits = (
            np.column_stack([sum_per_text(row[buckets]) for row in self.table])
            / subword_counts[:, None]
        )
        return (
            logits,
            subword_counts,
            sum_per_text(self.is_seen[buckets]) / subword_counts,
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        logits, subword_counts, coverage = self.evidence(_letter_words(texts))
        probabilities = softmax(
            logits * self.scale * subword_counts[:, None] ** self.growth
        )
        scores = probabilities.max(axis=1)
        predicted_languages = pa.array(self.languages).take(
            probabilities.argmax(axis=1)
        )
        is_rejected = (scores < self.min_score) | (coverage < self.min_familiar)
        return pa.StructArray.from_arrays(
            [predicted_languages, scores, is_rejected],
            ["language", "score", "rejected"],
        )


def fit_language_model(
    documents: DataFrame, training: LanguageTrainingConfig = LanguageTrainingConfig()
) -> LanguageModel | None:
    """Fit a model on a bounded, language-balanced sample of ``(doc_id, text, lang)``.

    Every fifth document per language is held out to calibrate the scores and rejection thresholds. Returns None if no
    row has both a ``lang`` label and a text containing letters.
    """
    sample = labelled_sample(
        documents, documents, "lang", training.max_documents, balanced=True
    )
    sample = collect_texts(
        sample.where(col("text").rlike(r"\p{L}")),
        training.max_bytes,
        training.text_bytes,
    )
    if not len(sample):
        return None
    languages, labels = np.unique(sample["label"].to_pylist(), return_inverse=True)
    words = _letter_words(sample["text"].combine_chunks())
    indices_by_label = [
        np.flatnonzero(labels == label) for label in range(len(languages))
    ]
    holdout_indices = np.concatenate([indices[4::5] for indices in indices_by_label])
    train_indices = np.setdiff1d(np.arange(len(labels)), holdout_indices)

    rng = np.random.default_rng(training.seed)
    table, is_seen = _fit_sgd(
        words.select(train_indices),
        labels[train_indices],
        len(languages),
        training,
        rng,
    )
    model = LanguageModel(tuple(languages.tolist()), table, is_seen)
    if not len(holdout_indices):
        return model
    passages, text_indices = _sample_passages(
        words.select(holdout_indices), 2000, 512, rng
    )
    return _calibrate(
        model, passages, labels[holdout_indices][text_indices], training.precision
    )


def identify_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Predict each row's language, returning ``doc_id``, ``lang_pred``, its probability ``score``, and ``rejected``.

    Predictions use only the text, without truncation. Null or empty texts, texts without letters, and all texts when
    ``model`` is None are labelled ``und`` with score 0 and rejected. Ties are broken alphabetically by language.
    Duplicate rows are preserved, an empty input returns no rows, and other columns are ignored.
    """
    prediction = struct(
        lit(UNDETERMINED).alias("language"),
        lit(0.0).alias("score"),
        lit(True).alias("rejected"),
    )
    if model is not None:
        model_output = map_text_chunks(
            model.predict, "language string, score double, rejected boolean", "text"
        )
        prediction = when(clean_text().rlike(r"\p{L}"), model_output).otherwise(
            prediction
        )
    predictions = documents.select("doc_id", prediction.alias("answer"))
    return predictions.select(
        "doc_id",
        col("answer.language").alias("lang_pred"),
        "answer.score",
        "answer.rejected",
    )


def _letter_words(texts: pa.Array) -> Words:
    return Words.of(normalize_characters(texts, "LM"))


def _hash_subwords(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of each character n-gram, indexed by length and position, and the word offsets.

    Words are padded with a space on both sides. An n-gram that would extend into the next word gets ``_NO_SUBWORD``.
    """
    offsets = sizes_to_offsets(pc.utf8_length(vocabulary).to_numpy() + 1)
    char_codes = code_points(
        " " + " ".join(arrow_to_numpy(vocabulary)) + " " * _LONGEST_SUBWORD
    )
    n_positions = offsets[-1]
    is_letter = char_codes != ord(" ")
    buckets = np.empty((_LONGEST_SUBWORD, n_positions), np.intp)
    hashes = np.zeros(n_positions, np.uint32)
    is_within_word = np.ones(n_positions, bool)
    for shift in range(_LONGEST_SUBWORD):
        hashes = (hashes + char_codes[shift : shift + n_positions]) * _HASH_MULTIPLIER
        if shift > 1:
            is_within_word &= is_letter[shift - 1 : shift - 1 + n_positions]
        buckets[shift] = np.where(
            is_within_word if shift else is_letter[:n_positions],
            hashes >> (32 - _BUCKET_BITS),
            _NO_SUBWORD,
        )
    return buckets, offsets


def _sample_passages(
    words: Words, n_passages: int, max_length: int, rng: np.random.Generator
) -> tuple[Words, np.ndarray]:
    """Sample random passages, favouring short ones, and return them with the indices of their source texts."""
    text_indices = rng.integers(len(words.counts), size=n_passages)
    text_lengths = words.counts[text_indices]
    lengths = np.minimum(
        (max_length ** rng.random(n_passages)).astype(np.int64), text_lengths
    )
    starts = words.bounds[text_indices] + rng.integers(text_lengths - lengths + 1)
    vocabulary_indices, codes = np.unique(
        words.codes[concat_ranges(starts, lengths)], return_inverse=True
    )
    return (
        Words(
            words.vocabulary.take(vocabulary_indices), codes, sizes_to_offsets(lengths)
        ),
        text_indices,
    )


def _fit_sgd(
    words: Words,
    labels: np.ndarray,
    n_languages: int,
    training: LanguageTrainingConfig,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Run stochastic gradient descent on random passages, decaying the learning rate linearly to zero."""
    embeddings = np.zeros((_NO_SUBWORD + 1, training.dimensions), np.float32)
    output_weights = rng.normal(0, 1, (training.dimensions, n_languages)).astype(
        np.float32
    )
    is_seen = np.zeros(_NO_SUBWORD + 1, bool)
    n_steps = training.steps_per_language * n_languages
    batch_size = training.batch_size
    for step in range(n_steps):
        passages, text_indices = _sample_passages(words, batch_size, 32, rng)
        active_buckets, frequencies = _subword_frequencies(passages)
        hidden = frequencies @ embeddings[active_buckets]
        error = softmax(hidden @ output_weights)
        error[np.arange(batch_size), labels[text_indices]] -= 1
        error *= training.learning_rate * (1 - step / n_steps)
        embeddings[active_buckets] -= frequencies.T @ (error @ output_weights.T)
        output_weights -= hidden.T @ error / batch_size
        is_seen[active_buckets] = True
    return np.ascontiguousarray((embeddings @ output_weights).T), is_seen


def _subword_frequencies(passages: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the subword buckets that occur in the passages and their relative frequencies per passage."""
    buckets, offsets = _hash_subwords(passages.vocabulary)
    sizes = np.diff(offsets)[passages.codes]
    buckets = buckets[:, concat_ranges(offsets[passages.codes], sizes)]
    is_valid = buckets != _NO_SUBWORD
    passage_indices = np.broadcast_to(np.repeat(passages.owners, sizes), buckets.shape)[
        is_valid
    ]
    active_buckets, columns = np.unique(buckets[is_valid], return_inverse=True)
    counts = np.bincount(
        passage_indices * len(active_buckets) + columns,
        minlength=len(passages.counts) * len(active_buckets),
    )
    counts = counts.reshape(-1, len(active_buckets)).astype(np.float32)
    return active_buckets, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _calibrate(
    model: LanguageModel, passages: Words, labels: np.ndarray, precision: float
) -> LanguageModel:
    logits, subword_counts, coverage = model.evidence(passages)

    def scale_logits(scale: float, length_exponent: float) -> np.ndarray:
        return logits * scale * subword_counts[:, None] ** length_exponent

    grid = product(np.geomspace(0.02, 4, 24).tolist(), np.linspace(0, 0.75, 7).tolist())
    scale, length_exponent = min(
        grid, key=lambda params: log_loss(scale_logits(*params), labels)
    )
    scores = softmax(scale_logits(scale, length_exponent)).max(axis=1)
    min_score = acceptance_threshold(scores, logits.argmax(axis=1) == labels, precision)
    min_coverage = min(
        float(np.quantile(coverage, 1 - precision)), 1 - _UNSEEN_TOLERANCE
    )
    return replace(
        model,
        scale=scale,
        growth=length_exponent,
        min_score=min_score,
        min_familiar=min_coverage,
    )
