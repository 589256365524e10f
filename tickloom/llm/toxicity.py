"""Toxic span detection and document scoring with a word-level conditional random field (CRF).

The CRF is trained on word-level tags, which come from annotated spans when available. With only document-level
labels, the tags are inferred first: words, prefixes and suffixes that are significantly overrepresented in toxic
documents are selected as *cues*, and every word in a toxic document that matches a cue is tagged. There is no built-in
list of offensive words, so the model can be trained on any language.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    greatest,
    least,
    length,
    lit,
    struct,
)

from tickloom.llm.calibration import fit_logistic, sigmoid
from tickloom.llm.crf import Crf, fit_crf
from tickloom.llm.sampling import collect_texts, labelled_sample, map_to_excerpt_offsets
from tickloom.llm.words import (
    HASH_MULTIPLIER,
    Words,
    arrow_to_numpy,
    sizes_to_offsets,
    iter_chunks,
    code_points,
    distinct,
    normalize_characters,
    map_text_chunks,
    reduce_segments,
)

_AFFIX_LENGTHS = {"beginning": range(3, 9), "ending": range(4, 7)}
_SPAN_TYPE = "struct<start: long, end: long, probability: double>"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. The sample is capped at ``max_documents`` texts and ``max_bytes`` in total.

    Rare toxic labels are oversampled to about ``least_share`` of the sample; scores are calibrated to the true base
    rate. Texts larger than ``text_bytes`` are reduced to excerpts taken from across the text.
    """

    max_documents: int = 6000
    max_bytes: int = 12 * 2**20
    text_bytes: int = 512 * 2**10
    least_share: float = 0.1
    max_cues: int = 500
    min_cue_precision: float = 0.6
    steps: int = 500
    learning_rate: float = 1.0
    ridge: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted CRF with its feature hashes (indexed from 1) and the logistic calibration from marginals to scores."""

    keys: np.ndarray
    crf: Crf
    calibration: np.ndarray

    def tag(self, normalized_texts: pa.Array) -> tuple[Words, np.ndarray]:
        """Tokenize the texts and return the words with each word's probability of being toxic."""
        words = Words.of(normalized_texts)
        return words, self.crf.marginals(
            words, _lookup_feature_indices(_feature_keys(words), self.keys)
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        normalized_texts = _plain(texts)
        words, marginals = self.tag(normalized_texts)
        scores = sigmoid(
            self.calibration[0]
            + _summarize_marginals(words, marginals) @ self.calibration[1:]
        )
        columns = [
            scores * (words.counts > 0),
            _extract_toxic_spans(normalized_texts, words, marginals),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "spans"])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
    spans: DataFrame | None = None,
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents that have a ``toxic`` label (1 means toxic).

    ``spans`` optionally annotates the offending passages of toxic documents as ``(doc_id, start, end)``, using
    end-exclusive code point offsets. If given, every word that overlaps a span is tagged and no tags are inferred.
    Spans may overlap or repeat; null spans, empty spans and any part outside the text are ignored.

    Near-duplicates are removed to avoid overfitting to their incidental wording. Toxic documents with no tagged words
    are excluded from CRF training. If no word is tagged at all, a warning is issued and the model gives every text the
    same low score.
    """
    sample = labelled_sample(
        documents, labels, "toxic", config.max_documents, least_share=config.least_share
    )
    sample = sample if spans is None else _with_spans(sample, spans)
    sample = collect_texts(sample, config.max_bytes, config.text_bytes)
    texts = sample["text"].combine_chunks()
    texts = pa.concat_arrays([_plain(texts[chunk]) for chunk in iter_chunks(texts)])
    is_novel = _is_novel(texts)
    texts, sample = texts.filter(is_novel), sample.drop_columns("text").filter(is_novel)
    is_toxic = sample["label"].to_numpy() == 1

    words = Words.of(texts)
    keys = _feature_keys(words)
    if spans is None:
        is_cue = _select_cue_words(words, keys, is_toxic, config)
        tags = is_cue[words.codes] & is_toxic[words.owners]
    else:
        tags = _words_in_spans(texts, sample) & is_toxic[words.owners]
        is_cue = np.bincount(words.codes[tags], minlength=len(words.vocabulary)) > 0
    is_usable = ~is_toxic | (reduce_segments(tags, words.bounds) > 0)
    train_words = words.select(np.flatnonzero(is_usable))
    tags = tags[is_usable[words.owners]]
    known_keys = np.trim_zeros(distinct(keys[:, is_cue].ravel()))
    crf = fit_crf(
        train_words,
        _lookup_feature_indices(keys, known_keys),
        tags,
        config.steps,
        config.learning_rate,
        config.ridge,
        config.seed,
    )

    model = ToxicityModel(known_keys, crf, np.array([-4.0, 0.0, 0.0]))
    if not is_cue.any():
        warnings.warn(
            "the labels single out no word, so the toxicity model will flag nothing",
            stacklevel=2,
        )
        return model
    summaries = np.concatenate(
        [_summarize_marginals(*model.tag(texts[chunk])) for chunk in iter_chunks(texts)]
    )
    _, class_indices, class_counts = np.unique(
        sample["label"].to_numpy(), return_inverse=True, return_counts=True
    )
    weights = sample["class_rows"].to_numpy() / class_counts[class_indices]
    return ToxicityModel(
        known_keys,
        crf,
        fit_logistic(summaries, is_toxic, weights / weights.min(), ridge=0.1),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and toxic ``spans`` for each row.

    A span is a run of words that each have a toxic probability above 0.5, given as end-exclusive code point offsets.
    Scoring uses only the text, without truncation. Null texts and texts with no words score 0 and have no spans.
    Duplicate rows are preserved, empty input returns no rows, and other columns are ignored.
    """
    prediction = map_text_chunks(
        model.predict, f"score double, spans array<{_SPAN_TYPE}>", "text"
    )
    scored = documents.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    return scored.select(
        "doc_id", "score", (col("score") >= 0.5).cast("int").alias("predicted"), "spans"
    )


def _plain(texts: pa.Array) -> pa.Array:
    return normalize_characters(texts, "LMN")


def _with_spans(sample: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each sampled document's distinct ``spans``, clipped to its text. The column is null if it has none."""
    lengths = sample.select("doc_id", length("text").alias("length"))
    sample_spans = (
        spans.select("doc_id", "start", "end")
        .dropna()
        .join(broadcast(lengths), "doc_id")
    )
    start = greatest("start", lit(0)).cast("long")
    end = least("end", "length").cast("long")
    distinct_spans = collect_set(struct(start.alias("start"), end.alias("end"))).alias(
        "spans"
    )
    return sample.join(
        sample_spans.where(start < end).groupBy("doc_id").agg(distinct_spans),
        "doc_id",
        "left",
    )


def _compute_offsets(
    normalized_texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text start, word start and word end offsets within the space-joined texts."""
    edges = np.flatnonzero(
        np.diff(
            code_points(f" {' '.join(arrow_to_numpy(normalized_texts))} ") != ord(" ")
        )
    )
    return (
        sizes_to_offsets(pc.utf8_length(normalized_texts).to_numpy() + 1),
        edges[0::2],
        edges[1::2],
    )


def _words_in_spans(normalized_texts: pa.Array, sample: pa.Table) -> np.ndarray:
    """Return a mask of the words that overlap an annotated span in their text."""
    text_starts, word_starts, word_ends = _compute_offsets(normalized_texts)
    spans = sample["spans"].combine_chunks()
    doc_indices = pc.list_parent_indices(spans).to_numpy()
    excerpt_layout = [
        sample[name].to_numpy()[doc_indices] for name in ("stride", "width")
    ]
    starts, ends = (
        map_to_excerpt_offsets(spans.flatten().field(name).to_numpy(), *excerpt_layout)
        for name in ("start", "end")
    )
    start_indices = np.searchsorted(
        word_ends, text_starts[doc_indices] + starts, side="right"
    )
    stop_indices = np.searchsorted(word_starts, text_starts[doc_indices] + ends)
    opened, closed = (
        np.bincount(indices, minlength=len(word_starts) + 1)
        for indices in (start_indices, stop_indices)
    )
    return np.cumsum(opened - closed)[:-1] > 0


def _feature_keys(words: Words) -> np.ndarray:
    """Hash each distinct word and its proper prefixes and suffixes into a (slot, word) array; 0 marks no affix."""
    lengths = pc.utf8_length(words.vocabulary).to_numpy()
    points = code_points("".join(arrow_to_numpy(words.vocabulary)))
    offsets = sizes_to_offsets(lengths)
    slots = [words.hashes()]
    for seed, (side, edge, direction) in enumerate(
        [("beginning", offsets[:-1], 1), ("ending", offsets[1:] - 1, -1)]
    ):
        hashes = np.full(len(lengths), seed << 32, np.uint64)
        for affix_length in range(1, _AFFIX_LENGTHS[side].stop):
            hashes = (
                hashes + points.take(edge + direction * (affix_length - 1), mode="clip")
            ) * HASH_MULTIPLIER
            if affix_length in _AFFIX_LENGTHS[side]:
                slots.append(hashes * (lengths > affix_length))
    return np.stack(slots)


def _lookup_feature_indices(keys: np.ndarray, known_keys: np.ndarray) -> np.ndarray:
    """Return the 1-based index of each key in ``known_keys``, or 0 if it is unknown."""
    indices = pc.index_in(pa.array(keys.ravel()), pa.array(known_keys)).fill_null(-1)
    return indices.to_numpy().reshape(keys.shape) + 1


def _is_novel(normalized_texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts that have words and are not near-duplicates.

    A text is a near-duplicate if an earlier text has the same minimum or maximum five-word shingle hash.
    """
    min_max_hashes = []
    for chunk in iter_chunks(normalized_texts):
        words = Words.of(normalized_texts[chunk])
        starts, hashes = words.shingles(5)
        offsets = np.searchsorted(starts, words.bounds)
        min_max_hashes.append(
            [
                reduce_segments(hashes, offsets, operation)
                for operation in (np.minimum, np.maximum)
            ]
        )
    is_novel = np.ones(len(normalized_texts), bool)
    for signatures in np.concatenate(min_max_hashes, axis=1):
        _, first_indices, groups = np.unique(
            signatures, return_index=True, return_inverse=True
        )
        is_novel &= (first_indices[groups] == np.arange(len(groups))) & (
            signatures != 0
        )
    return is_novel


def _select_cue_words(
    words: Words, keys: np.ndarray, is_toxic: np.ndarray, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Return a mask of the distinct words that match a cue, selecting cues greedily while the best is significant.

    Each feature is tested against all toxic documents, and against those not yet covered by a cue, where fewer
    occurrences are needed to reach significance.
    """
    vocab_size = len(words.vocabulary)
    is_cue = np.zeros(vocab_size, bool)
    if is_toxic.all() or not is_toxic.any():
        return is_cue
    doc_indices, codes = np.divmod(
        distinct(words.owners * vocab_size + words.codes), vocab_size
    )
    clean_doc_freq = np.bincount(codes[~is_toxic[doc_indices]], minlength=vocab_size)
    doc_indices, codes = (
        doc_indices[is_toxic[doc_indices]],
        codes[is_toxic[doc_indices]],
    )
    features = _lookup_feature_indices(
        keys, np.trim_zeros(distinct(keys[:, distinct(codes)].ravel()))
    )
    num_features = features.max() + 1
    clean_counts = sum(
        np.bincount(slot, clean_doc_freq, num_features) for slot in features
    )
    min_toxic_counts = (
        clean_counts * config.min_cue_precision / (1 - config.min_cue_precision)
    )

    # Build one entry per occurrence of a candidate feature in a distinct word of a toxic document.
    occurrences = features[:, codes]
    is_candidate = np.bincount(
        occurrences.ravel(), minlength=num_features
    ) >= np.maximum(min_toxic_counts, 2)
    slots, entries = np.nonzero(is_candidate[occurrences] & (occurrences > 0))
    candidates, occurrences = np.unique(
        occurrences[slots, entries], return_inverse=True
    )
    clean_counts, min_toxic_counts = (
        clean_counts[candidates],
        min_toxic_counts[candidates],
    )

    def score_candidates(is_counted: np.ndarray) -> np.ndarray:
        toxic_counts = np.bincount(
            occurrences[is_counted[entries]], minlength=len(candidates)
        )
        base_rate = (is_counted.sum() + 1) / (
            is_counted.sum() + clean_doc_freq.sum() + 2
        )
        return _log_likelihood_ratio(toxic_counts, clean_counts, base_rate) * (
            toxic_counts >= min_toxic_counts
        )

    is_covered = np.zeros(len(is_toxic), bool)
    for _ in range(config.max_cues):
        is_untagged = ~is_cue[codes]
        scores = np.maximum(
            score_candidates(is_untagged), score_candidates(~is_covered[doc_indices])
        )
        if scores.max(initial=0) <= np.log(num_features):
            break
        is_cue |= (features == candidates[scores.argmax()]).any(axis=0)
        is_covered[doc_indices[is_cue[codes]]] = True
    return is_cue


def _log_likelihood_ratio(
    successes: np.ndarray, failures: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the binomial log-likelihood ratio of the observed rate to ``base_rate``; 0 unless the former is higher."""
    rate = np.clip(
        successes / np.maximum(successes + failures, 1), base_rate, 1 - 1e-12
    )
    return successes * np.log(rate / base_rate) + failures * np.log(
        (1 - rate) / (1 - base_rate)
    )


def _summarize_marginals(words: Words, marginals: np.ndarray) -> np.ndarray:
    """Return the maximum marginal and the log of a soft count of toxic words for each text.

    The count squares the marginals so that low probabilities do not accumulate in long texts.
    """
    max_marginals = reduce_segments(marginals, words.bounds, np.maximum)
    return np.column_stack(
        [max_marginals, np.log1p(reduce_segments(marginals**2, words.bounds))]
    )


def _extract_toxic_spans(
    normalized_texts: pa.Array, words: Words, marginals: np.ndarray
) -> pa.ListArray:
    """Return each text's spans of consecutive likely toxic words, with the maximum marginal of each span."""
    flagged = np.flatnonzero(marginals > 0.5)
    doc_indices = np.searchsorted(words.bounds, flagged, side="right") - 1
    is_span_start = (np.diff(flagged, prepend=-2) > 1) | (
        np.diff(doc_indices, prepend=-1) > 0
    )
    span_offsets = np.append(np.flatnonzero(is_span_start), len(flagged))
    doc_indices = doc_indices[is_span_start]

    # Compute word offsets only for the texts that contain a span.
    flagged_docs, inverse = np.unique(doc_indices, return_inverse=True)
    text_starts, word_starts, word_ends = _compute_offsets(
        normalized_texts.take(flagged_docs)
    )
    shift = (
        sizes_to_offsets(words.counts[flagged_docs])[inverse]
        - words.bounds[doc_indices]
    )
    starts = word_starts[flagged[is_span_start] + shift] - text_starts[inverse]
    ends = word_ends[flagged[span_offsets[1:] - 1] + shift] - text_starts[inverse]

    max_marginals = reduce_segments(marginals[flagged], span_offsets, np.maximum)
    spans = pa.StructArray.from_arrays(
        [starts, ends, max_marginals], ["start", "end", "probability"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(doc_indices, np.arange(len(words.bounds))).astype(np.int32),
        spans,
    )
