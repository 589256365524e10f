"""PII detection and redaction with weak supervision (Dawid and Skene, 1979), using only DataFrame functions.

No labelled data is required. Three labelers vote on every candidate span in the corpus, and Spark counts each vote
pattern. Expectation-maximization estimates labeler reliability from these counts, and the resulting posteriors train a
logistic span classifier that also uses shape features. Inference is a single column expression over the text, so it
needs no shuffle and also works on streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import groupby, product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    array_position,
    array_prepend,
    col,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    format_string,
    inline,
    left,
    length,
    lit,
    map_from_arrays,
    octet_length,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zip_with,
)

from tickloom.llm.calibration import fit_logistic, sigmoid
from tickloom.llm.expressions import let, offsets, clean_text
from tickloom.llm.pii_labelers import BASE_KINDS, KINDS, Kind

# Prior reliability of each labeler, and the strength of the prior as a pseudo-count of votes.
PRIOR_RELIABILITY = {"regex": 0.9, "gazetteer": 0.7, "context": 0.85}
_PRIOR_VOTES = 50

# Kind assigned to a base-kind match that fails validation but is accepted by the classifier, e.g. a mistyped card number.
UNCHECKED_KIND = "number"

_SHAPE_FEATURES = ("is_long", "has_separators", "follows_label", "is_embedded")
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class PiiModel:
    """Estimated labeler reliabilities and classifier coefficients (intercept, vote weights, shape weights) per kind."""

    reliabilities: Mapping[str, Mapping[str, float]]
    coefficients: Mapping[str, list[float]]

    def spans(self, text: Column | str = "text") -> Column:
        """Return the PII spans in a text as ``array<struct<kind, start, end, is_base>>``, ordered by kind, then start.

        Offsets are in code points and the end is exclusive. Base spans are always included. Spans of different kinds
        may overlap. Null or empty text yields no spans.
        """
        kinds = [*self.coefficients, UNCHECKED_KIND]
        coefficients = map_from_arrays(
            lit(list(self.coefficients)), lit(list(self.coefficients.values()))
        )

        def is_accepted(candidate: Column) -> Column:
            terms = zip_with(
                array_prepend(candidate["features"], 1),
                coefficients[candidate["kind"]],
                lambda x, w: x * w,
            )
            has_positive_vote = array_contains(
                F.slice(candidate["features"], 1, len(PRIOR_RELIABILITY)), 1
            )
            return candidate["is_base"] | has_positive_vote & (
                aggregate(terms, lit(0.0), lambda acc, x: acc + x) > 0
            )

        def to_ranked_span(candidate: Column) -> Column:
            is_unchecked = candidate["kind"].isin(*BASE_KINDS) & ~candidate["is_base"]
            kind = when(is_unchecked, UNCHECKED_KIND).otherwise(candidate["kind"])
            span = candidate.withField("kind", kind).dropFields("features")
            return struct(
                array_position(lit(kinds), kind).alias("rank"), span.alias("span")
            )

        return sort_array(
            transform(F.filter(_find_candidates(text), is_accepted), to_ranked_span)
        )["span"]


def fit_pii_model(documents: DataFrame) -> PiiModel:
    """Fit the model on the labeler votes for all candidate spans. Kinds with no candidates keep the prior reliabilities.

    Only counts per kind and feature pattern are collected to the driver, at most 432 rows per kind.
    """
    pattern_counts = (
        documents.select(inline(_find_candidates("text")))
        .groupBy("kind", "features")
        .count()
        .collect()
    )
    n_labelers = len(PRIOR_RELIABILITY)
    # Give every vote pattern a small pseudo-count so the classifier follows the label model where data is sparse.
    vote_patterns = np.array(
        [
            (*votes, *[0] * len(_SHAPE_FEATURES))
            for votes in product((-1, 0, 1), repeat=n_labelers)
        ]
    )
    reliabilities, coefficients = {}, {}
    for kind in KINDS:
        observed = sorted(
            [*row["features"], row["count"]]
            for row in pattern_counts
            if row["kind"] == kind.name
        )
        observed = np.array(observed, float).reshape(
            -1, n_labelers + len(_SHAPE_FEATURES) + 1
        )
        reliability = estimate_reliabilities(observed[:, :n_labelers], observed[:, -1])
        features = np.concatenate([observed[:, :-1], vote_patterns])
        posteriors = _posteriors(features[:, :n_labelers], reliability)
        counts = np.concatenate([observed[:, -1], np.full(len(vote_patterns), 5)])
        reliabilities[kind.name] = dict(zip(PRIOR_RELIABILITY, reliability.tolist()))
        coefficients[kind.name] = fit_logistic(
            features, posteriors, counts, ridge=1.0
        ).tolist()
    return PiiModel(reliabilities, coefficients)


def estimate_reliabilities(
    votes: np.ndarray, counts: np.ndarray, iterations: int = 200
) -> np.ndarray:
    """Estimate each labeler's accuracy on non-abstaining votes with EM, weighting the rows of ``votes`` by ``counts``."""
    prior = np.array(list(PRIOR_RELIABILITY.values()))
    reliability = prior
    for _ in range(iterations):
        pii_probability = _posteriors(votes, reliability)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probability + (votes < 0) * (1 - pii_probability)
        )
        reliability = np.clip(
            (expected_correct + _PRIOR_VOTES * prior)
            / (counts @ (votes != 0) + _PRIOR_VOTES),
            0.51,
            0.999,
        )
    return reliability


def find_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` for each input row. Null or empty text yields no spans.

    Text is never truncated. Duplicate rows are preserved, empty input yields no rows, and other columns are ignored.
    """
    return documents.select("doc_id", model.spans().alias("spans"))


def redact_pii(documents: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. All rows and columns are preserved, and text that is
    null or contains no PII is unchanged.
    """
    text = col("text")
    redacted = let(
        model.spans(),
        lambda spans: when(size(spans) == 0, text).otherwise(
            _redact_spans(text, spans)
        ),
    )
    return documents.withColumn("text", redacted)


def _posteriors(votes: np.ndarray, reliability: np.ndarray) -> np.ndarray:
    return sigmoid(votes @ np.log(reliability / (1 - reliability)))


def _find_candidates(text: Column | str) -> Column:
    """Return the candidate spans of every kind as ``array<struct<kind, start, end, is_base, features>>``."""

    def search(cleaned_text: Column) -> Column:
        matches = [
            when(
                cleaned_text.rlike(trigger),
                concat(*(_find_matches(cleaned_text, kind) for kind in kinds)),
            )
            for trigger, kinds in groupby(KINDS, lambda kind: kind.trigger)
        ]
        return flatten(array_compact(array(*matches)))

    return let(clean_text(text), search)


def _find_matches(text: Column, kind: Kind) -> Column:
    """Return the candidates of one kind, deriving offsets from the lengths of the matches and the gaps between them."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))

        def build_candidates(ends: Column) -> Column:
            return transform(
                values,
                lambda value, i: _build_candidate(
                    kind, value, ends[i + 1], gaps[i], gaps[i + 1]
                ),
            )

        return let(offsets(lengths), build_candidates)

    def split_and_locate(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, kind.pattern)),
            lambda gaps: locate_matches(values, gaps),
        )

    return let(regexp_extract_all(text, lit(kind.pattern), 0), split_and_locate)


def _build_candidate(
    kind: Kind, value: Column, end: Column, gap_before: Column, gap_after: Column
) -> Column:
    def build_struct(left_context: Column, regex_vote: Column) -> Column:
        shape_features = {
            "is_long": length(value) >= 16,
            "has_separators": value.rlike("[ .()-]"),
            "follows_label": left_context.rlike("[:=][ \"']*$"),
            "is_embedded": concat(
                right(left_context, lit(1)), left(gap_after, lit(1))
            ).rlike(r"[\p{L}/]"),
        }
        votes = [regex_vote, kind.gazetteer(value), kind.context(left_context)]
        return struct(
            lit(kind.name).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (lit(kind.is_base) & (regex_vote == 1)).alias("is_base"),
            array(
                *votes, *(shape_features[name].cast("int") for name in _SHAPE_FEATURES)
            ).alias("features"),
        )

    shared_inputs = struct(
        right(gap_before, lit(_CONTEXT_CHARS)).alias("before"),
        kind.regex(value).alias("form"),
    )
    return let(
        shared_inputs, lambda inputs: build_struct(inputs["before"], inputs["form"])
    )


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders, merging overlaps.

    With starts and ends sorted independently, a segment is free of PII exactly when the next start is at or after the
    previous end.
    """
    starts = sort_array(
        transform(spans, lambda span: struct(span["start"], -span["end"], span["kind"]))
    )
    # UTF-32 is fixed-width, so a segment can be sliced by offset without scanning from the start of the text.
    utf32_bytes = encode(clean_text(text), "UTF-32")
    ends = array_prepend(sort_array(spans["end"]), 0)

    def build_redacted_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
            with_bom = concat(
                unhex(lit("0000FEFF")),
                substring(inputs["wide"], 4 * start + 1, 4 * (end - start)),
            )
            return decode(with_bom, "UTF-32")

        def format_segment(span: Column, i: Column) -> Column:
            prev_end, start = inputs["ends"][i], span["start"]
            return when(
                start >= prev_end,
                format_string("%s[%S]", slice_text(prev_end, start), span["kind"]),
            )

        trailing_text = slice_text(element_at(inputs["ends"], -1), octet_length(text))
        return concat(
            array_join(transform(inputs["starts"], format_segment), ""), trailing_text
        )

    return let(
        struct(starts.alias("starts"), ends.alias("ends"), utf32_bytes.alias("wide")),
        build_redacted_text,
    )
