"""PII detection with weak supervision, using only DataFrame functions.

Detectors generate candidate spans, and regex, gazetteer and context labelers vote on them. The
corpus-wide counts of each vote pattern are used to estimate each labeler's accuracy per PII kind
and to train the final classifier. A document's spans stay in its row throughout, so only those
counts are shuffled.
"""

import operator
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_position,
    col,
    concat,
    exists,
    exp,
    flatten,
    get,
    greatest,
    inline,
    left,
    length,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from cartlake.llm.expressions import let, running
from cartlake.llm.pii_labelers import DETECTORS, TRIGGERS, SpanDetector, features, votes
from cartlake.llm.weak_labels import VoteModel, fit_vote_model
from cartlake.sources.storage import materialize

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

_CONTEXT_CHARS = 48


def _extract_candidates(text: Column, detector: SpanDetector) -> Column:
    """Return one detector's candidate spans with their votes, or null if nothing matches."""

    def build_candidate(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        is_valid = (
            detector.valid(value) if detector.valid else lit(None).cast("boolean")
        )
        candidate = struct(
            lit(detector.kind).alias("kind"),
            (end - length(value)).alias("start"),
            end.alias("end"),
            (is_valid if detector.base else lit(False)).alias("is_base"),
            votes(detector, value, is_valid, before, after).alias("votes"),
            features(value, before).alias("features"),
        )
        return (
            when(detector.plausible(value), candidate)
            if detector.plausible
            else candidate
        )

    def locate_candidates(matches: Column, gaps: Column) -> Column:
        # Gaps and matches alternate, so the cumulative sum of their lengths gives the end offsets.
        strides = transform(matches, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            running(strides, operator.add),
            lambda end, i: let(
                right(gaps[i], lit(_CONTEXT_CHARS)),
                lambda before: build_candidate(
                    matches[i], end, before, left(gaps[i + 1], lit(2))
                ),
            ),
        )

    def extract_if_matched(matches: Column) -> Column:
        candidates = let(
            split(text, detector.pattern), lambda gaps: locate_candidates(matches, gaps)
        )
        return when(size(matches) > 0, array_compact(candidates))

    return let(regexp_extract_all(text, lit(detector.pattern), 0), extract_if_matched)


def propose_spans(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``candidates`` that at least one labeler voted on."""
    text = col("text").cast("string")
    triggers = [predicate(text).alias(name) for name, predicate in TRIGGERS.items()]
    candidates = [
        when(col(detector.trigger), _extract_candidates(text, detector))
        for detector in DETECTORS
    ]
    voted_candidates = F.filter(
        flatten(array_compact(array(*candidates))),
        lambda candidate: exists(candidate.votes, lambda vote: vote != 0),
    )
    return documents.select("doc_id", "text", *triggers).select(
        "doc_id", voted_candidates.alias("candidates")
    )


def fit_span_models(candidates_df: DataFrame) -> dict[str, VoteModel]:
    """Fit a vote model for each PII kind that has candidates, using all of its candidates.

    Only counts are collected to the driver, at most 2 * 3**labelers * 2**features per kind.
    """
    pattern_counts = (
        candidates_df.select(inline("candidates"))
        .groupBy("kind", "votes", "features", "is_base")
        .count()
        .collect()
    )
    models = {}
    for kind in KINDS:
        if kind_patterns := sorted(
            row[1:] for row in pattern_counts if row.kind == kind
        ):
            models[kind] = fit_vote_model(*map(np.array, zip(*kind_patterns)))
    return models


def _predict_probability(candidate: Column, models: Mapping[str, VoteModel]) -> Column:
    weights = lit(None).cast("array<double>")
    for kind, model in models.items():
        weights = when(candidate.kind == kind, lit(model.weights)).otherwise(weights)
    inputs = concat(candidate.votes, candidate.features, lit([1]))
    terms = zip_with(inputs, weights, lambda value, weight: value * weight)
    return 1 / (1 + exp(-aggregate(terms, lit(0.0), lambda acc, term: acc + term)))


def _sort_spans(
    spans: Column, sort_keys: Callable[[Column], Sequence[Column]]
) -> Column:
    keyed_spans = transform(
        spans, lambda span: struct(array(*sort_keys(span)), span.alias("span"))
    )
    return sort_array(keyed_spans).span


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span. Base spans are always kept."""

    def filter_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda span, i: span.is_base
            | (span.end > zeroifnull(get(max_ends, i - 1))),
        )

    return let(
        _sort_spans(
            spans, lambda span: (span.start, -span.end, -span.is_base.cast("int"))
        ),
        lambda ordered: let(
            running(ordered.end, greatest),
            lambda max_ends: filter_nested(ordered, max_ends),
        ),
    )


def classify_spans(
    candidates_df: DataFrame, models: Mapping[str, VoteModel], threshold: float = 0.5
) -> DataFrame:
    """Return each row's ``doc_id`` and accepted ``spans``. Kinds with no model keep only base spans."""

    def classify_candidate(candidate: Column) -> Column:
        def build_span_if_accepted(probability: Column) -> Column:
            is_likely = array_contains(candidate.votes, 1) & (probability > threshold)
            fields = [
                candidate[name].alias(name)
                for name in ("kind", "start", "end", "is_base")
            ]
            span = struct(*fields, probability.alias("probability"))
            return when(candidate.is_base | is_likely, span)

        return let(_predict_probability(candidate, models), build_span_if_accepted)

    spans = _drop_nested_spans(
        array_compact(transform("candidates", classify_candidate))
    )
    sorted_spans = _sort_spans(
        spans, lambda span: (array_position(lit(list(KINDS)), span.kind), span.start)
    )
    return candidates_df.select("doc_id", sorted_spans.alias("spans"))


def find_personal_data(documents: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by kind (``KINDS`` order), then start.

    Each span has ``kind``, ``start`` and ``end`` (zero-based code point offsets, end exclusive),
    ``is_base`` and ``probability``. Base spans are well-formed email and IP addresses, card numbers
    that pass the Luhn check and international phone numbers; they are always reported. Any other
    span needs at least one positive vote and a probability above ``threshold``, and must not be
    contained in another span.

    Null and empty texts have no spans. Each row is scanned independently, regardless of its id, and
    duplicate rows each contribute to the labeler accuracy estimates.
    """
    candidates_df = materialize(propose_spans(documents))
    return classify_spans(candidates_df, fit_span_models(candidates_df), threshold)
