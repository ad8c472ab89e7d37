"""Detect PII with weak supervision, without hand-labelled spans.

A single pass over the texts extracts candidate spans and applies the labeling functions. For each
kind, a label model estimates every labeler's reliability from all the votes. Its posteriors train
a span classifier that also uses the span's shape and context words, so it can generalise beyond
the labelers (data programming; Ratner et al., 2016).
"""

from __future__ import annotations

import re
import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    concat,
    concat_ws,
    expr,
    format_string,
    greatest,
    inline,
    struct,
    substr,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from footfall.llm.corpus import select_texts
from footfall.llm.label_model import LabelModel
from footfall.llm.learning import minimise_with_adam, sigmoid, stratified_sample
from footfall.llm.pii_candidates import KINDS, Candidate, find_candidates
from footfall.llm.pii_labelers import LABELERS, extract_words
from footfall.llm.ragged import Batches, Ragged, split_batches
from footfall.plans.bounded import collect_bounded
from footfall.plans.lineage import materialize

SAMPLE_SPANS = 50_000

_CHUNK_BYTES = 2 << 20
_NUM_FEATURES = 1 << 16
_L2_PENALTY = 1.0
_MAX_PATTERNS = len(KINDS) * 3 ** len(LABELERS)

_SPAN_FIELDS = [
    ("kind", pa.string()),
    ("start", pa.int64()),
    ("end", pa.int64()),
    ("base", pa.bool_()),
]
_EVIDENCE_FIELDS = [("votes", pa.list_(pa.int8())), ("features", pa.list_(pa.int32()))]
_VOTED_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "spans": pa.list_(pa.struct(_SPAN_FIELDS + _EVIDENCE_FIELDS)),
    }
)
_DETECTED_SPANS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "spans": pa.list_(pa.struct([*_SPAN_FIELDS, ("probability", pa.float64())])),
    }
)


def find_personal_data(
    docs_df: DataFrame, min_probability: float = 0.5, sample_spans: int = SAMPLE_SPANS
) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted by start and then in ``KINDS`` order.

    Each span has a ``kind``, ``start`` and ``end`` (zero-based code points, end exclusive), ``base``
    and the classifier's ``probability``. Base spans are well-formed emails, IPv4 addresses, card
    numbers and international phone numbers, and are always reported. Any other candidate is included
    if its probability exceeds ``min_probability`` and no base or longer span overlaps it.
    Labeler reliability is estimated from all candidates. The classifier trains on a sample of up to
    ``sample_spans``, stratified evenly by kind and vote pattern, but with at least one per stratum.

    Returns one row per input row, including rows with null or duplicate ids. Null and empty texts
    have no spans. Texts are never truncated, and other columns are ignored.
    """
    candidates_df = materialize(vote_on_spans(docs_df), "candidates")
    spans_df = candidates_df.select("doc_id", inline("spans"))
    sample = stratified_sample(spans_df, ["kind", "votes"], sample_spans, _MAX_PATTERNS)
    weights = _train_classifier(sample, fit_labelers(spans_df))
    classify = partial(
        _classify_spans, weights=weights, min_probability=min_probability
    )
    return candidates_df.mapInArrow(classify, from_arrow_schema(_DETECTED_SPANS_SCHEMA))


def vote_on_spans(docs_df: DataFrame) -> DataFrame:
    """Return each row's candidate ``spans`` with labeler ``votes`` and hashed ``features``."""
    return select_texts(docs_df).mapInArrow(
        _apply_labelers, from_arrow_schema(_VOTED_SPANS_SCHEMA)
    )


def fit_labelers(spans_df: DataFrame) -> dict[str, LabelModel]:
    """Fit one label model per kind from the ``kind`` and ``votes`` columns."""
    pattern_counts = spans_df.groupBy("kind", "votes").count()
    pattern_counts = sorted(collect_bounded(pattern_counts, _MAX_PATTERNS))
    models = {}
    for kind in {row.kind for row in pattern_counts}:
        votes, counts = zip(*(row[1:] for row in pattern_counts if row.kind == kind))
        models[kind] = LabelModel.fit(np.array(votes), np.array(counts))
    return models


def redact(text: Column, spans: Column) -> Column:
    """Replace each detected span in ``text`` with a placeholder for its kind, such as ``[email]``."""

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substr(
            text, (acc.at + 1).cast("int"), (span.start - acc.at).cast("int")
        )
        placeholder = when(span.start >= acc.at, format_string("[%s]", span.kind))
        redacted = concat_ws("", acc.done, preceding_text, placeholder)
        return struct(redacted.alias("done"), greatest(acc.at, span.end).alias("at"))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.done, substr(text, (acc.at + 1).cast("int")))

    return aggregate(
        spans, expr("struct('' AS done, 0L AS at)"), redact_span, append_remainder
    )


def _apply_labelers(batches: Batches) -> Batches:
    for chunk in split_batches(batches, "text", _CHUNK_BYTES):
        spans = [
            list(map(_extract_evidence, candidates))
            for candidates in find_candidates(chunk["text"])
        ]
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "spans": spans}, _VOTED_SPANS_SCHEMA
        )


def _extract_evidence(span: Candidate) -> tuple:
    votes = [labeler(span) for labeler in LABELERS]
    shape = span.value
    for pattern, replacement in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "0")):
        shape = re.sub(pattern, replacement, shape)
    feature_names = [
        "any",
        f"shape {shape}",
        f"length {len(span.value).bit_length()}",
        *(f"before {word}" for word in extract_words(span.before)[-2:]),
        *(f"after {word}" for word in extract_words(span.after)[:2]),
        *(
            f"vote {labeler_idx} {vote}"
            for labeler_idx, vote in enumerate(votes)
            if vote
        ),
    ]
    features = [
        zlib.crc32(f"{span.kind} {name}".encode()) % _NUM_FEATURES
        for name in feature_names
    ]
    return span.kind, span.start, span.end, span.base, votes, features


def _train_classifier(sample: pa.Table, models: dict[str, LabelModel]) -> np.ndarray:
    """Train a logistic regression model, using the label models' posteriors as soft labels."""
    features = Ragged.of_lists(sample["features"].combine_chunks())
    votes = Ragged.of_lists(sample["votes"].combine_chunks()).values.reshape(
        -1, len(LABELERS)
    )
    kinds = sample["kind"].to_numpy()
    labels = np.zeros(len(sample))
    for kind, model in models.items():
        labels[kinds == kind] = model.posterior(votes[kinds == kind])

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = np.repeat(
            _predict_probabilities(features, weights) - labels, features.lengths
        )
        return (
            np.bincount(features.values, errors, _NUM_FEATURES) + _L2_PENALTY * weights
        )

    return minimise_with_adam(
        compute_gradient, np.zeros(_NUM_FEATURES), steps=200, rate=0.1
    )


def _predict_probabilities(features: Ragged, weights: np.ndarray) -> np.ndarray:
    return sigmoid(
        np.bincount(features.row_numbers(), weights[features.values], len(features))
    )


def _classify_spans(
    batches: Batches, weights: np.ndarray, min_probability: float
) -> Batches:
    for batch in batches:
        flat_spans = batch["spans"].flatten()
        probabilities = _predict_probabilities(
            Ragged.of_lists(flat_spans.field("features")), weights
        )
        scored_spans = zip(
            *(flat_spans.field(name).to_pylist() for name, _ in _SPAN_FIELDS),
            probabilities.tolist(),
        )
        span_counts = batch["spans"].value_lengths().to_pylist()
        spans = [
            _select_spans([next(scored_spans) for _ in range(n)], min_probability)
            for n in span_counts
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": spans}, _DETECTED_SPANS_SCHEMA
        )


def _select_spans(spans: list[tuple], min_probability: float) -> list[tuple]:
    selected, covered_positions = [], set()
    for span in sorted(spans, key=lambda s: (s[3], s[2] - s[1]), reverse=True):
        _, start, end, is_base, probability = span
        if is_base or (
            probability > min_probability
            and covered_positions.isdisjoint(range(start, end))
        ):
            selected.append(span)
            covered_positions.update(range(start, end))
    return sorted(selected, key=lambda span: (span[1], KINDS.index(span[0])))
