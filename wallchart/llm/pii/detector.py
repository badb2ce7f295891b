"""Detect PII in documents by combining rule-based ("certain") spans with candidates accepted by boosted trees.

Model scores are calibrated on held-out examples, and each PII kind has its own threshold. The detector consists of a
few dozen small trees and is broadcast; the corpus is read once and never shuffled.
"""

from collections.abc import Iterable
from functools import cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from wallchart.llm.batches import add_computed_columns, share
from wallchart.llm.columns import sanitize_text, unique_column_name
from wallchart.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from wallchart.llm.pii.examples import generate_synthetic_examples
from wallchart.llm.pii.features import (
    extract_features,
    extract_text_features,
    concat_texts,
)
from wallchart.llm.pii.spans import (
    KINDS,
    Span,
    find_candidate_spans,
    certain_spans,
    sort_spans,
    find_numeric_candidates,
    find_text_candidates,
)
from wallchart.llm.ragged import Ragged, deduplicate_strings

Example = tuple[str, list[Span]]

_CANDIDATE_BATCH_SIZE = 4096
# Sorted by distance from 0.5, so ties go to the most neutral threshold.
_THRESHOLDS = sorted(np.arange(2, 19) / 20, key=lambda threshold: abs(threshold - 0.5))


def _build_labelled_candidates(
    examples: list[Example],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and kind of every candidate. Only exact matches on offsets and kind are positive."""
    candidates = [
        (text, span, span in true_spans)
        for text, true_spans in examples
        for span in find_candidate_spans(text)
    ]
    if not candidates:
        raise ValueError("The examples hold too few candidates to learn from.")
    texts, spans, labels = zip(*candidates)
    return (
        extract_features(list(zip(texts, spans))),
        np.array(labels),
        np.array([span.kind for span in spans]),
    )


class Detector:
    """A boosted-tree PII detector, trained on three quarters of the examples and calibrated on the rest.

    Each kind's threshold minimizes the weighted error on the calibration set, where a false negative costs
    ``false_negative_cost`` times as much as a false positive.
    """

    def __init__(self, examples: Iterable[Example], false_negative_cost: float = 2.0):
        examples = list(examples)
        feature_matrix, labels, _ = _build_labelled_candidates(
            [example for i, example in enumerate(examples) if i % 4]
        )
        self._trees = fit_trees(feature_matrix, labels)
        feature_matrix, labels, kinds = _build_labelled_candidates(examples[::4])
        self._slope, self._intercept = fit_calibration(
            self._trees.margins(feature_matrix), labels
        )
        probs = self.probabilities(feature_matrix)
        costs = np.where(labels, false_negative_cost, 1)
        self.thresholds = {}
        for kind in KINDS:
            errors = [
                costs[(kinds == kind) & ((probs >= threshold) != labels)].sum()
                for threshold in _THRESHOLDS
            ]
            self.thresholds[kind] = _THRESHOLDS[np.argmin(errors)]

    def probabilities(self, feature_matrix: np.ndarray) -> np.ndarray:
        """The calibrated probability that each described candidate is personal data. Equal rows are scored once."""
        distinct, inverse = deduplicate_strings(
            Ragged(
                feature_matrix.ravel(),
                np.arange(len(feature_matrix) + 1) * feature_matrix.shape[1],
            )
        )
        margins = self._trees.margins(
            distinct.values.view(feature_matrix.dtype).reshape(
                -1, feature_matrix.shape[1]
            )
        )
        return sigmoid(self._slope * margins + self._intercept)[inverse]

    def detect(self, texts: list[str]) -> list[dict[Span, float | None]]:
        """Return each text's sorted spans, mapped to the model's probability or to None for rule-based spans."""
        accepted: list[dict[Span, float]] = [{} for _ in texts]
        combined_text, offsets = concat_texts(texts)
        text_candidates = (
            (KINDS.index(kind), offset + start, offset + end)
            for text, offset in zip(texts, offsets.tolist())
            for kind, start, end in sort_spans(find_text_candidates(text))
        )
        batches = (
            np.array(batch).T
            for batch in batched(text_candidates, _CANDIDATE_BATCH_SIZE)
        )
        thresholds = np.array([self.thresholds[kind] for kind in KINDS])
        for candidates in (
            candidates
            for candidates in chain(batches, find_numeric_candidates(combined_text))
            if candidates.size
        ):
            probs = self.probabilities(extract_text_features(combined_text, candidates))
            is_accepted = probs >= thresholds[candidates[0]]
            for (kind, start, end), prob in zip(
                candidates.T[is_accepted].tolist(), probs[is_accepted].tolist()
            ):
                row = np.searchsorted(offsets, start, "right") - 1
                accepted[row][
                    Span(
                        KINDS[kind], start - int(offsets[row]), end - int(offsets[row])
                    )
                ] = prob
        return list(map(_resolve_overlaps, texts, accepted))


def _resolve_overlaps(
    text: str, accepted: dict[Span, float]
) -> dict[Span, float | None]:
    """Return the rule-based spans plus non-overlapping candidates, selected greedily by probability.

    Candidates that rule-based spans already fully cover are omitted.
    """
    selected: dict[Span, float | None] = dict.fromkeys(certain_spans(text))
    rule_mask = bytearray(len(text))
    candidate_mask = bytearray(len(text))
    for _, start, end in selected:
        rule_mask[start:end] = b"\1" * (end - start)
    for span in sorted(
        accepted, key=lambda span: (-accepted[span], span.start - span.end, span)
    ):
        if 1 not in candidate_mask[span.start : span.end]:
            candidate_mask[span.start : span.end] = b"\1" * (span.end - span.start)
            if 0 in rule_mask[span.start : span.end]:
                selected[span] = accepted[span]
    return {span: selected[span] for span in sort_spans(selected)}


@cache
def default_detector(n_examples: int = 6000) -> Detector:
    """Return a detector trained on synthetic examples of common formats, for use on unlabelled corpora."""
    return Detector(generate_synthetic_examples(n_examples))


def train_detector(labelled_docs: DataFrame, max_rows: int = 20_000) -> Detector:
    """Train on up to ``max_rows`` rows of ``text`` and true ``spans`` (``kind, start, end``), sampled by hash."""
    sample = (
        labelled_docs.where("text IS NOT NULL AND spans IS NOT NULL")
        .orderBy(xxhash64("text"))
        .limit(max_rows)
    )
    return Detector(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample.select("text", "spans").collect()
    )


def redact(text: str, spans: Iterable[Span]) -> str:
    """Replace sorted spans with placeholders such as ``[EMAIL]``. Overlapping spans merge under the first's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def find_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text"
) -> DataFrame:
    """Add a ``spans`` column of ``kind, start, end, certain, probability`` structs.

    Offsets are in code points. Rule-based spans have ``certain`` set and a null ``probability``. Spans are sorted by
    start, then kind, and may overlap. Null or empty texts have no spans, and texts are never truncated. Probability
    ties between overlapping candidates go to the longer span. Duplicate rows get the same spans, an existing ``spans``
    column is overwritten, and empty input produces empty output.
    """
    broadcast_detector = share(docs.sparkSession, detector)

    def detect_batch(texts: pa.Array) -> list:
        detections = broadcast_detector.value.detect(texts.to_pylist())
        return [
            [
                [(*span, prob is None, prob) for span, prob in spans.items()]
                for spans in detections
            ]
        ]

    schema = "spans array<struct<kind: string, start: int, end: int, certain: boolean, probability: double>>"
    return add_computed_columns(docs, sanitize_text(text), detect_batch, schema)


def redact_personal_data(
    docs: DataFrame, detector: Detector, text: str = "text"
) -> DataFrame:
    """Redact PII in the ``text`` column, keeping all rows and columns. Nulls and texts without PII are unchanged."""
    broadcast_detector = share(docs.sparkSession, detector)
    redacted_col = unique_column_name(docs, "redacted")

    def redact_batch(batch: pa.Array) -> list:
        texts = batch.to_pylist()
        return [
            [
                redact(text, spans) if spans else None
                for text, spans in zip(texts, broadcast_detector.value.detect(texts))
            ]
        ]

    redacted_docs = add_computed_columns(
        docs, sanitize_text(text), redact_batch, f"{redacted_col} string"
    )
    return redacted_docs.withColumn(text, coalesce(redacted_col, text)).drop(
        redacted_col
    )
