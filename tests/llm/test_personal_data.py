"""Test rule-based PII spans against reference regexes and the boosted trees on held-out data.

Every address, number and credential in this file is made up for the tests.
"""

import hashlib
import random
import re
import time
from itertools import combinations_with_replacement

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
)
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from wallchart.llm.pii.detector import (
    default_detector,
    find_personal_data,
    redact,
    redact_personal_data,
    train_detector,
)
from wallchart.llm.pii.examples import generate_synthetic_examples
from wallchart.llm.pii.features import extract_features
from wallchart.llm.pii.spans import (
    Span,
    find_candidate_spans,
    certain_spans,
    find_text_candidates,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def is_valid(kind, value):
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        luhn = sum(
            sum(map(int, str(digit * (1 + i % 2))))
            for i, digit in enumerate(reversed(digits))
        )
        return (
            kind == "email"
            or (kind == "ip" and max(map(int, value.split("."))) <= 255)
            or (kind == "card" and 14 <= len(digits) <= 19 and luhn % 10 == 0)
            or (kind == "phone" and 10 <= len(digits) <= 15)
        )

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda s: s[1],
    )


def test_certain_spans_match_reference_patterns():
    rng = random.Random(0)
    fragments = [
        *"@.+- ()_%aé😀\n",
        "b.c",
        "x@y.z",
        "1",
        "255",
        "256",
        "007",
        ".1.2.3",
        "4111 1111",
        "1111 1111",
        "+49",
        "٣",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 16))) for _ in range(20_000)
    ]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == set(REFERENCE_PATTERNS)
    assert list(map(certain_spans, texts)) == expected


def reference_number_candidates(text):
    """Yield numeric candidate spans by checking every pair of start and end digit groups."""
    for first, last in combinations_with_replacement(re.finditer("[0-9]+", text), 2):
        start, end = first.start(), last.end()
        if re.fullmatch(r"[0-9]+([ ()./-]{1,3}[0-9]+){0,6}", text[start:end]):
            groups = re.findall("[0-9]+", text[start:end])
            num_digits = len("".join(groups))
            is_candidate = {
                Span("ip", start, end): len(groups) == 4 and num_digits <= 12,
                Span("card", start, end): 13 <= num_digits <= 19,
                Span("phone", start - text[:start].endswith(("+", "(")), end): 7
                <= num_digits
                <= 15,
                Span("ssn", start, end): num_digits == 9,
            }
            yield from filter(is_candidate.get, is_candidate)


def reference_added_spans(text, detector):
    """Score candidates individually, then greedily select the most probable and discard any that overlap it."""
    candidates = {*reference_number_candidates(text), *find_text_candidates(text)}
    probs = {
        span: detector.probabilities(extract_features([(text, span)]))[0]
        for span in candidates
    }
    remaining = [
        span for span in candidates if probs[span] >= detector.thresholds[span.kind]
    ]
    certain_offsets = {
        offset for _, start, end in plain_spans(text) for offset in range(start, end)
    }
    while remaining:
        best = min(
            remaining, key=lambda span: (-probs[span], span.start - span.end, span)
        )
        remaining = [
            span
            for span in remaining
            if span.end <= best.start or best.end <= span.start
        ]
        if not certain_offsets.issuperset(range(best.start, best.end)):
            yield best, probs[best]


def test_model_spans_match_brute_force_reference():
    rng = random.Random(4)
    detector = default_detector()
    fragments = [
        *" -./(+é",
        ") ",
        "call ",
        "SSN ",
        "card ",
        "password=",
        "415",
        "555-0134",
        "54",
        "4111 1111",
        "9f1c2e7ab0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 14))) for _ in range(300)]
    texts += [text for text, _ in generate_synthetic_examples(100, seed=6)]
    model_spans = [
        {span: prob for span, prob in spans.items() if prob}
        for spans in detector.detect(texts)
    ]
    assert sum(map(len, model_spans)) > 50
    assert model_spans == [
        pytest.approx(dict(reference_added_spans(text, detector))) for text in texts
    ]


def test_trees_learn_feature_interaction_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.random((4000, 3))
    labels = (features[:, 0] > 0.3) != (features[:, 1] > 0.6)
    assert (
        (fit_trees(features[:3000], labels[:3000]).margins(features[3000:]) > 0)
        == labels[3000:]
    ).mean() > 0.96
    margins = rng.normal(0, 4, 20_000)
    assert fit_calibration(
        margins, rng.random(20_000) < sigmoid(margins / 2 - 1)
    ) == pytest.approx((0.5, -1), abs=0.06)


def test_held_out_precision_recall_and_calibration():
    texts, true_spans = zip(*generate_synthetic_examples(1500, seed=99))
    detected = default_detector().detect(list(texts))
    is_recalled = [
        span in spans for spans, truth in zip(detected, true_spans) for span in truth
    ]
    is_correct = [
        span in truth
        for spans, truth in zip(detected, true_spans)
        for span, prob in spans.items()
        if prob
    ]
    assert min(np.mean(is_recalled), np.mean(is_correct)) > 0.99

    candidates = [
        (text, span, span in truth)
        for text, truth in zip(texts, true_spans)
        for span in find_candidate_spans(text)
    ]
    probs = default_detector().probabilities(
        extract_features([candidate[:2] for candidate in candidates])
    )
    labels = np.array([candidate[2] for candidate in candidates])
    for bin_mask in (probs < 0.1, (probs >= 0.1) & (probs < 0.9), probs >= 0.9):
        assert labels[bin_mask].mean() == pytest.approx(probs[bin_mask].mean(), abs=0.1)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("write to jo.doe [at] example [dot] org today", "write to [EMAIL] today"),
        ("you can ring (415) 555-0134 after six", "you can ring [PHONE] after six"),
        ("Tel. 030 5550123, Berlin", "Tel. [PHONE], Berlin"),
        ("both +1 (269) 555-0196 4111111111111111 here", "both [PHONE] [CARD] here"),
        ("their SSN is 321-54-9876.", "their SSN is [SSN]."),
        ("pay to DE89 3704 0044 0532 0130 00 please", "pay to [IBAN] please"),
        ("seen at 2001:db8::8a2e:7334 twice", "seen at [IP] twice"),
        ("set password=9f1c2e7ab0d34c55e1 first", "set password=[SECRET] first"),
        ("my password is Tr0ub4dor3, remember", "my password is [SECRET], remember"),
        (
            "use postgres://user:password@host/db here",
            "use postgres://user:[SECRET]@host/db here",
        ),
        (
            "a -----BEGIN PRIVATE KEY-----\nbm90IGEga2V5+/==\n-----END PRIVATE KEY----- b",
            "a [SECRET] b",
        ),
        ("the keyboard: mechanical_switches", None),
        ("author: Shakespeare1616", None),
        ("token = tokenizer.encode(text)", None),
        ("the password is incorrect, and the key is patience", None),
        ("order 4111111111111112 left on 2024-03-15 at 10:45:00", None),
        ("ISBN 978-3-16-148410-0, total 1 250 000 in version 2.0", None),
        (
            "commit 8f40a6af40009d6a464f8895924c39cf8cf69077 note: internationalization",
            None,
        ),
    ],
)
def test_redacts_based_on_format_and_context(text, expected):
    assert redact(text, default_detector().detect([text])[0]) == (expected or text)


def test_detects_phone_after_megabyte_of_digits_within_time_limit():
    rng = random.Random(0)
    detector = default_detector()
    numeric_text = " ".join(str(rng.randrange(100)) for _ in range(350_000))
    start_time = time.perf_counter()
    (spans,) = detector.detect([f"{numeric_text}, call 415-555-0134"])
    assert time.perf_counter() - start_time < 30
    assert list(spans) == [("phone", len(numeric_text) + 7, len(numeric_text) + 19)]


def test_batch_detection_matches_single_text_detection():
    texts = [text for text, _ in generate_synthetic_examples(150, seed=5)]
    assert default_detector().detect(texts) == [
        default_detector().detect([text])[0] for text in texts
    ]


def test_redact_merges_overlapping_spans():
    assert (
        redact(
            "0123456789", [Span("phone", 1, 5), Span("card", 2, 7), Span("ip", 3, 4)]
        )
        == "0[PHONE]789"
    )


def test_preserves_edge_case_rows_and_detects_pii_at_end_of_long_text(spark):
    long_text = "😀 " + generate_prose(1, 50_000)
    docs = documents(spark, [*EDGE_CASE_TEXTS, f"{long_text} jo@example.org"])
    redacted = collect_sorted_by_id(redact_personal_data(docs, default_detector()))
    assert [row.text for row in redacted] == [*EDGE_CASE_TEXTS, f"{long_text} [EMAIL]"]
    *clean_rows, pii_row = collect_sorted_by_id(
        find_personal_data(docs, default_detector())
    )
    assert not any(row.spans for row in clean_rows)
    assert list(map(tuple, pii_row.spans)) == [
        ("email", len(long_text) + 1, len(long_text) + 15, True, None)
    ]


def test_trains_detector_on_custom_labels(spark):
    rng = random.Random(0)
    rows = [
        (f"call {rng.randrange(10**7, 10**8)}", [("phone", 5, 13)]) for _ in range(60)
    ]
    rows += [(f"order {rng.randrange(10**7, 10**8)}", []) for _ in range(60)] + [
        (None, None)
    ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    detected = train_detector(spark.createDataFrame(rows, schema)).detect(
        ["call 55501234", "order 55501234"]
    )
    assert list(map(list, detected)) == [[("phone", 5, 13)], []]


def test_query_reports_all_certain_spans_and_ignores_clean_text(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc.doc_id)
    for doc, row in zip(
        docs,
        collect_sorted_by_id(queries.personal_data(spark, sample_dir)),
        strict=True,
    ):
        spans = [":".join(map(str, span)) for span in plain_spans(doc.text)]
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PATTERNS
        ]
        assert tuple(row)[:6] == (
            doc.doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
        )
        assert set(spans) <= set(row.spans.split(","))
        # Only numbers that pass the Luhn check count as cards, and they count even when adjacent to other digits.
        cards = [
            number
            for number in re.findall(r"\b[0-9]{16}\b", doc.text)
            if plain_spans(number)
        ]
        assert bool(row.spans) == bool(
            spans or cards or re.search("password=|token = |AKIA", doc.text)
        )
