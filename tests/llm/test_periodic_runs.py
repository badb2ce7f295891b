"""Square catchers and periodic runs against trying every period at every word."""

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    split_into_words,
)
from wallchart.llm.repeats.catchers import OnlineRunDetector
from wallchart.llm.repeats.runs import find_periodic_runs


def reference_runs(words, min_repeats=4, min_words=6):
    """Return ``(start, length, period)`` for every run, sorted by start and period."""
    word_ids = np.unique(words, return_inverse=True)[1]
    periods_by_span = {}
    for period in range(1, len(words) // min_repeats + 1):
        boundaries = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        for start, stop in boundaries.reshape(-1, 2).tolist():
            if stop + period - start >= max(min_words, min_repeats * period):
                periods_by_span.setdefault((start, stop + period - start), period)
    return sorted(
        ((*span, period) for span, period in periods_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def reference_collapse(words, runs):
    dropped_indices = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return " ".join(word for i, word in enumerate(words) if i not in dropped_indices)


def reported(words, step):
    """Yield each run with the number of words that had been appended when it was reported."""
    detector = OnlineRunDetector(len(words) // 2)
    tokens = np.array([*words, -1], np.int32)
    for offset in range(0, len(tokens), step):
        for start, end, period in zip(
            *(
                column.tolist()
                for column in detector.append(tokens[offset : offset + step])
            )
        ):
            yield (start, end - start, period), min(offset + step, len(tokens))


def generate_substitution_sequence(rules, length):
    words = [0]
    while len(words) < length:
        words = [replacement for word in words for replacement in rules[word]]
    return words[:length]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 2), min_size=1, max_size=9), st.integers(1, 6)
        ),
        max_size=5,
    )
)
def test_reports_run_as_soon_as_it_ends(segments):
    words = [word for pattern, repeats in segments for word in pattern * repeats]
    assert sorted(reported(words, 1)) == sorted(
        (run, run[0] + run[1] + 1) for run in reference_runs(words, 2, 2)
    )


@pytest.mark.parametrize("step", [7, 64, 5000])
@pytest.mark.parametrize(
    "words",
    [
        generate_substitution_sequence({0: [0, 1], 1: [0]}, 2000),
        generate_substitution_sequence({0: [0, 1], 1: [1, 0]}, 4096),
        generate_substitution_sequence({0: [0, 0, 0, 0, 1], 1: [0]}, 2000),
        ([0] * 300 + [1]) * 5,
        [0] * 1000,
    ],
    ids=["fibonacci", "thue-morse", "nested", "broken", "constant"],
)
def test_detects_all_runs_in_highly_repetitive_sequences(words, step):
    assert sorted(run for run, _ in reported(words, step)) == sorted(
        reference_runs(words, 2, 2)
    )


def test_detects_every_period_at_every_offset():
    for period in range(1, 40):
        for offset in range(17):
            words = [*range(100, 100 + offset), *range(period), *range(period)]
            assert [run for run, _ in reported(words, 1000)] == [
                (offset, 2 * period, period)
            ]


def test_runs_match_hand_computed_examples(spark):
    texts = [
        "x a a a a a y",
        "x a a a a a a y",
        "so  a b\na b a b\ta b a end",
        ("go " * 6 + "stop ") * 4,
        "A a " * 3,
    ]
    rows = collect_sorted_by_id(find_periodic_runs(documents(spark, texts)))
    assert [list(map(tuple, row.runs)) for row in rows] == [
        [],
        [(1, 6, 1)],
        [(1, 9, 2)],
        [(0, 6, 1), (0, 28, 7), (7, 6, 1), (14, 6, 1), (21, 6, 1)],
        [],
    ]
    assert [row.collapsed for row in rows] == [
        "x a a a a a y",
        "x a y",
        "so a b end",
        "go stop",
        "A a A a A a",
    ]


def test_runs_match_brute_force_and_respect_document_boundaries(spark):
    rng = random.Random(1)
    periodic_texts = [
        f"{generate_prose(seed, rng.randrange(9))} "
        + f"{generate_prose(-seed, seed)} " * rng.randint(3, 6)
        for seed in range(60)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *["a a a"] * 9,
        *periodic_texts,
        *(" ".join(rng.choices("ab", [5, 1], k=200)) for _ in range(20)),
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(find_periodic_runs(documents(spark, texts).coalesce(1))),
        strict=True,
    ):
        runs = reference_runs(split_into_words(text))
        assert (list(map(tuple, row.runs)), row.collapsed) == (
            runs,
            reference_collapse(split_into_words(text), runs),
        )


def test_processes_multi_megabyte_texts_within_time_limit(spark):
    pattern = generate_prose(1, 100_003)
    texts = [f"{pattern} " * 5, "a " * 1_000_000, ("a " * 200_000 + "b ") * 4]
    start_time = time.perf_counter()
    periodic, constant, interrupted = collect_sorted_by_id(
        find_periodic_runs(documents(spark, texts))
    )
    assert time.perf_counter() - start_time < 60
    assert (list(map(tuple, periodic.runs)), periodic.collapsed) == (
        [(0, 500_015, 100_003)],
        " ".join(pattern.split()),
    )
    assert (list(map(tuple, constant.runs)), constant.collapsed) == (
        [(0, 1_000_000, 1)],
        "a",
    )
    assert (len(interrupted.runs), interrupted.collapsed) == (5, "a b")


def test_rejects_min_repeats_below_two(spark):
    with pytest.raises(ValueError, match="twice"):
        find_periodic_runs(documents(spark, []), min_repeats=1)
