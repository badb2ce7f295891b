"""Test quality signals against a Python reference and the label model on votes with known accuracies."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import array

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    split_into_words,
)
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.quality.label_model import fit_label_model
from wallchart.llm.quality.rules import (
    RULES,
    fit_rules,
    score_quality,
    filter_by_quality,
)
from wallchart.llm.quality.signals import with_signals

BASIC_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def basic_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_basic_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "b ",
        "a b ",
        "A ",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "#",
        "<>",
        "😀",
        " ",
        "\x85",
        " ",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        *("".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(1000)),
    ]
    rows = collect_sorted_by_id(
        with_signals(documents(spark, texts)).select("doc_id", *BASIC_COUNTS)
    )
    assert [tuple(row)[1:] for row in rows] == list(map(basic_counts, texts))


def test_line_and_character_signals_match_expected_values(spark):
    row = with_signals(
        documents(spark, ['Él said: "Go!"\n\n12 | 3 -- no end\nDone. '])
    ).first()
    counts = row.n_lines, row.n_finished_lines, row.n_bare_marks
    assert (
        *counts,
        row.n_punctuation,
        row.n_sentence_ends,
        row.n_capitals,
        row.n_digits,
    ) == (3, 2, 2, 8, 2, 3, 3)


def test_label_model_recovers_accuracies_without_labels():
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.55)
    pattern_counts = Counter()
    for _ in range(60_000):
        label = 1 if rng.random() < 0.6 else -1
        pattern_counts[
            tuple(
                (rng.random() < 0.7) * (label if rng.random() < acc else -label)
                for acc in accuracies
            )
        ] += 1
    model = fit_label_model(pattern_counts, len(accuracies))
    assert (model.good_share, *model.accuracies) == pytest.approx(
        (0.6, *accuracies), abs=0.02
    )


def reference_posteriors(vote_matrix):
    """Compute per-document posteriors by expectation-maximisation, using priors with a pseudo-count of ten."""
    class_prior, accuracies = 0.7, [0.8] * len(vote_matrix[0])

    def likelihood(votes, label):
        return math.prod(
            acc if vote == label else 1 - acc
            for vote, acc in zip(votes, accuracies)
            if vote
        )

    for _ in range(500):
        joint = [
            (
                class_prior * likelihood(votes, 1),
                (1 - class_prior) * likelihood(votes, -1),
            )
            for votes in vote_matrix
        ]
        posteriors = [good / (good + bad) for good, bad in joint]
        class_prior = (7 + sum(posteriors)) / (10 + len(posteriors))
        for rule_index, votes in enumerate(zip(*vote_matrix)):
            correct_probs = [
                prob if vote == 1 else 1 - prob
                for vote, prob in zip(votes, posteriors)
                if vote
            ]
            accuracies[rule_index] = min(
                max((8 + sum(correct_probs)) / (10 + len(correct_probs)), 0.5), 0.99
            )
    return posteriors


def test_quality_scores_match_reference_posteriors(spark):
    rng, texts = random.Random(1), [*EDGE_CASE_TEXTS]
    corruptions = [
        (" ", " | "),
        (".", ""),
        ("a", "4"),
        ("o", "#"),
        (" ", ""),
        ("\n", "\nmenu\nmenu\n"),
        ("u", "UU"),
    ]
    for seed in range(150):
        texts.append(generate_prose(seed, rng.randint(20, 150)))
        for corruption in rng.sample(corruptions, rng.randint(0, 2)):
            texts[-1] = texts[-1].replace(*corruption)
    votes = array(*[rule.vote() for rule in RULES])
    scored = collect_sorted_by_id(
        score_quality(with_signals(documents(spark, texts))).withColumn("votes", votes)
    )
    expected = reference_posteriors([row.votes for row in scored])
    assert len(set(expected)) > 20
    assert [row.quality for row in scored] == pytest.approx(expected, abs=1e-6)
    assert [row.kept for row in scored] == [
        p >= 0.5 and not row.base_failed for p, row in zip(expected, scored)
    ]


def test_tolerates_single_negative_vote_but_drops_low_quality_documents(spark):
    clean_texts = [generate_prose(seed, 120) for seed in range(40)]
    cases = {
        clean_texts[0].replace(".\n", "\n").rstrip("."): (True, False),
        " | ".join(clean_texts[1].split()): (False, False),
        "### ".join(clean_texts[2].split()): (False, False),
        generate_prose(3, 50): (True, False),
        generate_prose(3, 49): (False, True),
        f"{generate_prose(4, 25)} {generate_prose(5, 50)} {generate_prose(4, 25)}": (
            True,
            False,
        ),
        f"{generate_prose(4, 25)} {generate_prose(5, 49)} {generate_prose(4, 25)}": (
            False,
            True,
        ),
    }
    docs = documents(spark, [*cases, *clean_texts, *EDGE_CASE_TEXTS])
    scored = collect_sorted_by_id(score_quality(with_signals(docs)))
    expected = [
        *cases.values(),
        *[(True, False)] * len(clean_texts),
        *[(False, True)] * len(EDGE_CASE_TEXTS),
    ]
    assert [(row.kept, row.base_failed) for row in scored] == expected
    assert scored[0].objections == ["line_endings"]
    assert [tuple(row) for row in collect_sorted_by_id(filter_by_quality(docs))] == [
        (row.doc_id, row.text) for row in scored if row.kept
    ]


def test_rejects_too_many_rules(spark):
    with pytest.raises(ValueError, match="rules"):
        fit_rules(with_signals(documents(spark, ["a"])), RULES * 2)


def test_query_agrees_with_held_out_labels(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in queries.document_quality(spark, sample_dir).collect()
    }
    for doc in read_rows(sample_dir, "documents"):
        counts = basic_counts(doc.text)
        assert tuple(scored_by_id[doc.doc_id])[1:7] == (
            *counts,
            counts[0] < 50 or 2 * counts[4] > counts[0],
        )
    labels = [
        label
        for label in read_rows(sample_dir, "labels")
        if not scored_by_id[label.doc_id].base_failed
    ]
    assert sum(
        scored_by_id[label.doc_id].kept == label.quality for label in labels
    ) >= 0.99 * len(labels)
