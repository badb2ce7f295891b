"""Test models against ground truth from officials: membership card checks and arbiter rulings."""

import numpy as np
import pytest

from tests.support import matches, read_rows, table, collect_tuples
from wallchart.models.complaints import evaluate_complaints
from wallchart.models.persons import linkage_accuracy
from wallchart.queries.catalog import QUERIES


def test_linkage_accuracy_computes_pairwise_metrics(spark):
    linked_df = spark.createDataFrame(
        enumerate([7, 7, 7, 8, 8]), ["player_id", "person"]
    ).selectExpr("'m' AS method", "*")
    member_checks_df = table(spark, "member_checks", enumerate([1, 1, 2, 2]))
    assert collect_tuples(linkage_accuracy(linked_df, member_checks_df)) == [
        ("m", 3, 2, 1, 1 / 3, 1 / 2)
    ]


def test_linkage_beats_exact_name_matching_on_member_checks(spark, sample_dir):
    baseline, linkage = sorted(QUERIES["linkage_accuracy"](spark, sample_dir).collect())
    assert linkage.recall > baseline.recall and linkage.precision > baseline.precision


def test_evaluate_complaints_returns_expected_statistics(spark):
    complaints = [
        (1, "draws", 1, 2),
        (2, "upsets", 3, 1),
        (3, "forfeits", 3),
        (4, "draws", 2, 3),
        (5, "rudeness", 1, 2),
    ]
    matches_df = matches(spark, "1=2 2=1 1>2 3>1 3=1 3>bye 3>bye")
    rows = sorted(
        evaluate_complaints(
            table(spark, "arbiter_rulings", complaints), matches_df
        ).collect()
    )
    assert [(row.trials, row.observed) for row in rows] == [
        (3, 2),
        (1, 1),
        (4, 2),
        (0, 0),
        (0, 0),
    ]
    assert (
        rows[0].expected == pytest.approx(3 * (3 + 200 * 4 / 7) / (5 + 200))
        and rows[1].expected < 0.5
    )
    assert [np.sign(row.excess) for row in rows] == [1, 1, 1, 0, 0]


def test_triage_ranks_upheld_complaints_higher_on_held_out_data(spark, samples):
    labels = {
        ruling.ruling_id: ruling.upheld
        for ruling in read_rows(f"{samples}/sf0.1", "arbiter_rulings")
    }
    rows = QUERIES["triage_complaints"](spark, f"{samples}/sf0.1").collect()
    assert sorted(row.ruling_id for row in rows) == sorted(labels)
    for kind in ("draws", "upsets", "forfeits"):
        held_out = [row for row in rows if row.held_out and row.kind == kind]
        probs = np.array([row.p_upheld for row in held_out])
        upheld = np.array([labels[row.ruling_id] for row in held_out])
        assert np.mean(probs[upheld, None] > probs[~upheld]) > 0.75
        assert probs.mean() == pytest.approx(upheld.mean(), abs=0.08)
