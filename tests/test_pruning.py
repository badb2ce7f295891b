"""Tests that range filters match every target ID, limit false positives, and merge dense IDs into few ranges."""

import random

import pytest

from tests.support import collect_tuples
from wallchart.runtime.pruning import near


@pytest.mark.parametrize("count", [0, 1, 300, 20_000])
def test_range_filter_matches_all_target_ids_with_bounded_false_positives(spark, count):
    target_ids = random.Random(count).sample(range(-500_000, 500_000), count)
    range_filter = near(
        "id", spark.createDataFrame(list(zip(target_ids)), "value long")
    )
    matched_ids = (
        spark.range(-500_000, 500_000).where(range_filter).toArrow()["id"].to_pylist()
    )
    assert set(target_ids) <= set(matched_ids) and len(matched_ids) <= 80 * count


def test_dense_ids_separated_by_large_gap_produce_two_ranges(spark):
    range_filter = near(
        "id", spark.range(0, 1_000_000, 7).union(spark.range(9_000_000, 9_500_000, 7))
    )
    assert str(range_filter).count(">=") == 2
    assert collect_tuples(spark.range(1_000_000, 9_000_001).where(range_filter)) == [
        (9_000_000,)
    ]
