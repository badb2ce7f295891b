"""Test per-round standings on synthetic data: short and long match histories, unvalidated rows and shuffle volume."""

import random

import pytest

from tests.awkward import write_tables
from tests.support import (
    assert_matches_query,
    event_log,
    match_rows,
    settings,
    table,
    collect_tuples,
)
from tests.test_growth import NO_BROADCAST_CONF
from wallchart.operators.history import standings_history
from wallchart.queries.catalog import QUERIES
from wallchart.runtime.session import ROWS_PER_TASK


@pytest.mark.parametrize(
    ("house_games", "rows_per_game"),
    [(0, 15), (1000, 20)],
    ids=["even", "house player"],
)
def test_shuffle_volume_is_bounded_for_short_histories(
    spark, tmp_path, house_games, rows_per_game
):
    rng = random.Random(1)
    pairs = [rng.sample(range(1, 1500), 2) for _ in range(4000)] + [
        (0, n + 1) for n in range(house_games)
    ]
    games = [
        (n, 1, *pair, rng.choice(pair))
        for n, pair in enumerate(rng.sample(pairs, len(pairs)))
    ]
    input_dir = write_tables(
        tmp_path,
        {"players": [(n, "P", 1) for n in range(1500)], "match_records": games},
    )
    with settings(
        spark, {**NO_BROADCAST_CONF, ROWS_PER_TASK: 800 if house_games else 500_000}
    ):
        with event_log(spark, tmp_path) as log:
            assert_matches_query(
                QUERIES["standings_history"](spark, input_dir),
                "standings_history",
                input_dir,
            )
    assert log.rows_shuffled < rows_per_game * len(games)


@pytest.mark.parametrize("rows_per_task", [500_000, 40])
def test_histories_around_page_boundaries_with_rematches_byes_and_guests(
    spark, tmp_path, rows_per_task
):
    rng = random.Random(2)
    lengths = [1, 2, 14, 15, 16, 17, 31, 32, 33, 70]
    opponents = [None, 404, *range(100, 112)]
    pairs = [
        (player, rng.choice(opponents))
        for player, length in enumerate(lengths)
        for _ in range(length)
    ]
    games = [
        (n, 1, *pair, rng.choice([*pair, None]))
        for n, pair in enumerate(rng.sample(pairs, len(pairs)), 10)
    ]
    players = [
        (n, "P", 2 if n >= 110 else 1) for n in [*range(len(lengths)), *range(100, 112)]
    ]
    input_dir = write_tables(
        tmp_path,
        {"players": players, "match_records": games + match_rows("110>111 110>bye", 2)},
    )
    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert_matches_query(
            QUERIES["standings_history"](spark, input_dir),
            "standings_history",
            input_dir,
        )


def collect_standings_history(spark, players, games):
    return sorted(
        collect_tuples(
            standings_history(
                table(spark, "players", players), table(spark, "match_records", games)
            )
        )
    )


def test_short_history_split_across_tasks_counts_opponent_once(spark):
    with settings(spark, {ROWS_PER_TASK: 2}):
        rows = collect_standings_history(
            spark, [(1, "A", 1), (2, "B", 1)], match_rows("1>2 " * 6)
        )
    assert rows == [
        *((1, 1, n, n, 0, 1) for n in range(1, 7)),
        *((1, 2, n, 0, n, 2) for n in range(1, 7)),
    ]


def test_null_keys_are_ignored_and_duplicate_matches_count_as_rematches(spark):
    players = [(1, None, 1), (2, "", 1), (3, "C", None), (None, "D", 1)]
    games = [
        (1, 1, 1, 2, 1),
        (1, 1, 1, 2, 1),
        (2, None, 3, 1, 3),
        (3, 1, None, 2, 2),
        (4, 1, 1, 1, 1),
        (5, 1),
    ]
    assert collect_standings_history(spark, players, games) == [
        *((1, 1, 1, 1, 0, 1), (1, 1, 2, 2, 0, 1), (1, 1, 3, 3, 4, 1)),
        *((1, 2, 1, 0, 1, 2), (1, 2, 2, 0, 2, 2), (1, 2, 3, 1, 3, 2)),
    ]
    assert (
        collect_standings_history(spark, players, [])
        == collect_standings_history(spark, [], games)
        == []
    )


def test_duplicate_player_ids_share_tiebreak_and_count_as_separate_opponents(spark):
    players = [(1, "A", 1), (1, "A", 2), (2, "B", 1), (2, "B", 1), (3, "C", 2)]
    rows = collect_standings_history(spark, players, [(1, 1, 2, 1, 2), (2, 2, 1, 3, 1)])
    assert rows == [
        (1, 1, 1, 0, 1, 2),
        (1, 2, 1, 1, 2, 1),
        (2, 1, 1, 1, 1, 1),
        (2, 3, 1, 0, 2, 2),
    ]
