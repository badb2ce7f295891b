"""Tests for Swiss pairings and bye assignment, using hand-computed cases."""

import random
from collections import Counter
from itertools import combinations

import pytest

from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    format_boards,
    field,
    matches,
    read_players_and_matches,
    settings,
    table,
)
from wallchart.errors import ByesExhaustedError
from wallchart.operators.pairing import (
    adjacent_pairings,
    bye_last_pairings,
    swiss_pairings,
)
from wallchart.operators.standings import standings
from wallchart.queries import pairings
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import ROWS_PER_TASK


@pytest.mark.parametrize(
    ("method", "size", "results", "expected"),
    [
        (swiss_pairings, 4, "1>2 3>4", "1-3 2-4"),
        (swiss_pairings, 6, "1>2 1>2 3>4 3>5 2>bye 4>5 5>bye 2=4", "3-1 4-2 5-6"),
        (swiss_pairings, 3, "3>bye 1>2 1>3 1>2 2>3 2>1", "1-3 2-bye"),
        (swiss_pairings, 0, "", ""),
        (swiss_pairings, 1, "", "1-bye"),
        (swiss_pairings, 1, "1>bye", ""),
        (swiss_pairings, 2, "1>bye 2>bye", "1-2"),
        (adjacent_pairings, 3, "", "1-2 3-bye"),
        (adjacent_pairings, 1, "1>bye", "1-bye"),
        (bye_last_pairings, 3, "", "2-3 1-bye"),
        (bye_last_pairings, 4, "", "2-3 4-1"),
        (bye_last_pairings, 2, "1>bye 2>bye", ""),
    ],
)
def test_pairing_methods_return_expected_boards(spark, method, size, results, expected):
    assert (
        format_boards(method(standings(field(spark, size), matches(spark, results))))
        == expected
    )


def test_current_pairings_raises_when_byes_are_exhausted(spark, tmp_path):
    tables = {
        "tournaments": [(1, "Solo")],
        "players": [(1, "A", 1)],
        "match_records": [(1, 1, 1, None, 1)],
    }
    with pytest.raises(ByesExhaustedError, match="No possible bye player found."):
        pairings.current_pairings(spark, write_tables(tmp_path, tables))


def test_pairing_invariants_hold_for_random_tournaments(spark):
    rng, players, match_records = random.Random(8), [], []
    for tournament in range(150):
        player_ids = range(len(players), len(players) + rng.randint(2, 9))
        players += [(player, "P", tournament) for player in player_ids]
        for player1, player2 in (
            rng.sample(player_ids, 2) for _ in range(rng.randint(0, 20))
        ):
            match_records.append(
                (
                    len(match_records),
                    tournament,
                    player1,
                    *rng.choice([(player2, player1), (player2, None), (None, player1)]),
                )
            )
    standings_df = materialize(
        standings(
            table(spark, "players", players),
            table(spark, "match_records", match_records),
        )
    )
    bye_player_ids = [match[2] for match in match_records if match[3] is None]
    totals = standings_df.selectExpr("sum(wins)", "sum(total_matches)").first()
    assert tuple(totals) == (
        sum(match[4] is not None for match in match_records),
        2 * len(match_records) - len(bye_player_ids),
    )

    boards = swiss_pairings(standings_df).collect()
    player_counts = Counter(tournament for _, _, tournament in players)
    adjacent_boards = [
        board
        for board in adjacent_pairings(standings_df).collect()
        if player_counts[board.tournament] % 2 == 0
    ]
    bye_last_boards = [
        board
        for board in bye_last_pairings(standings_df).collect()
        if player_counts[board.tournament] % 2 == 1
    ]
    assert_same_rows(boards, adjacent_boards + bye_last_boards)
    pairable_tournaments = {
        tournament
        for player, _, tournament in players
        if player_counts[tournament] % 2 == 0 or player not in bye_player_ids
    }
    paired_player_ids = sorted(
        player
        for board in boards
        for player in (board.id1, board.id2)
        if player is not None
    )
    assert paired_player_ids == [
        player
        for player, _, tournament in players
        if tournament in pairable_tournaments
    ]
    assert not {board.id1 for board in boards if board.id2 is None} & set(
        bye_player_ids
    )

    reordered_inputs = table(spark, "players", players[::-1]).repartition(3), table(
        spark, "match_records", match_records[::-1]
    )
    assert_same_rows(swiss_pairings(standings(*reordered_inputs)).collect(), boards)


@pytest.mark.parametrize("rows_per_task", [16, pytest.param(8, marks=pytest.mark.slow)])
def test_rematches_are_avoided_across_blocks(spark, tmp_path, rows_per_task):
    """All matches are draws, so players rank by ID regardless of which previous matchups the test sets up."""
    rng = random.Random(5)
    all_pairs = list(combinations(range(21), 2))
    matchups = [
        [(1, opponent) for opponent in range(2, 21)],
        [(1, opponent) for opponent in range(2, 15)]
        + [(2, opponent) for opponent in range(3, 11)],
        [(position, position + 1) for position in range(20)],
        list(combinations(range(1, 10), 2)),
        *[rng.sample(all_pairs, count) for count in (60, 120, 160, 190)],
    ]
    players = [
        (100 * tournament + position, "P", tournament)
        for tournament in range(len(matchups))
        for position in range(21)
    ]
    games = [
        (tournament, 100 * tournament + a, 100 * tournament + b)
        for tournament, pairs in enumerate(matchups)
        for a, b in pairs
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "players": players,
            "match_records": [(match_id, *game) for match_id, game in enumerate(games)],
        },
    )
    expected = list(
        brute_force.rematch_avoiding_pairings(*read_players_and_matches(input_dir))
    )
    assert any(is_rematch for *_, is_rematch in expected)
    with settings(spark, {ROWS_PER_TASK: rows_per_task}):
        assert_same_rows(
            pairings.rematch_avoiding_pairings(spark, input_dir).collect(), expected
        )
