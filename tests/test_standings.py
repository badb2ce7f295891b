"""Tests for scores, tie-breaks and opponent lists, using hand-computed cases."""

import pytest

from tests.support import field, match_rows, matches, table, collect_tuples
from wallchart.errors import NoTournamentError
from wallchart.operators.incremental import compute_standings_updates
from wallchart.operators.opponents import played_opponents
from wallchart.operators.standings import (
    field_standings,
    format_standings,
    published,
    standings,
)
from wallchart.operators.summaries import crosstable
from wallchart.operators.tournaments import count_players, current_tournament
from wallchart.queries import standings as queries

MIXED_RESULTS = "1>2 1>2 3>4 3>5 2>bye 4>5 5>bye 2=4"


def collect_published_standings(standings_df):
    return collect_tuples(
        published(standings_df).select("player_id", "wins", "total_matches", "omw")
    )


def create_two_tournament_players(spark):
    return table(spark, "players", [(1, "A", 1), (2, "B", 1), (3, "C", 2), (4, "D", 2)])


def test_standings_include_players_with_no_matches(spark):
    rows = collect_tuples(
        format_standings(standings(field(spark, 2), matches(spark, "")))
    )
    assert rows == [(1, 1, "Player 1", 0, 0), (2, 2, "Player 2", 0, 0)]


def test_winners_rank_first_after_one_round(spark):
    rows = collect_published_standings(
        standings(field(spark, 4), matches(spark, "1>2 3>4"))
    )
    assert rows == [(1, 1, 1, 0), (3, 1, 1, 0), (2, 0, 1, 1), (4, 0, 1, 1)]


def test_tie_break_counts_distinct_opponents_and_excludes_byes(spark):
    rows = collect_published_standings(
        standings(field(spark, 6), matches(spark, MIXED_RESULTS))
    )
    assert rows == [
        (3, 2, 2, 2),
        (1, 2, 2, 1),
        (4, 1, 3, 4),
        (2, 1, 4, 3),
        (5, 1, 3, 3),
        (6, 0, 0, 0),
    ]


def test_only_wins_in_own_tournament_count_for_guest_score_and_opponent_tie_break(
    spark,
):
    matches_df = table(spark, "match_records", [(1, 2, 3, 4, 3), (2, 1, 3, 2, 3)])
    assert collect_published_standings(
        standings(create_two_tournament_players(spark), matches_df)
    ) == [(2, 0, 1, 1), (1, 0, 0, 0), (3, 1, 1, 0), (4, 0, 1, 1)]
    assert collect_published_standings(
        field_standings(create_two_tournament_players(spark), matches_df, 1)
    ) == [(2, 0, 1, 1), (1, 0, 0, 0)]


def test_incremental_update_counts_wins_of_new_guest_opponent(spark):
    existing_matches_df = table(spark, "match_records", match_rows("3>4", tournament=2))
    previous_standings_df = standings(
        create_two_tournament_players(spark), existing_matches_df
    )
    updates_df = compute_standings_updates(
        lambda _: previous_standings_df, existing_matches_df, matches(spark, "3>2")
    )
    assert collect_published_standings(updates_df) == [(2, 0, 1, 1)]


def test_win_is_ignored_when_winner_is_not_a_participant(spark):
    rows = collect_published_standings(
        standings(field(spark, 4), table(spark, "match_records", [(1, 1, 1, 2, 3)]))
    )
    assert rows == [(1, 0, 1, 0), (2, 0, 1, 0), (3, 0, 0, 0), (4, 0, 0, 0)]


def test_opponent_arrays_represent_byes_as_single_trailing_null(spark):
    expected = {
        (1, 1): [2],
        (1, 2): [1, 4, None],
        (1, 6): [],
        (2, 1): [],
        (None, 1): None,
        (1, None): None,
    }
    lookup_keys_df = spark.createDataFrame(
        list(expected), "tournament long, player_id long"
    )
    opponents_df = played_opponents(
        lookup_keys_df, matches(spark, f"{MIXED_RESULTS} 2>bye")
    )
    assert {row[:2]: row.opponents for row in opponents_df.collect()} == expected


def test_crosstable_shows_ranks_byes_and_guests(spark):
    matches_df = matches(spark, "2>1 2=1 2>bye 3>2")
    results_by_player = {
        row.player_id: row.results
        for row in crosstable(
            standings(create_two_tournament_players(spark), matches_df), matches_df
        ).collect()
    }
    assert results_by_player == {2: "W2 D2 W- Lx", 1: "L1 D1", 3: "", 4: ""}


def test_count_players_returns_zero_for_empty_tournament(spark):
    assert collect_tuples(
        count_players(table(spark, "tournaments", [(1, "Open")]), field(spark, 0))
    ) == [(1, "Open", 0)]


def test_current_tournament_raises_when_none_exist(spark):
    with pytest.raises(NoTournamentError):
        current_tournament(table(spark, "tournaments", []))


def test_standings_query_registers_sql_view(spark, awkward_dir):
    assert collect_tuples(queries.standings(spark, awkward_dir)) == collect_tuples(
        spark.sql("SELECT * FROM standings")
    )
