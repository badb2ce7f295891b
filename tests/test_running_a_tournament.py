"""End-to-end tests of the tournament organiser's workflow against the store."""

import pytest

from tests.support import format_boards, table, collect_tuples
from wallchart.errors import NoTournamentError, PlayersInUseError
from wallchart.operators.standings import published
from wallchart.operators.tournaments import count_players, current_tournament
from wallchart.plans.ingest import register_players, report_matches, start_tournaments
from wallchart.plans.maintenance import delete_matches, delete_players, reset_store
from wallchart.plans.rounds import close_round, open_tournaments
from wallchart.sources.store import Store


def start(store, request_id=1):
    receipts = start_tournaments(
        store, table(store.spark, "tournament_requests", [(request_id, "Club night")])
    )
    return receipts.accepted().first().id


def create_registrations(spark, count, start_id=1):
    return table(
        spark,
        "registrations",
        [(n, f"Player {n}") for n in range(start_id, start_id + count)],
    )


def field_size(store):
    return (
        count_players(store.table("tournaments"), store.table("players"))
        .first()
        .total_players
    )


def play_rounds(store, size, rounds, draws_for=None):
    """Simulate a tournament and return the formatted pairings for each played round and the next one.

    The first player on each board wins, unless their ID is `draws_for`, in which case a draw is reported.
    """
    request_df = table(store.spark, "tournament_requests", [(1, "Open")])
    boards = [
        open_tournaments(store, request_df, create_registrations(store.spark, size))
    ]
    for round_no in range(rounds):
        results = [
            (100 * round_no + row.board, None, row.id1, row.id2, row.id1 == draws_for)
            for row in boards[-1].collect()
        ]
        boards.append(close_round(store, table(store.spark, "match_reports", results)))
    return [format_boards(round_boards) for round_boards in boards]


def collect_final_standings(store):
    return collect_tuples(
        published(store.table("standings")).select(
            "player_id", "wins", "total_matches", "omw"
        )
    )


def test_new_tournament_gets_next_id_and_becomes_current(store):
    assert [start(store, 7), start(store, 3), start(store, 7)] == [1, 2, 1]
    assert current_tournament(store.table("tournaments")) == 2


def test_sql_views_reflect_writes_without_refresh(spark, store):
    def query_standings():
        return collect_tuples(
            spark.sql("SELECT player_id, wins, total_matches FROM standings")
        )

    reset_store(store)
    start(store)
    assert query_standings() == []
    register_players(store, create_registrations(spark, 4))
    assert query_standings() == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    report_matches(
        store,
        table(
            spark,
            "match_reports",
            [(1, None, 2, 1), (2, None, 3, 2), (3, None, 2, None)],
        ),
    )
    assert query_standings() == [(2, 2, 3), (3, 1, 1), (1, 0, 1), (4, 0, 0)]
    select_list = ", ".join(
        f"played_opponents({arguments})"
        for arguments in ("2, 1", "4, 1", "2, 9", "NULL, 1")
    )
    assert collect_tuples(spark.sql(f"SELECT {select_list}")) == [
        ([1, 3, None], [], [], None)
    ]
    opponent_counts_df = spark.sql(
        "SELECT id, size(played_opponents(id, tournament)) FROM players"
    )
    assert dict(collect_tuples(opponent_counts_df)) == {1: 1, 2: 3, 3: 1, 4: 0}
    delete_matches(Store.open(spark, store.root))
    assert query_standings() == [(1, 0, 0), (2, 0, 0), (3, 0, 0), (4, 0, 0)]
    delete_players(Store.open(spark, store.root))
    assert query_standings() == []


def test_deleting_matches_and_players_drops_published_tables(store):
    play_rounds(store, size=3, rounds=1)
    delete_matches(store)
    delete_players(store)
    assert (
        not {"standings", "boards", "first_round_boards"}
        & Store.open(store.spark, store.root).folders.keys()
    )


def test_empty_store_can_be_cleared(store):
    reset_store(store)
    delete_matches(store)
    delete_players(store)
    assert [df.count() for df in store.records().values()] == [0, 0, 0]


def test_player_count_tracks_changes_and_deleted_ids_are_not_reused(spark, store):
    start(store)
    assert field_size(store) == 0
    register_players(store, create_registrations(spark, 1))
    assert field_size(store) == 1
    register_players(store, create_registrations(spark, 4))
    assert field_size(store) == 4
    delete_players(store)
    assert field_size(store) == 0
    register_players(
        store, table(spark, "registrations", [(8, "D'Arcy"), (9, "D'Arcy")])
    )
    assert sorted(collect_tuples(store.table("players"))) == [
        (5, "D'Arcy", 1),
        (6, "D'Arcy", 1),
    ]
    reset_store(store)
    assert start(store) == 1


@pytest.mark.parametrize(
    ("job", "feed"),
    [(register_players, "registrations"), (report_matches, "match_reports")],
)
def test_ingest_without_tournament_raises_and_writes_nothing(
    spark, store, tmp_path, job, feed
):
    with pytest.raises(NoTournamentError):
        job(store, table(spark, feed, [(1,)]))
    assert not list(tmp_path.iterdir())


def test_valid_reports_are_stored_and_invalid_reports_are_rejected(spark, store):
    start(store)
    register_players(store, create_registrations(spark, 2))
    results = [
        (1, 2, False),
        (2, 1, None),
        (1, 2, True),
        (1, None, True),
        (None, 2, True),
        (None, None),
        (1, 1),
        (1, 3),
    ]
    reports = [(report_id, None, *row) for report_id, row in enumerate(results)] + [
        (8, 2, 1, 2)
    ]
    receipts = report_matches(store, table(spark, "match_reports", reports))
    assert set(collect_tuples(report_matches(store, receipts.sent).all())) == set(
        collect_tuples(receipts.all())
    )
    assert sorted(collect_tuples(receipts.accepted())) == [
        (report_id, report_id + 1, 1) for report_id in range(5)
    ]
    expected_matches = [
        (1, 1, 1, 2, 1),
        (2, 1, 2, 1, 2),
        (3, 1, 1, 2, None),
        (4, 1, 1, None, 1),
        (5, 1, 2, None, 2),
    ]
    assert sorted(collect_tuples(store.table("match_records"))) == expected_matches
    rejection_reasons = dict(
        collect_tuples(receipts.refused().select("report_id", "reason"))
    )
    assert rejection_reasons == {
        5: "no_players",
        6: "self_play",
        7: "unknown_player",
        8: "unknown_tournament",
    }

    with pytest.raises(PlayersInUseError):
        delete_players(store)
    assert field_size(store) == 2


def test_five_players_get_one_bye_each_and_then_cannot_be_paired(store):
    boards = play_rounds(store, size=5, rounds=5)
    assert boards == [
        "2-3 4-5 1-bye",
        "1-2 4-5 3-bye",
        "1-4 2-3 5-bye",
        "1-4 3-5 2-bye",
        "1-2 3-5 4-bye",
        "",
    ]
    assert collect_final_standings(store) == [
        (1, 5, 5, 6),
        (2, 3, 5, 8),
        (4, 3, 5, 6),
        (3, 3, 5, 4),
        (5, 1, 5, 6),
    ]
    assert collect_tuples(store.table("skipped_tournaments")) == [(1, 5)]


def test_draws_do_not_count_as_wins_and_rematches_are_allowed(store):
    assert play_rounds(store, size=4, rounds=3, draws_for=1)[:3] == [
        "1-2 3-4",
        "3-4 1-2",
        "3-4 1-2",
    ]
    assert collect_final_standings(store) == [
        (3, 3, 3, 0),
        (4, 0, 3, 3),
        (1, 0, 3, 0),
        (2, 0, 3, 0),
    ]
