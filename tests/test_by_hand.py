"""Test audit, summary and monitoring queries on a small synthetic club against hand-computed expected rows.

Spring ranks players 3, 1, 2, 4, 5: players 1 and 2 are tied on wins and tie-break, and 4 and 5 have had byes. Solo's
only player has had a bye. Autumn, the current tournament, ranks 7, 8, 9, 10; player 3 has played there as a guest.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from tests.awkward import write_tables
from tests.support import assert_same_rows, collect_tuples
from wallchart.queries.catalog import QUERIES


def at(hour, minute=0):
    return datetime(2025, 5, 1, hour, minute, tzinfo=UTC)


def to_local_timestamp(hour):
    return at(hour).astimezone().replace(tzinfo=None)


CLUB_TABLES = {
    "tournaments": [(1, "Spring"), (2, "Solo"), (3, "Empty"), (4, "Autumn")],
    "players": [
        (1, "Ada", 1),
        (2, " ada ", 1),
        (3, "Ida", 1),
        (4, "Bo", 1),
        (5, "ADA", 1),
        (6, "Bo", 2),
        (7, "Ida", 4),
        (8, " ", 4),
        (9, "IDA", 4),
        (10, "Iad", 4),
    ],
    "match_records": [
        (1, 1, 1, 2, 1),
        (2, 1, 3, 4, 3),
        (3, 1, 3, 2, 2),
        (4, 1, 4, None, 4),
        (5, 1, 3, 1, 3),
        (6, 1, 2, 1, None),
        (7, 2, 6, None, None),
        (8, 4, 7, 3, 7),
        (9, 4, 7, 8, 6),
        (10, 1, 5, None, None),
    ],
    "match_reports": [
        (1, 1, 2, 3, False, at(10, 5), at(10, 6)),
        (1, 1, 2, 3, False, at(10, 5), at(10, 6)),
        (2, 1, 3, 2, None, None, at(10, 16)),
        (3, 1, None, 1, True, at(9, 59), at(11)),
        (4, None, 9, 10, True, at(10), at(11)),
        (5, 4, 10, 9, True, at(11), at(11, 5)),
        (6, 4, 10, 8, False, at(11, 30), at(11, 31)),
        (7, 1, 4, 4, False, at(11), at(11)),
    ],
}

EXPECTED = {
    "next_bye": [(1, 1, 2), (2, None, None)],
    "seating": [
        (1, 1, 3, "Ida", False),
        (1, 2, 2, " ada ", False),
        (1, 3, 4, "Bo", False),
        (1, 4, 5, "ADA", False),
        (1, 5, 1, "Ada", True),
        (4, 1, 7, "Ida", False),
        (4, 2, 8, " ", False),
        (4, 3, 9, "IDA", False),
        (4, 4, 10, "Iad", False),
    ],
    "head_to_head": [
        (1, 1, 2, 2, 1, 0, 1, 0, None),
        (1, 1, 3, 1, 0, 1, 0, 0, 3),
        (1, 2, 3, 1, 1, 0, 0, 0, 2),
        (1, 3, 4, 1, 1, 0, 0, 0, 3),
        (4, 3, 7, 1, 0, 1, 0, 0, 7),
        (4, 7, 8, 1, 0, 0, 0, 1, 6),
    ],
    "irregular_matches": [
        (7, 2, False, False, False, True),
        (8, 4, False, True, False, False),
        (9, 4, False, False, True, False),
        (10, 1, False, False, False, True),
    ],
    "pairing_audit": [
        (1, 1, 3, 2, 1, 1, 3),
        (1, 2, 4, 5, 1, 0, None),
        (4, 1, 7, 8, 1, 1, 9),
        (4, 2, 9, 10, 0, 0, None),
    ],
    "round_readiness": [
        (1, 5, 3, 2, 0, 0, False),
        (2, 1, 1, 0, 0, 0, True),
        (4, 4, 0, 0, 2, 2, False),
    ],
    "bye_audit": [
        (1, 5, 2, 0, 3, False),
        (2, 1, 1, 0, 0, True),
        (3, 0, 0, 0, 0, False),
        (4, 4, 0, 0, 4, False),
    ],
    "reconcile_reports": [
        (1, 2, 3, 1, 2, "conflicting"),
        (1, 4, 5, 2, 0, "missing"),
        (1, 1, None, 3, 1, "reported"),
        (4, 7, 8, 1, 0, "missing"),
        (4, 9, 10, 2, 2, "reported"),
        (4, 8, 10, None, 1, "unscheduled"),
    ],
    "namesakes": [(1, "ada", 3, 1, 5, 0), (4, "ida", 2, 7, 9, 1)],
    "similar_names": [(1, 1, 3, "ada", "ida")],
    "score_groups": [
        (1, 2, 1, 1, 1, 3, 3, 0),
        (1, 1, 3, 2, 4, 2, 3, 2),
        (1, 0, 1, 5, 5, 0, 0, 0),
        (2, 0, 1, 1, 1, 0, 0, 0),
        (4, 1, 1, 1, 1, 2, 2, 0),
        (4, 0, 3, 2, 4, 0, 1, 2),
    ],
    "tournament_summary": [
        (1, "Spring", 5, 7, 2, 1, 1, 3, 2),
        (2, "Solo", 1, 1, 1, 0, 0, 6, 0),
        (3, "Empty", 0, 0, 0, 0, 0, None, None),
        (4, "Autumn", 4, 2, 0, 0, 0, 7, 1),
    ],
    "podiums": [
        (1, 1, 3, "Ida", 2, 3, "wins"),
        (1, 2, 1, "Ada", 1, 3, "id"),
        (1, 3, 2, " ada ", 1, 3, "omw"),
        (2, 1, 6, "Bo", 0, 0, None),
        (4, 1, 7, "Ida", 1, 2, "wins"),
        (4, 2, 8, " ", 0, 1, "omw"),
        (4, 3, 9, "IDA", 0, 0, "id"),
    ],
    "career_leaderboard": [
        ("ida", 3, 2, 3, 5, 2, 1),
        ("ada", 3, 1, 2, 7, 0, 2),
        ("bo", 2, 2, 1, 3, 0, 3),
        ("iad", 1, 1, 0, 0, 0, 4),
    ],
    "rank_movement": [
        (1, 1, 2, 2, 0, 1, 2),
        (1, 2, 3, 3, 0, 1, 2),
        (1, 3, 1, 1, 0, 1, 2),
        (1, 4, 4, 4, 0, 0, 1),
        (1, 5, 5, 5, 0, 0, 0),
        (2, 6, 1, 1, 0, 0, 0),
        (4, 7, 1, 1, 0, 0, 1),
        (4, 8, 2, 3, -1, 0, 1),
        (4, 9, 3, 4, -1, 0, 1),
        (4, 10, 4, 2, 2, 1, 0),
    ],
    "standings_history": [
        (1, 1, 1, 1, 0, 1),
        (1, 3, 1, 1, 0, 2),
        (1, 2, 1, 0, 1, 3),
        (1, 4, 1, 0, 1, 4),
        (1, 5, 1, 0, 0, 5),
        (1, 1, 2, 1, 2, 1),
        (1, 2, 2, 1, 2, 2),
        (1, 3, 2, 1, 2, 3),
        (1, 4, 2, 1, 1, 4),
        (1, 3, 3, 2, 3, 1),
        (1, 1, 3, 1, 3, 2),
        (1, 2, 3, 1, 3, 3),
        (2, 6, 1, 0, 0, 1),
        (4, 7, 1, 1, 1, 1),
        (4, 8, 1, 0, 1, 2),
        (4, 7, 2, 1, 1, 1),
    ],
    "extra_tiebreaks": [
        (1, 1, 1, 3, 3, 1, 6, 3),
        (1, 2, 1, 3, 3, 2, 6, 2),
        (1, 3, 2, 3, 1, 2, 8, 4),
        (1, 4, 1, 2, 2, 0, 3, 1),
        (1, 5, 0, 0, 0, 0, 0, 0),
        (2, 6, 0, 0, 0, 0, 0, 0),
        (4, 7, 1, 2, 2, 2, 4, 2),
        (4, 8, 0, 1, 1, 0, 2, 0),
        (4, 9, 0, 0, 0, 0, 0, 0),
        (4, 10, 0, 0, 0, 0, 0, 0),
    ],
    "win_streaks": [
        (1, 1, 1, 1, 0),
        (1, 2, 1, 3, 0),
        (1, 3, 1, 2, 1),
        (1, 4, 1, 4, 1),
        (1, 5, 0, None, 0),
        (2, 6, 0, None, 0),
        (4, 7, 1, 8, 0),
        (4, 8, 0, None, 0),
        (4, 9, 0, None, 0),
        (4, 10, 0, None, 0),
    ],
    "circular_triples": [(1, 1, 2, 3)],
    "stream_hourly_results": [
        (1, to_local_timestamp(9), 0, 0, 1, 1),
        (1, to_local_timestamp(10), 2, 0, 0, 0),
        (4, to_local_timestamp(10), 0, 1, 0, 0),
        (4, to_local_timestamp(11), 1, 1, 0, 0),
    ],
    "stream_double_reports": [(2, 1, 1, True), (5, 4, 4, False)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = write_tables(tmp_path_factory.mktemp("club"), CLUB_TABLES)
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(
                lambda query: collect_tuples(query(spark, input_dir)), QUERIES[name]
            )
            for name in EXPECTED
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXPECTED[name])


def test_live_store_reports_no_bye_player_then_no_tournament(spark, tmp_path):
    tables = {
        "tournaments": [(1, "Open")],
        "players": [(1, "A", 1), (2, "B", 1)],
        "match_records": [(1, 1, 1, None, 1), (2, 1, 2, None, 2)],
        "registrations": [(1, "C")],
        "match_reports": [(1, None, 3, None)],
        "tournament_requests": [(1, "Next")],
    }
    assert [
        tuple(row)[2:]
        for row in QUERIES["query_live_store"](
            spark, write_tables(tmp_path, tables)
        ).collect()
    ] == [
        (1, 3, 2, 3, 0, 2, None),
        (1, 3, None, None, 1, 3, "no_bye_player"),
        (2, 0, 0, None, 1, 3, None),
        (None, None, None, None, 0, 0, "no_tournament"),
    ]
