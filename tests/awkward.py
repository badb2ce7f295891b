"""Generate a small synthetic dataset with a high density of edge cases.

It covers skewed keys (a hot tournament, player, pair and site); ids that are negative or too large for a double;
players from other tournaments, winners who were not in the match, and tournaments with no fresh pairings or byes
left; timestamps exactly on window boundaries; and interdependent deletions.
"""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from tests.support import arrow_table

LARGE_ID = 2**60

EDGE_CASE_NAMES = [
    "",
    " ",
    "null",
    "Guest",
    "a",
    "b",
    "ab",
    "ba",
    "aab",
    "Ann Lee",
    "ann  lee ",
    "Ann\tLee",
    "Anne Lee",
    "Ann Lea",
    "Lee, Ann",
    "Zoë",
    "Zoe\N{COMBINING DIAERESIS}",
    "Zoe",
    '"Q" \\',
    "line\r\nbreak",
    "cr\ronly",
    "O'Neil 🎲",
    "O'Neil 🎯",
    "Åsa\xa0Berg",
    "ヨロヤ",
    "ヨロ",
    "x" * 300,
    "x" * 299 + "y",
]


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), f"{output_dir}/{name}.parquet")
    return str(output_dir)


def _shuffle_with_duplicates(rng, rows):
    """Return the rows in random order, with some of them duplicated."""
    rows = rows + rng.sample(rows, len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng):
    start = rng.choice(
        [datetime(2025, 3, 3, 22, tzinfo=UTC)] * 9
        + [datetime(1969, 12, 31, 22, tzinfo=UTC)]
    )
    return start + timedelta(
        minutes=10 * rng.randrange(24),
        microseconds=rng.choice([0, 0, 1, -1, 123_456_789]),
    )


def _generate_base_tables(rng):
    sizes = {-3: 0, 0: 1, 2: 2, 3: 3, 5: 5, 8: 6, 9: 7, 11: 4, LARGE_ID + 1: 45}
    ids = [*range(-4, 30), *range(LARGE_ID, LARGE_ID + 60)]
    rng.shuffle(ids)
    rosters = {
        tournament: [ids.pop() for _ in range(size)]
        for tournament, size in sizes.items()
    }
    players = [
        (player, rng.choice(EDGE_CASE_NAMES), tournament_id)
        for tournament_id, roster in rosters.items()
        for player in roster
    ]
    player_ids = [player for player, _, _ in players]

    results = [(3, player, None, player) for player in rosters[3]]
    for tournament in rng.choices(
        [2, 3, 5, 8, 9, LARGE_ID + 1], [1, 1, 2, 2, 3, 16], k=240
    ):
        player1, player2 = rng.sample(rosters[tournament], 2)
        player2 = rng.choices(
            [player2, rosters[tournament][0], rng.choice(player_ids), None],
            [10, 7, 2, 2],
        )[0]
        winner = rng.choices(
            [player1, player2, None, rng.choice(player_ids)], [10, 5, 3, 1]
        )[0]
        if player1 != player2:
            results.append((tournament, player1, player2, winner))
    rng.shuffle(results)
    matches = [(LARGE_ID + 3 * index, *match) for index, match in enumerate(results)]
    return (
        [(tournament, rng.choice(EDGE_CASE_NAMES)) for tournament in sizes],
        players,
        rng.sample(matches, len(matches)),
        rosters,
    )


def _generate_results(rng, rosters, count):
    player_ids = [player for roster in rosters.values() for player in roster]
    for index in range(count):
        tournament = rng.choice([None, None, LARGE_ID + 1, 2, 2, 2, 5, 9, 404])
        pair = rng.sample(rosters.get(tournament, rosters[LARGE_ID + 1]), 2)
        participants = [
            rng.choices([player, None, rng.choice(player_ids), 404], [15, 2, 1, 1])[0]
            for player in pair
        ]
        yield (
            LARGE_ID + index if index % 2 else -index
        ), tournament, *participants, rng.choice([False, False, None, True])


def _lines(rng, rosters):
    field_names = ["report_id", "tournament", "player1", "player2", "is_draw"]
    lines = [
        json.dumps(dict(zip(field_names, result)))
        for result in _generate_results(rng, rosters, 60)
    ]
    # Add deliberately blank and malformed lines.
    lines += [
        None,
        "",
        " \t",
        "null",
        "[]",
        "{}",
        lines[0][:-1],
        lines[1] + "}",
        lines[2].replace(": ", ': "', 1),
    ]
    files = ["a.jsonl", "a.jsonl", "A.jsonl", ""]
    return [
        (line_id, rng.choice(files), line)
        for line_id, line in enumerate(_shuffle_with_duplicates(rng, lines))
    ]


def _generate_calls(rng):
    call_weights = {
        "start_tournament": 5,
        "register_player": 22,
        "report_match": 45,
        "delete_matches": 3,
        "delete_players": 6,
        "reset": 0.7,
        "count_players": 4,
        "player_standings": 1,
        "swiss_pairings": 12,
        "RESET": 1,
    }
    registered = dict.fromkeys([1, -2, LARGE_ID], 0)
    for call_id in range(-50, 850):
        site, call_name = (
            rng.choices(list(registered), [4, 1, 1])[0],
            rng.choices(list(call_weights), call_weights.values())[0],
        )
        name = rng.choice([*EDGE_CASE_NAMES, None])
        registered[site] = (
            0
            if call_name == "reset"
            else registered[site]
            + (call_name == "register_player" and name is not None)
        )
        participants = [
            None if rng.random() < 0.12 else registered[site] - rng.randrange(14)
            for _ in range(2)
        ]
        yield call_id, site, call_name, name, *participants, rng.choice(
            [False, False, None, True]
        )


def _corrupt_rows(rng, rows):
    """Return the rows with some values replaced by nulls, dangling references or values from other rows."""

    def corrupt_row(row):
        index = rng.randrange(len(row))
        bad_value = rng.choice(
            [None, rng.choice(rows)[index], "?" if isinstance(row[index], str) else 404]
        )
        return (*row[:index], bad_value, *row[index + 1 :])

    return _shuffle_with_duplicates(
        rng, [corrupt_row(row) if rng.random() < 0.12 else row for row in rows]
    )


def _format_dump_line(row):
    escapes = str.maketrans(
        {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r", "\v": r"\v"}
    )
    return "\t".join(
        r"\N" if value is None else str(value).translate(escapes) for value in row
    )


def _generate_dump_lines(rng, tournaments, players, matches):
    players = [
        (
            player_id,
            rng.choice([name] * 20 + [r"\N", r"\.", r"\\n", "a\vb"]),
            tournament_id,
        )
        for player_id, name, tournament_id in players
    ]
    tables = {
        "tournaments": tournaments,
        "players": _corrupt_rows(rng, players),
        "matches": _corrupt_rows(rng, matches),
    }
    lines = [
        (name, _format_dump_line(row)) for name, rows in tables.items() for row in rows
    ]
    # Most of these ids overflow 32 bits, so repeat the rows with smaller ids.
    lines += [(name, line.replace(str(LARGE_ID)[:-4], "")) for name, line in lines]
    # Add deliberately malformed lines.
    for name, line in rng.sample(lines[len(lines) // 2 :], 12):
        malformed = [
            None,
            "",
            line[:-1],
            f"{line}\r",
            f"{line}\t",
            f" {line}",
            f"00{line}",
            f"{line}\\",
            f"{line}.0",
        ]
        lines += [*((name, text) for text in malformed), (name.upper(), line)]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def generate_tables(seed):
    rng = random.Random(seed)
    tournaments, players, matches, rosters = _generate_base_tables(rng)
    reports = [
        (
            *row,
            rng.choice([None, _random_timestamp(rng), _random_timestamp(rng)]),
            _random_timestamp(rng),
        )
        for row in _generate_results(rng, rosters, 260)
    ]
    requests = [
        (-n, rng.choice(EDGE_CASE_NAMES) if n % 4 else None, _random_timestamp(rng))
        for n in range(9)
    ]
    tournament_ids = [None, None, -3, 0, 5, LARGE_ID + 2, LARGE_ID + 3, 404]
    registrations = [
        (
            7 * n,
            rng.choice([*EDGE_CASE_NAMES, None]),
            rng.choice(tournament_ids),
            _random_timestamp(rng),
        )
        for n in range(90)
    ]
    return {
        "tournaments": tournaments,
        "players": players,
        "match_records": matches,
        "tournament_requests": _shuffle_with_duplicates(rng, requests),
        "registrations": _shuffle_with_duplicates(rng, registrations),
        "match_reports": _shuffle_with_duplicates(rng, reports),
        "report_lines": _lines(rng, rosters),
        "call_log": _shuffle_with_duplicates(rng, list(_generate_calls(rng))),
        "archive_tournaments": [
            *tournaments,
            (5, "twin"),
            (None, "no id"),
            (77, None),
            tournaments[0],
        ],
        "archive_players": _corrupt_rows(rng, players),
        "archive_matches": _corrupt_rows(
            rng, [*matches, (1, 2, rosters[2][0], rosters[2][0], None)]
        ),
        "dump_lines": _generate_dump_lines(rng, tournaments, players, matches),
    }
