"""Tests for JSON Lines upload ingestion and CSV sheet export. All malformed input is synthetic."""

import csv
import random
from itertools import product
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import assert_same_rows, table, collect_tuples
from wallchart.operators.uploads import parse_lines
from wallchart.plans.ingest import load_report_lines
from wallchart.plans.rounds import get_current_sheets_path, export_sheets
from wallchart.sources.sheets import read_sheets
from wallchart.sources.store import Store
from wallchart.sources.uploads import read_upload_folder

VALID_LINES = {
    '{"report_id":1}': (1, None, None, None, None),
    ' {"is_draw" : true ,\t"player2":-0,"report_id":2 }\r\n': (2, None, None, 0, True),
    '{"report_id":9223372036854775807,"player1":-9223372036854775808}': (
        2**63 - 1,
        None,
        -(2**63),
        None,
        None,
    ),
    '{"report_id":"x","report_id":3}': (3, None, None, None, None),
    '{"report_id":3,"player1":5,"player1":null,"report_id":4}': (
        4,
        None,
        None,
        None,
        None,
    ),
    '{"report_\\u0069d":5,"Player1":"x","more":{"player1":[1e999]}}': (
        5,
        None,
        None,
        None,
        None,
    ),
    '{"report_id":6,"note":' + "9" * 5000 + "}": (6, None, None, None, None),
    '{"deep":'
    + '[{"]":' * 20_000
    + '"\\"["'
    + "}]" * 20_000
    + ',"report_id":7}': (7, None, None, None, None),
}
MALFORMED_LINES = [
    "{}",
    "null",
    "7",
    '[{"report_id":1}]',
    '{"report_id":null}',
    '{"Report_id":1}',
    '{"report_id":1,"report_id":null}',
    '{"report_id":1.0}',
    '{"report_id":1e2}',
    '{"report_id":"1"}',
    '{"report_id":true}',
    '{"report_id":01}',
    '{"report_id":+1}',
    '{"report_id":9223372036854775808}',
    '{"report_id":1,"is_draw":0}',
    '{"report_id":1,}',
    '{"report_id":1} x',
    '{"report_id":1}{"report_id":2}',
    "{'report_id':1}",
    '{"report_id":1,"note":NaN}',
    '{"report_id":1,"note":"a\tb"}',
    '\N{BYTE ORDER MARK}{"report_id":1}',
    '{"report_id":1}\x0c',
    "\xa0",
    '{"report_id":1',
    *(
        '{"report_id":1,"deep":' + "[" * 20_000 + inner + "]" * 20_000 + "}"
        for inner in ("1,", "[", "]", "[}", "1[]")
    ),
    '{"report_id":1,"player1":' + "[" * 20_000 + "]" * 20_000 + "}",
]


def parsed(spark, lines):
    parsed_df = parse_lines(
        table(
            spark, "report_lines", [(n, "upload", line) for n, line in enumerate(lines)]
        )
    )
    return {row[2]: row[3:] for row in collect_tuples(parsed_df)}


def test_lines_are_parsed_strictly(spark):
    null_fields = (None,) * 5
    expected = {line: ("ok", *values) for line, values in VALID_LINES.items()}
    expected |= dict.fromkeys(MALFORMED_LINES, ("malformed", *null_fields))
    expected |= dict.fromkeys([None, "", " \t\r\n"], ("blank", *null_fields))
    assert parsed(spark, expected) == expected


def test_parser_matches_reference_on_single_character_edits(spark):
    valid_line = '{"report_id":10,"tournament":null,"player1":-7, "player2": 922337203685477580,"is_draw":false}'
    edits = product(range(len(valid_line) + 1), (0, 1), ["", *' \n",:{}[-0189.e'])
    lines = {
        valid_line[:pos] + text + valid_line[pos + num_deleted :]
        for pos, num_deleted, text in edits
    }
    assert parsed(spark, lines) == {
        line: brute_force.parse_report_line(line) for line in lines
    }


def test_upload_folder_is_loaded_line_by_line(spark, store, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "hall a+b.jsonl").write_bytes(b'{"report_id":1}\r\n\nnot json\n')
    (tmp_path / "in" / "lobby.jsonl").write_bytes(
        b'\xff\xfe\n{"report_id":2,\r"player1":8}'
    )
    lines_df = load_report_lines(store, read_upload_folder(spark, str(tmp_path / "in")))
    assert sorted(
        collect_tuples(lines_df.select("line_id", "file_name", "status"))
    ) == [
        (1, "hall a+b.jsonl", "ok"),
        (2, "hall a+b.jsonl", "blank"),
        (3, "hall a+b.jsonl", "malformed"),
        (4, "lobby.jsonl", "malformed"),
        (5, "lobby.jsonl", "ok"),
    ]
    assert sorted(
        collect_tuples(store.table("uploaded_reports").select("report_id", "player1"))
    ) == [(1, None), (2, 8)]
    assert sorted(
        collect_tuples(
            store.table("refused_lines").selectExpr("line_id", "hex(line_text)")
        )
    ) == [
        (3, b"not json".hex().upper()),
        (4, "FFFE"),
    ]


def test_later_upload_overwrites_only_reuploaded_files(spark, store):
    def load(*lines):
        load_report_lines(
            store,
            table(spark, "report_lines", [(n, *line) for n, line in enumerate(lines)]),
        )
        output_dfs = store.table("uploaded_reports").select(
            "file_name", "report_id"
        ), store.table("refused_lines")
        return sorted(collect_tuples(output_dfs[0])), sorted(
            row.file_name for row in output_dfs[1].collect()
        )

    load(("a", '{"report_id":1}'), ("a", "?"), ("b", '{"report_id":2}'), ("b", "?"))
    assert load(("b", '{"report_id":3}'), ("c", "?")) == (
        [("a", 1), ("b", 3)],
        ["a", "c"],
    )


def assert_names_round_trip(spark, names, destination):
    boards = [
        (n, 1, 2**63 - 1 - n, name, *((n, name) if n % 3 else (None, None)))
        for n, name in enumerate(names * 3)
    ]
    tournaments_df = table(
        spark, "tournaments", [(n, name) for n, name in enumerate(names * 3)]
    )
    sheets_dir = export_sheets(
        table(spark, "boards", random.sample(boards, len(boards))),
        tournaments_df,
        str(destination),
    )
    expected = [(board[0], board[3], *board[1:]) for board in boards]
    assert_same_rows(read_sheets(spark, sheets_dir).collect(), expected)
    return sheets_dir, expected


def test_sheets_preserve_special_characters_for_spark_and_csv_readers(spark, tmp_path):
    chars = ["", " ", '"', "\\", ",", "\r", "\n", "\t", "a", "#", "\0"]
    names = [
        "null",
        "\N{BYTE ORDER MARK}",
        "🎲" * 9000,
        *map("".join, product(chars, repeat=3)),
    ]
    sheets_dir, expected = assert_names_round_trip(spark, names, tmp_path)

    csv_rows = []
    for path in sorted(Path(sheets_dir.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += [tuple(row.values()) for row in csv.DictReader(file)]
    assert csv_rows == [
        tuple("" if value is None else str(value) for value in row) for row in expected
    ]


@settings(max_examples=3, deadline=None, database=None, derandomize=True)
@given(names=st.lists(st.text(), min_size=50, max_size=50))
def test_sheets_round_trip_arbitrary_text(spark, tmp_path_factory, names):
    assert_names_round_trip(spark, names, tmp_path_factory.mktemp("sheets"))


def test_new_export_replaces_previous_export(spark, tmp_path):
    assert_names_round_trip(spark, ["old", "older"], tmp_path)
    sheets_dir, _ = assert_names_round_trip(spark, ["new"], tmp_path)
    assert get_current_sheets_path(Store.open(spark, str(tmp_path))) == sheets_dir
