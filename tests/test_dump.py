"""Tests for exporting and importing bulk-load dumps for a database with 32-bit ids."""

import json
import re
from itertools import product

import pytest

from tests.support import assert_same_rows, table, collect_tuples
from wallchart.cli import main
from wallchart.errors import StoreError
from wallchart.operators.comparison import compare_records
from wallchart.operators.dump_lines import decode_lines
from wallchart.operators.standings import published, standings
from wallchart.plans import dump
from wallchart.plans.ingest import start_tournaments
from wallchart.sources.store import Store


@pytest.fixture
def club(spark, store):
    records = {
        "tournaments": [(2**40, "Late"), (-5, "")],
        "players": [(70, 'a\\b\t"c"\r\n', 2**40), (9, r"\N", 2**40)],
        "match_records": [(2**50, 2**40, 70, 9, None), (8, -5, 9, None, 9)],
    }
    for name, rows in records.items():
        store.append(name, table(spark, name, rows))
    return store


def test_export_renumbers_ids_and_escapes_fields(club, tmp_path):
    def read_lines(name):
        return sorted(
            b"".join(
                path.read_bytes() for path in (tmp_path / "dump" / name).glob("*.txt")
            ).splitlines()
        )

    dump.export_dump(club, str(tmp_path / "dump"))
    assert read_lines("tournaments") == [b"1\t", b"2\tLate"]
    assert read_lines("players") == [b"1\t\\\\N\t2", b'2\ta\\\\b\\t"c"\\r\\n\t2']
    assert read_lines("matches") == [b"1\t1\t1\t\\N\t1", b"2\t2\t2\t1\t\\N"]
    assert json.loads((tmp_path / "dump/next_ids.json").read_text()) == {
        "tournaments": 3,
        "players": 3,
        "matches": 3,
    }
    with pytest.raises(StoreError, match="new folder"):
        dump.export_dump(club, str(tmp_path / "dump"))


def test_export_writes_nothing_on_id_overflow(club, tmp_path, monkeypatch):
    monkeypatch.setattr(dump, "MAX_ID", 1)
    with pytest.raises(StoreError, match="32-bit"):
        dump.export_dump(club, str(tmp_path / "dump"))
    assert not (tmp_path / "dump").exists()


def test_field_decoding_matches_left_to_right_reference(spark):
    def decode_field(field):
        if field == r"\N" or not re.fullmatch(r"([^\\\r\n]|\\[\\bfnrtv])*", field):
            return None, field == r"\N"
        return (
            re.sub(
                r"\\(.)",
                lambda escape: "\\\b\f\n\r\t\v"[r"\bfnrtv".index(escape[1])],
                field,
            ),
            True,
        )

    fields = [
        "".join(chars)
        for length in range(6)
        for chars in product("\\tnN \r", repeat=length)
    ]
    fields += [r"\b\f\v\r", r"\.", "\v 😀", "a\nb", r"\\" * 50_000, "\\" * 50_001]
    lines_df = table(
        spark,
        "dump_lines",
        [(n, "tournaments", f"1\t{field}") for n, field in enumerate(fields)],
    )
    assert collect_tuples(
        decode_lines(lines_df).orderBy("line_id").select("name", "readable")
    ) == list(map(decode_field, fields))


def test_numeric_fields_accept_only_plain_32_bit_integers(spark):
    valid = {
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
        "0" * 30 + "7": 7,
        "-0": 0,
        r"\N": None,
    }
    invalid = [
        "2147483648",
        "-2147483649",
        "+1",
        " 1",
        "1 ",
        "1\n",
        "1.0",
        "1e3",
        "",
        "-",
        "٣",
        "9" * 30,
        r"\n",
    ]
    lines_df = table(
        spark,
        "dump_lines",
        [
            (n, "tournaments", f"{field}\tT")
            for n, field in enumerate([*valid, *invalid])
        ],
    )
    expected = [(number, "T") for number in valid.values()] + [(None, None)] * len(
        invalid
    )
    assert (
        collect_tuples(decode_lines(lines_df).orderBy("line_id").select("id", "name"))
        == expected
    )


def test_import_is_idempotent_and_rejects_invalid_lines(spark, store):
    # Some of these lines are intentionally invalid.
    cases = [
        ("tournaments", "7\tOpen", "loaded"),
        ("tournaments", "007\tOpen", "loaded"),
        ("tournaments", "8\tA", "duplicate_id"),
        ("tournaments", "8\t\\N", "not_null"),
        ("players", "1\t\t7", "loaded"),
        ("players", "2\t\\\\N\t7", "loaded"),
        ("players", "3\tC\t8", "foreign_key"),
        ("players", "4\tD\t7\r", "malformed"),
        ("matches", "5\t7\t2\t1\t2", "loaded"),
        ("matches", "6\t7\t1\t1\t1", "self_play"),
        ("matches", "9\t7\t1\t4\t\\N", "foreign_key"),
        ("match_records", "10\t7\t1\t2\t1", "malformed"),
        ("players", None, "malformed"),
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(cases)]
    lines_df = table(spark, "dump_lines", rows)
    for _ in range(2):
        dump.import_dump(store, lines_df, "night").close()
    assert_same_rows(
        store.table("refused_dump_lines").collect(),
        [row for row in rows if row[-1] != "loaded"],
    )
    assert collect_tuples(spark.table("standings")) == [
        (7, 2, r"\N", 1, 1, 0),
        (7, 1, "", 0, 1, 1),
    ]
    assert [store.last_id(name) for name in store.records()] == [7, 2, 5]
    with pytest.raises(StoreError, match="in use"):
        dump.import_dump(store, lines_df, "another")


def test_store_round_trips_through_dump_and_accepts_new_writes(
    spark, filled, tmp_path, capsys
):
    def collect_standings(store):
        standings_df = published(
            standings(store.table("players"), store.table("match_records"))
        )
        return collect_tuples(standings_df.drop("tournament", "player_id"))

    first_path = str(tmp_path / "first")
    second_path = str(tmp_path / "second")
    for source, target in ((filled.root, first_path), (first_path, second_path)):
        assert main(["dump", source, f"{target}-dump"]) == 0
        assert main(["load-dump", target, f"{target}-dump"]) == 0
    assert collect_standings(Store.open(spark, first_path)) == collect_standings(filled)
    assert main(["compare", first_path, second_path]) == 0
    assert "set aside" not in capsys.readouterr().out

    receipts = start_tournaments(
        Store.open(spark, second_path),
        table(spark, "tournament_requests", [(1, "Next")]),
    )
    assert receipts.accepted().first().id == 10
    assert main(["compare", first_path, second_path]) == 1
    assert "differ: 1 tournaments only_right" in capsys.readouterr().err


def test_compare_records_reports_missing_and_changed_rows(spark):
    def create_tables(**tables):
        return {name: table(spark, name, rows) for name, rows in tables.items()}

    left = create_tables(
        tournaments=[(1, "Open")],
        players=[(1, "Zoë", 1), (2, "Bo", 1), (3, "Cy", 1)],
        match_records=[(1, 1, 1, 2, 1)],
    )
    right = create_tables(
        tournaments=[(1, "Open"), (2, "")],
        players=[(1, "Zoe\N{COMBINING DIAERESIS}", 1), (2, "Bo", 1)],
        match_records=[(1, 1, 1, 2, None)],
    )
    expected = [
        ("tournaments", 2, "only_right", None),
        ("players", 1, "changed", "name"),
        ("players", 3, "only_left", None),
        ("matches", 1, "changed", "winner"),
        ("standings", 1, "changed", "player_name,wins"),
        ("standings", 2, "changed", "omw"),
        ("standings", 3, "only_left", None),
    ]
    assert_same_rows(compare_records(left, right).collect(), expected)
