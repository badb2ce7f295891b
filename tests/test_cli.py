"""End-to-end CLI tests, from adopting a store to exporting sheets."""

import pytest

from tests.awkward import write_tables
from tests.support import assert_same_rows, run_sql
from wallchart.cli import main
from wallchart.queries.catalog import sql_of
from wallchart.sources.sheets import read_sheets


def test_closes_round_and_exports_sheets(spark, awkward_dir, tmp_path, capsys):
    store_path = str(tmp_path / "store")
    assert main(["adopt", store_path, awkward_dir]) == 0
    assert (
        main(["close-round", store_path, f"{awkward_dir}/match_reports.parquet"]) == 0
    )
    assert (
        main(
            ["follow", "standings", store_path, f"{awkward_dir}/match_reports.parquet"]
        )
        == 0
    )
    assert main(["pair", store_path]) == 0
    assert main(["export-sheets", store_path, str(tmp_path / "venue")]) == 0
    sheets_df = read_sheets(spark, capsys.readouterr().out.strip()).drop(
        "tournament_name"
    )
    assert_same_rows(
        sheets_df.collect(), run_sql(sql_of("close_round"), awkward_dir).fetchall()
    )

    assert main(["sql", store_path, "SELECT DISTINCT reason FROM refused_reports"]) == 0
    assert main(["show-standings", store_path, "--all-tournaments", "--rows", "3"]) == 0
    stdout = capsys.readouterr().out
    assert "unknown_player" in stdout
    assert "top 3 rows" in stdout

    assert main(["delete-players", store_path]) == 1
    assert "delete the matches first" in capsys.readouterr().err


def test_write_produces_receipts_and_store_supports_named_queries(
    spark, tmp_path, capsys
):
    store_path = str(tmp_path / "store")
    feeds = {
        "tournament_requests": [(1, "Open")],
        "registrations": [(1, "Ada"), (2, None), (3, "Bo")],
        "match_reports": [(1, None, 2, 1)],
    }
    paths = [f"{write_tables(tmp_path, feeds)}/{name}.parquet" for name in feeds]
    assert main(["reset", store_path]) == 0
    assert main(["query", "current_pairings", store_path]) == 1
    assert main(["query", "refused_reports", store_path]) == 1
    stderr = capsys.readouterr().err
    assert "No tournament exists" in stderr and "a store offers only" in stderr

    options = [
        "--requests",
        paths[0],
        "--registrations",
        paths[1],
        "--reports",
        paths[2],
    ]
    assert (
        main(["write", store_path, *options, "--receipts", str(tmp_path / "receipts")])
        == 0
    )
    assert "registrations: 2 accepted, 1 refused; ids 1 to 2" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "receipts/registrations")).count() == 3
    expected = {
        "count_players": [(1, 2)],
        "played_opponents": [(1, 1, "2"), (1, 2, "1")],
        "swiss_pairings": [(1, 1, 2, "Bo", 1, "Ada")],
    }
    for name, rows in expected.items():
        assert main(["query", name, store_path, "--output", str(tmp_path / name)]) == 0
        assert_same_rows(spark.read.parquet(str(tmp_path / name)).collect(), rows)


def test_query_writes_parquet_output(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "query",
                "count_players",
                awkward_dir,
                "--output",
                str(tmp_path / "counts"),
            ]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 9


@pytest.mark.parametrize(
    ("arguments", "hint"),
    [(["pair"], "no store"), (["query", "swiss"], "swiss_pairings")],
)
def test_invalid_arguments_fail_with_hint(spark, tmp_path, capsys, arguments, hint):
    assert main([*arguments, str(tmp_path)]) == 1
    assert hint in capsys.readouterr().err
