"""Tests for the SQL interface: the opponents table function, the current pairings view and query result export."""

import io
import random
import re

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from tests.awkward import write_tables
from tests.support import (
    assert_matches_query,
    event_log,
    match_rows,
    settings,
    collect_tuples,
)
from tests.test_scale import CLUSTER_LIKE_CONF, get_final_plan
from wallchart.cli import main
from wallchart.plans.maintenance import delete_matches
from wallchart.plans.views import StoreViews, register_store_views
from wallchart.queries.catalog import QUERIES
from wallchart.queries.workspace import create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.answers import (
    print_query_result,
    read_query_result,
    write_query_result,
)

NAMES = ["", "null", "a\tb\r\n\\N" + "é😀" * 3000]


@pytest.fixture
def trio(spark, tmp_path):
    """Create a store with three players who have each had a bye."""
    players = [(player_id, name, 1) for player_id, name in enumerate(NAMES, 1)]
    match_records = match_rows("1>bye 2>bye 3>bye 1>bye 1>2 2>1 3=1")
    tables = {
        "tournaments": [(1, "Open")],
        "players": players,
        "match_records": match_records,
    }
    return create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    )


def test_opponents_of_returns_one_row_per_opponent_and_pushes_down_player_filter(
    spark, trio, capsys
):
    with register_store_views(trio) as views, settings(
        spark, {"spark.sql.maxMetadataStringLength": 1000}
    ):
        assert collect_tuples(
            views.sql("SELECT * FROM opponents_of(1, 1) ORDER BY 1")
        ) == [(None,), (2,), (3,)]
        assert (
            collect_tuples(
                views.sql(
                    "SELECT * FROM opponents_of(1, 2) UNION ALL SELECT * FROM opponents_of(NULL, 1)"
                )
            )
            == []
        )
        counts_df = views.sql(
            "SELECT id, count(opponent) FROM players, LATERAL opponents_of(id, tournament) GROUP BY id"
        )
        assert dict(collect_tuples(counts_df)) == {1: 2, 2: 1, 3: 1}
        scans = re.findall(
            "FileScan.*",
            get_final_plan(views.sql("SELECT * FROM opponents_of(3, 1)"), capsys),
        )
    assert [re.findall(r"EqualTo\((player.),3\)", scan) for scan in scans] == [
        ["player1"],
        ["player2"],
    ]


def test_opponent_count_avoids_array_aggregation_and_cross_joins(
    spark, awkward_dir, capsys
):
    QUERIES["follow_store_in_sql"](spark, awkward_dir).explain()
    assert not re.search("collect_|Cartesian|NestedLoop", capsys.readouterr().out)


def test_current_pairings_view_is_lazy_and_raises_only_on_action(spark, trio, tmp_path):
    with event_log(spark, tmp_path) as log:
        views = register_store_views(trio)
        pairings_df = views.sql("SELECT * FROM current_pairings")
    with views:
        assert (log.jobs, views.sql("SELECT * FROM standings").count()) == (0, 3)
        for action in (pairings_df.collect, pairings_df.count):
            with pytest.raises(
                SparkRuntimeException, match="No possible bye player found."
            ):
                action()
        delete_matches(trio)
        assert collect_tuples(
            views.sql("SELECT board, id1, id2 FROM current_pairings")
        ) == [(1, 2, 3), (2, 1, None)]


@pytest.mark.parametrize("size", [400, 401])
def test_current_pairings_view_handles_player_ids_spanning_many_blocks(
    spark, tmp_path, size
):
    rng = random.Random(size)
    player_ids = rng.sample(range(-300_000, 600_000), size)
    matchups = [rng.sample([*player_ids, 10**6], 2) for _ in range(300)] + [
        (player, None) for player in player_ids[::2]
    ]
    match_records = [
        (match_id, 2, *matchup, rng.choice([matchup[0], None]))
        for match_id, matchup in enumerate(matchups)
    ]
    tables = {
        "tournaments": [(1, "Old"), (2, "New")],
        "players": [
            (10**6, "Guest", 1),
            *((player, str(player), 2) for player in player_ids),
        ],
        "match_records": [(-1, 1, 10**6, None, 10**6), *match_records],
    }
    input_dir = write_tables(tmp_path, tables)
    with register_store_views(
        create_store_from_tables(spark, input_dir, *RECORD_TABLES)
    ) as views:
        assert_matches_query(
            views.sql("SELECT * FROM current_pairings"), "current_pairings", input_dir
        )


def test_query_reads_latest_commit_without_waiting_for_background_refresh(trio):
    with StoreViews(trio, every=3600) as views:
        before_delete_df = views.sql("SELECT count(*) FROM match_records")
        delete_matches(trio)
        assert (
            collect_tuples(before_delete_df),
            collect_tuples(views.sql("SELECT count(*) FROM match_records")),
        ) == ([(7,)], [(0,)])


def test_store_views_are_read_only_and_not_replaced_by_catalog_queries(
    spark, trio, awkward_dir
):
    with register_store_views(trio) as views:
        with pytest.raises(AnalysisException):
            views.sql("INSERT INTO players VALUES (4, 'D', 1)")
        QUERIES["standings"](spark, awkward_dir)
        assert spark.table("standings").count() == 3


def test_query_result_preserves_order_across_partitions_and_files(spark, tmp_path):
    sorted_df = (
        spark.range(0, 6000, 1, 4).selectExpr("id * 7919 % 6000 AS n").orderBy("n")
    )
    output = io.BytesIO()
    with settings(
        spark, {**CLUSTER_LIKE_CONF, "spark.sql.files.maxRecordsPerFile": 300}
    ):
        write_query_result(sorted_df, str(tmp_path / "answer"))
        print_query_result(sorted_df, output)
    assert len(list(tmp_path.glob("answer/*.parquet"))) >= 20
    assert sorted(
        collect_tuples(read_query_result(spark, str(tmp_path / "answer")))
    ) == [(n + 1, n) for n in range(6000)]
    assert output.getvalue().decode().split() == ["n", *map(str, range(6000))]


def test_tie_break_export_handles_guests_null_keys_self_play_and_duplicate_ids(
    spark, tmp_path
):
    players = [
        (1, "Low guest", 2),
        (2, None, 1),
        (3, "", 1),
        (3, "Twin", 2),
        (4, "High guest", 2),
        (5, "Lost", None),
    ]
    games = [
        (1, 1, 2, 2),
        (1, 1, 2, 2),
        (1, 4, 2, 4),
        (1, 2, 2, None),
        (1, 2, 3, None),
        (1, 0, 3, 0),
        (1, 3, 9, 9),
    ]
    games += [
        (1, None, 3, None),
        (2, 4, None, 4),
        (None, 5, 2, 5),
        (1, None, None, None),
    ]
    tables = {
        "tournaments": [(1, "Open")],
        "players": players,
        "match_records": [(1, *game) for game in games],
    }
    result_rows = sorted(
        collect_tuples(
            QUERIES["deliver_sql_answer"](spark, write_tables(tmp_path, tables))
        )
    )
    assert [row[1:] for row in result_rows] == [
        (1, 2, None, 3, 1, "Low guest", 0),
        (1, 2, None, 3, 2, None, 2),
        *((1, 2, None, 3, 3, row[6], 0) for row in result_rows[2:4]),
        (1, 2, None, 3, 4, "High guest", 1),
        (1, 3, "", 2, 0, None, None),
        (1, 3, "", 2, 2, None, 2),
        (1, 3, "", 2, 9, None, None),
        (1, 3, "", 2, None, None, None),
        (2, 4, "High guest", 0, None, None, None),
    ]
    assert {row[6] for row in result_rows[2:4]} == {
        "",
        "Twin",
    }, "entries under one id come in either order"


def test_query_result_supports_arbitrary_column_names_and_types(spark, tmp_path):
    df = spark.sql(
        "SELECT 1 AS a, 2 AS A, 3 AS a_2, NULL, array(1, NULL), X'00FF' AS `b.c`"
    )
    write_query_result(df, str(tmp_path / "answer"))
    result_df = read_query_result(spark, str(tmp_path / "answer"))
    assert result_df.columns[:4] == ["row_no", "a", "A_3", "a_2"]
    assert collect_tuples(result_df) == [(1, 1, 2, 3, None, [1, None], b"\x00\xff")]
    print_query_result(df, output := io.BytesIO())
    assert output.getvalue().splitlines()[1] == b"1\t2\t3\t\\N\t[1,null]\t00FF"
    write_query_result(df.limit(0), str(tmp_path / "nothing"))
    assert read_query_result(spark, str(tmp_path / "nothing")).count() == 0


def test_cli_prints_untruncated_values_and_reports_errors(trio, capsys, monkeypatch):
    assert (
        main(
            [
                "sql",
                trio.root,
                "SELECT name, nullif(id, 2) AS id FROM players ORDER BY players.id",
            ]
        )
        == 0
    )
    assert (
        capsys.readouterr().out
        == "name\tid\n\t1\nnull\t\\N\n" + r"a\tb\r\n\\N" + "é😀" * 3000 + "\t3\n"
    )
    monkeypatch.setattr(
        "sys.stdin",
        io.StringIO(
            "SELECT * FROM current_pairings\n\nSELECT count(*) n FROM players\n"
        ),
    )
    assert main(["sql-shell", trio.root]) == 0
    captured = capsys.readouterr()
    assert captured.out == "n\n3\n" and "No possible bye player found." in captured.err
