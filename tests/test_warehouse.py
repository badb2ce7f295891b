"""Tests that bucketing, partitioning and Bloom filters reduce shuffles and scans in store and warehouse queries."""

import re

import pytest

from tests.support import (
    assert_matches_query,
    assert_same_rows,
    event_log,
    settings,
    collect_tuples,
)
from tests.test_scale import CLUSTER_LIKE_CONF, get_final_plan
from wallchart.cli import main
from wallchart.errors import StoreError
from wallchart.operators import standings
from wallchart.queries.catalog import QUERIES
from wallchart.runtime import pruning
from wallchart.sources.store import Store
from wallchart.sources.warehouse import Warehouse


def generate_history(spark, num_tournaments):
    """Generate four-player, ten-match tournaments. The last includes three guests spread across earlier ones."""
    matches_df = spark.range(0, 10 * num_tournaments, 1, 2).selectExpr(
        "id", "id DIV 10 AS tournament", "tournament * 4 AS player1"
    )
    player2_expr = f"if(id >= {10 * num_tournaments - 3}, ({10 * num_tournaments} - id) * {num_tournaments}, player1 + 1 + id % 3) AS player2"
    return {
        "tournaments": spark.range(0, num_tournaments, 1, 1).selectExpr(
            "id", "'T' AS name"
        ),
        "players": spark.range(0, 4 * num_tournaments, 1, 2).selectExpr(
            "id", "'P' AS name", "id DIV 4 AS tournament"
        ),
        "match_records": matches_df.selectExpr("*", player2_expr, "player1 AS winner"),
    }


def find_shuffled_scans(node, shuffled=False):
    """Yield the names of scan nodes whose output reaches an exchange before a join."""
    if node["nodeName"].startswith("Scan") and shuffled:
        yield node["nodeName"]
    shuffled = (
        "Exchange" in node["nodeName"] or shuffled and "Join" not in node["nodeName"]
    )
    for child in node["children"]:
        yield from find_shuffled_scans(child, shuffled)


def test_standings_use_skew_join_without_shuffling_players(spark, tmp_path, capsys):
    ids_df = spark.range(0, 6000, 1, 8)
    records = {
        "tournaments": spark.range(1, 2).selectExpr("id", "'Open' AS name"),
        "players": ids_df.selectExpr("id", "'P' AS name", "1L AS tournament"),
        "match_records": ids_df.where("id > 0").selectExpr(
            "id", "1L tournament", "0L player1", "id player2", "0L winner"
        ),
    }
    warehouse = Warehouse.write(records, str(tmp_path / "warehouse"))
    with settings(spark, CLUSTER_LIKE_CONF), event_log(spark, tmp_path) as log:
        plan = get_final_plan(QUERIES["standings"](spark, warehouse), capsys)
    assert "skew=true" in plan and plan.count("SelectedBucketsCount: 8 out of 8") == 2
    shuffled_scans = list(find_shuffled_scans(log.plans[-1]))
    assert shuffled_scans and not [scan for scan in shuffled_scans if "players" in scan]


@pytest.mark.parametrize("layout", ["store", "warehouse"])
def test_current_standings_scan_size_does_not_scale_with_history(
    spark, tmp_path, layout
):
    rows_read = []
    for num_tournaments in (20_000, 200_000):
        records = generate_history(spark, num_tournaments)
        root = str(tmp_path / str(num_tournaments))
        if layout == "store":
            store = Store(spark, root)
            for name, df in records.items():
                store.append(name, df)
        source = (
            store.as_source()
            if layout == "store"
            else Warehouse.write(records, root, matches_per_era=50_000)
        )
        with event_log(spark, tmp_path) as log:
            results = collect_tuples(
                QUERIES["player_standings"](spark, source).select(
                    "wins", "total_matches"
                )
            )
        assert (results[0], len(results)) == ((10, 10), 4)
        rows_read.append(log.rows_read)
    # Allow some tolerance: Parquet pages are read whole, and the last page of each file varies in size.
    assert rows_read[1] < 1.6 * rows_read[0]


def test_partitions_are_pruned_to_requested_tournaments(spark, tmp_path):
    warehouse = Warehouse.write(
        generate_history(spark, 1000), str(tmp_path / "warehouse"), matches_per_era=1000
    )
    matches_df = warehouse.matches_in(spark, [(5, 5), (250, 260)])
    assert (len(warehouse["match_records"]), matches_df.count()) == (8, 120)
    assert sorted(
        {re.search(r"era=(\d+)", path)[1] for path in matches_df.inputFiles()}
    ) == ["0", "1", "2"]
    assert warehouse.matches_in(spark, []).count() == 0


def test_bloom_filters_prune_lookup_when_player_id_is_uncorrelated_with_tournament(
    spark, tmp_path
):
    players_df = spark.range(80_000).selectExpr(
        "id", "'P' AS name", "id * 7919 % 1000 AS tournament"
    )
    warehouse = Warehouse.write(
        generate_history(spark, 4) | {"players": players_df},
        str(tmp_path / "warehouse"),
    )
    with event_log(spark, tmp_path) as log:
        assert (
            warehouse.players(spark)
            .where(pruning.in_ranges("id", [(40_000, 40_000)]))
            .count()
            == 1
        )
    assert log.rows_read < 80_000 / 4


def test_warehouse_returns_same_results_without_existing_catalog_tables(
    spark, filled, awkward_dir, tmp_path
):
    root = str(tmp_path / "the club's warehouse")
    assert main(["warehouse", filled.root, root, "--buckets", "3"]) == 0
    for catalog_table in spark.catalog.listTables(pattern="wallchart_players_*_3"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    for name in ("rankings", "swiss_pairings"):
        assert main(["query", name, root, "--output", str(tmp_path / name)]) == 0
        assert_matches_query(
            spark.read.parquet(str(tmp_path / name)), name, awkward_dir
        )
    with pytest.raises(StoreError, match="new folder"):
        Warehouse.write(filled.records(), root)


def test_standings_are_unchanged_when_guest_lookup_limit_is_exceeded(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(standings, "MAX_GUESTS_LOOKED_UP", 1)
    assert_matches_query(
        QUERIES["player_standings"](spark, awkward_dir), "player_standings", awkward_dir
    )


@pytest.mark.parametrize("most_ranges", [3, 512])
def test_ranges_cover_every_value(spark, monkeypatch, most_ranges):
    monkeypatch.setattr(pruning, "MAX_RANGES", most_ranges)
    expected = [(n**3 * 11,) for n in range(-20, 21)] + [
        (2**63 - 1,),
        (-(2**63),),
        (4095,),
        (4096,),
    ]
    values_df = spark.createDataFrame([*expected, (None,)], "id long")
    assert_same_rows(values_df.where(pruning.near("id", values_df)).collect(), expected)
    covered_count = (
        spark.range(-90_000, 90_000).where(pruning.near("id", values_df)).count()
    )
    assert (covered_count <= 64 * len(expected)) == (most_ranges == 512)
