"""Scalability tests for large, skewed data: sliced windows, skew joins, predicate pushdown and scratch tables."""

import re
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    event_log,
    read_players_and_matches,
    read_rows,
    settings,
    collect_tuples,
)
from wallchart.operators.standings import field_standings
from wallchart.queries.catalog import QUERIES
from wallchart.runtime import skew
from wallchart.runtime.scratch import frees_scratch, materialize, scratch_scope
from wallchart.runtime.session import ROWS_PER_TASK
from wallchart.sources.tables import load_players_and_matches

# Scale Spark's thresholds down to test-sized data, disable broadcast joins, and restore the Spark defaults that the
# library overrides.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": 0,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame: groups 0 and 1 each hold a third of the rows, and 1,000 others share the rest."""
    columns = [
        "if(id % 3 < 2, id % 3, 2 + id % 1000) AS g",
        "id * 7919 % 6000 AS o",
        "nullif(id % 11, 0) AS v",
    ]
    return spark.range(0, 6000, 1, 8).selectExpr(*columns)


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_sliced_measures_match_native_window_functions(lopsided, tiny_tasks):
    measures_df = skew.add_window_measures(
        lopsided,
        ["g"],
        [desc("o")],
        place=skew.group_row_number(),
        highest=skew.running_max("v"),
        size=skew.group_size(),
        lowest=skew.group_min(col("v") * col("o")),
    )
    running_window = "OVER (PARTITION BY g ORDER BY o DESC)"
    group_window = "OVER (PARTITION BY g)"
    window_exprs = [
        f"row_number() {running_window}",
        f"max(v) {running_window}",
        f"count(*) {group_window}",
        f"min(v * o) {group_window}",
    ]
    assert_same_rows(
        measures_df.collect(), lopsided.selectExpr("*", *window_exprs).collect()
    )


def test_skewed_window_is_balanced_across_partitions(lopsided, tiny_tasks):
    measures_df = skew.add_window_measures(
        lopsided, ["g"], ["o"], place=skew.group_row_number()
    )
    partition_sizes = (
        measures_df.groupBy(spark_partition_id()).agg(count("place")).collect()
    )
    assert max(size for _, size in partition_sizes) < 1.4 * 6000 / 8


def test_rows_are_numbered_consecutively_across_partitions(spark, lopsided):
    with settings(spark, CLUSTER_LIKE_CONF):
        numbered_df, last_row_number = skew.number_rows(
            lopsided, [desc("o")], "n", after=2**60
        )
    assert last_row_number == 2**60 + 6000
    assert sorted(collect_tuples(numbered_df.select("o", "n"))) == [
        (o, last_row_number - o) for o in range(6000)
    ]


def test_explode_range_emits_every_value_in_inclusive_range(spark):
    ranges_df = spark.createDataFrame([(3, 2), (5, 5), (-1, 2500)], "a long, b long")
    assert sorted(
        row.n for row in skew.explode_range(ranges_df, "a", "b", "n").collect()
    ) == sorted([5, *range(-1, 2501)])


def test_join_lookup_uses_skew_join_when_plain_join_does_not(spark, lopsided, capsys):
    group_counts_df = lopsided.groupBy("g").count()
    with settings(spark, CLUSTER_LIKE_CONF):
        assert "skew=true" not in get_final_plan(
            lopsided.join(group_counts_df, "g"), capsys
        )
        assert "skew=true" in get_final_plan(
            skew.join_lookup(lopsided, group_counts_df, ["g"]), capsys
        )


@pytest.fixture(scope="module")
def house(spark, tmp_path_factory):
    """Write a single-tournament dataset in which player 0 is a hot key, having played every other player."""
    input_dir = tmp_path_factory.mktemp("house")
    ids_df = spark.range(0, 6000, 1, 8)
    ids_df.selectExpr("id", "'P' AS name", "1L AS tournament").write.parquet(
        f"{input_dir}/players.parquet"
    )
    matches_df = ids_df.where("id > 0").selectExpr(
        "id", "1L AS tournament", "0L AS player1", "id AS player2", "0L AS winner"
    )
    matches_df.write.parquet(f"{input_dir}/match_records.parquet")
    return write_tables(input_dir, {"tournaments": [(1, "Open")]})


def test_tie_break_uses_skew_join_for_hot_player_key(spark, house, capsys):
    with settings(spark, CLUSTER_LIKE_CONF):
        assert "skew=true" in get_final_plan(
            QUERIES["opponent_match_wins"](spark, house), capsys
        )


@pytest.mark.parametrize(
    ("name", "hot_keys"),
    [
        ("iterated_opponent_strength", {"opponent"}),
        ("leader_win_chains", {"tournament", "tournament player1"}),
        ("suspicious_results", {"tournament", "tournament player1", "player1"}),
        ("export_pairing_sheets", {"tournament"}),
        ("deliver_sql_answer", {"player_id", "opponent"}),
    ],
)
def test_queries_use_skew_joins_for_hot_player_and_tournament_keys(
    spark, house, tmp_path, name, hot_keys
):
    def find_skew_join_keys(node):
        if join_match := re.match(
            r"\w+Join\(skew=true\) \[(.*?)\]", node["simpleString"]
        ):
            yield " ".join(re.findall(r"\b([a-z]\w*)#", join_match[1]))
        for child in node["children"]:
            yield from find_skew_join_keys(child)

    with settings(spark, {**CLUSTER_LIKE_CONF, ROWS_PER_TASK: 1000}), event_log(
        spark, tmp_path
    ) as log:
        QUERIES[name](spark, house).collect()
    assert hot_keys <= {
        keys for plan in log.plans for keys in find_skew_join_keys(plan)
    }


def test_win_graph_iterations_do_not_reshuffle_matches(spark, tmp_path):
    match_records = [(100 * a + b, 1, a, b, a) for a in range(100) for b in range(a)]
    input_dir = write_tables(
        tmp_path,
        {
            "players": [(player, "P", 1) for player in range(100)],
            "match_records": match_records,
        },
    )
    with settings(spark, {ROWS_PER_TASK: 2000}), event_log(spark, tmp_path) as log:
        QUERIES["win_graph_scores"](spark, input_dir).collect()
    assert log.rows_shuffled < 7 * len(match_records)


def test_elo_processes_each_block_once(spark, tmp_path):
    """Twenty players play each other repeatedly, so every block depends on the previous one."""
    match_records = [
        (
            match_id,
            1,
            match_id % 20,
            (match_id + 1 + match_id // 20 % 19) % 20,
            match_id % 20,
        )
        for match_id in range(12_000)
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "players": [(player, "P", 1) for player in range(20)],
            "match_records": match_records,
        },
    )
    with settings(spark, {ROWS_PER_TASK: 1000}), event_log(spark, tmp_path) as log:
        ratings = sorted(collect_tuples(QUERIES["elo_ratings"](spark, input_dir)))
    assert ratings == [
        pytest.approx(row, rel=1e-11)
        for row in sorted(brute_force.elo_ratings(*read_players_and_matches(input_dir)))
    ]
    assert log.rows_shuffled < 3.5 * len(
        match_records
    ), "twice to number the games, and once to play them"


def test_standings_scan_match_records_once(spark, awkward_dir, capsys):
    with settings(spark, CLUSTER_LIKE_CONF):
        scans = re.findall(
            r"FileScan parquet \[.*?\]",
            get_final_plan(QUERIES["standings"](spark, awkward_dir), capsys),
        )
    assert sum("winner" in scan for scan in scans) == 1


@pytest.mark.parametrize(
    "name",
    [
        "standings",
        "bye_last_pairings",
        "played_opponents",
        "refused_reports",
        "podiums",
    ],
)
def test_core_plans_avoid_python_cartesian_broadcast_and_single_partition_nodes(
    spark, awkward_dir, capsys, name
):
    with settings(spark, CLUSTER_LIKE_CONF):
        plan = get_final_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert not [
        node
        for node in ("Python", "Cartesian", "Broadcast", "SinglePartition")
        if node in plan
    ]
    assert name != "podiums" or "4, Partial" in plan


def test_tournament_filter_is_pushed_down(spark, awkward_dir, capsys):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = get_final_plan(
            field_standings(*load_players_and_matches(spark, awkward_dir), 9), capsys
        )
    scans = [scan for scan in re.findall("FileScan.*", plan) if awkward_dir in scan]
    filtered_scans = [scan for scan in scans if "EqualTo(tournament,9)" in scan]
    assert {"winner" in scan for scan in filtered_scans} == {True, False}
    assert (
        len(scans) - len(filtered_scans) <= 2
    ), "only the guests and their wins are looked for elsewhere"


def test_scratch_tables_persist_in_shared_directory_until_cleanup(spark):
    def get_table_dir(df):
        return Path(df.inputFiles()[0].removeprefix("file://")).parent

    with scratch_scope(spark):
        original_df = materialize(spark.range(3))
        replacement_df = materialize(
            original_df.union(original_df), replacing=original_df
        )
        assert (
            replacement_df.count(),
            get_table_dir(original_df).exists(),
            get_table_dir(replacement_df).exists(),
        ) == (6, False, True)
    assert not get_table_dir(replacement_df).exists()
    assert (
        str(get_table_dir(replacement_df).parent)
        in spark.sparkContext.getCheckpointDir()
    )


def test_frees_scratch_deletes_tables_not_referenced_by_result(spark):
    @frees_scratch
    def duplicate_rows(df):
        return materialize(materialize(df).union(df))

    with scratch_scope(spark) as remaining_tables:
        assert (duplicate_rows(spark.range(3)).count(), len(remaining_tables)) == (6, 1)


@pytest.mark.parametrize("size", [60, pytest.param(400, marks=pytest.mark.slow)])
@pytest.mark.parametrize("name", ["opponent_groups", "win_cycle_groups"])
def test_graph_components_match_brute_force_on_long_cycle_with_tail(
    spark, tmp_path, tiny_tasks, name, size
):
    players = [(player, "P", 1) for player in range(size + 60)]
    cycle_matches = [(n * 37 % size, 1, n, (n + 1) % size, n) for n in range(size)]
    tail_matches = [(n, 1, n - 1, n, n - 1) for n in range(size, size + 60)]
    input_dir = write_tables(
        tmp_path, {"players": players, "match_records": cycle_matches + tail_matches}
    )
    assert_same_rows(
        QUERIES[name](spark, input_dir).collect(),
        getattr(brute_force, name)(*read_players_and_matches(input_dir)),
    )


@pytest.mark.parametrize("longest", [4, 7])
def test_win_chains_in_large_tournament_terminate_at_any_depth(
    spark, tmp_path, tiny_tasks, longest
):
    """The leader's win count exceeds the per-task row limit, and one win chain cycles back to the leader."""
    players = [(player, "P", 1) for player in range(70)]
    wins = [
        *((0, loser) for loser in range(20, 70)),
        *((n, n + 1) for n in range(longest)),
        (longest, 0),
    ]
    match_records = [
        (match_id, 1, winner, loser, winner)
        for match_id, (winner, loser) in enumerate(wins)
    ]
    chains_df = QUERIES["leader_win_chains"](
        spark,
        write_tables(tmp_path, {"players": players, "match_records": match_records}),
    )
    expected = [*range(longest + 1), *[None] * (19 - longest), *[1] * 50]
    assert_same_rows(
        chains_df.select("player_id", "chain_length").collect(), enumerate(expected)
    )


@pytest.mark.parametrize("length", [32, pytest.param(200, marks=pytest.mark.slow)])
def test_replay_handles_long_chain_of_dependent_deletes(
    spark, tmp_path, tiny_tasks, length
):
    calls = [("start_tournament", "T"), ("register_player", "P"), ("delete_players",)]
    for deleted_player_id in range(1, length):
        reported_player_id = deleted_player_id + (deleted_player_id == length * 3 // 4)
        calls += [
            ("register_player", "P"),
            ("report_match", None, reported_player_id),
            ("delete_players",),
        ]
    input_dir = write_tables(
        tmp_path,
        {"call_log": [(call_id, 1, *call) for call_id, call in enumerate(calls)]},
    )
    with settings(spark, {**CLUSTER_LIKE_CONF, "spark.sql.shuffle.partitions": 3}):
        replayed_calls = QUERIES["replay_calls"](spark, input_dir).collect()
    assert_same_rows(
        replayed_calls, brute_force.replay_calls(read_rows(input_dir, "call_log"))
    )
