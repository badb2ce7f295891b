"""Tests for shuffle volume, broadcasts and rows per task, which limit how large a match log queries can handle."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    assert_matches_query,
    assert_same_rows,
    event_log,
    read_players_and_matches,
    settings,
    table,
    collect_tuples,
)
from tests.test_scale import CLUSTER_LIKE_CONF
from wallchart.graph.links import assign_blocks_by_tournament
from wallchart.operators.opponents import opponent_pairs
from wallchart.operators.seats import opponent_links
from wallchart.operators.standings import field_standings
from wallchart.queries.catalog import QUERIES
from wallchart.runtime import skew
from wallchart.runtime.session import ROWS_PER_TASK
from wallchart.sources.tables import load_players_and_matches

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}
NUM_GAMES = 20 * 190


def iter_plan_nodes(plans):
    for plan in plans:
        yield plan["simpleString"]
        yield from iter_plan_nodes(plan["children"])


@pytest.fixture(scope="module")
def leagues(spark, tmp_path_factory):
    """Write 20 synthetic round robins of 20 players each. Ids and match order are independent of the tournament."""
    rng = random.Random(1)
    input_dir = tmp_path_factory.mktemp("leagues")
    ids = rng.sample(range(10**9), 400)
    players = [
        (player_id, "".join(rng.choices("abcdefghijklmnop", k=20)), i // 20)
        for i, player_id in enumerate(ids)
    ]
    games = [
        (t, *pair, rng.choice(pair))
        for t in range(20)
        for pair in combinations(ids[20 * t : 20 * t + 20], 2)
    ]
    matches_df = table(
        spark,
        "match_records",
        [(n, *game) for n, game in enumerate(rng.sample(games, NUM_GAMES))],
    )
    matches_df.repartition(8).write.parquet(f"{input_dir}/match_records.parquet")
    return write_tables(
        input_dir,
        {"players": players, "tournaments": [(t, "League") for t in range(20)]},
    )


def test_win_cycle_groups_avoids_broadcast_for_large_tournament(
    spark, tmp_path, tiny_tasks
):
    games = [(n, 1, n, n ^ 1, n) for n in range(30)]
    input_dir = write_tables(
        tmp_path, {"players": [(n, "P", 1) for n in range(30)], "match_records": games}
    )
    with event_log(spark, tmp_path) as log:
        groups = QUERIES["win_cycle_groups"](spark, input_dir).collect()
    assert_same_rows(
        groups, brute_force.win_cycle_groups(*read_players_and_matches(input_dir))
    )
    assert not [
        node
        for node in iter_plan_nodes(log.plans)
        if node.startswith("BroadcastExchange")
    ]


@pytest.mark.parametrize("group", ["id % 2000", "if(id % 2 = 0, -1, id % 2000)"])
def test_window_task_count_scales_with_row_count(spark, group):
    df = spark.range(0, 12_000, 1, 4).selectExpr(f"{group} AS g", "id")
    with settings(spark, {ROWS_PER_TASK: 500}):
        ranked_df = skew.add_window_measures(
            df, ["g"], ["id"], place=skew.group_row_number()
        )
        partition_sizes = (
            ranked_df.groupBy(spark_partition_id()).agg(count("place")).collect()
        )
    assert sum(size for _, size in partition_sizes) == 12_000
    assert max(size for _, size in partition_sizes) < 2 * 500


@pytest.mark.parametrize(("rows_per_task", "partitions"), [(500_000, 1), (10_000, 8)])
def test_only_large_tournaments_span_multiple_partitions(
    spark, leagues, rows_per_task, partitions
):
    with settings(spark, {**CLUSTER_LIKE_CONF, ROWS_PER_TASK: rows_per_task}):
        pairs_df = opponent_pairs(load_players_and_matches(spark, leagues)[1])
        assignments = collect_tuples(
            pairs_df.select("tournament", spark_partition_id())
        )
        assert_matches_query(QUERIES["standings"](spark, leagues), "standings", leagues)
    assert (len(assignments), len(set(assignments))) == (2 * NUM_GAMES, 20 * partitions)


def test_deliver_sql_answer_computes_tiebreak_once(spark, leagues, tmp_path):
    with settings(spark, CLUSTER_LIKE_CONF), event_log(spark, tmp_path) as log:
        result_df = QUERIES["deliver_sql_answer"](spark, leagues)
    assert_matches_query(result_df, "deliver_sql_answer", leagues)
    assert log.rows_shuffled < 14 * NUM_GAMES


def test_deliver_sql_answer_joins_each_pair_once_to_shared_standings(
    spark, leagues, tmp_path
):
    with settings(spark, CLUSTER_LIKE_CONF), event_log(spark, tmp_path) as log:
        QUERIES["deliver_sql_answer"](spark, leagues)
    assert log.rows_shuffled < 10 * NUM_GAMES


def test_opponent_strength_iterations_shuffle_players_not_edges(
    spark, leagues, tmp_path
):
    with settings(spark, {**CLUSTER_LIKE_CONF, ROWS_PER_TASK: 2000}), event_log(
        spark, tmp_path
    ) as log:
        actual = sorted(
            collect_tuples(QUERIES["iterated_opponent_strength"](spark, leagues))
        )
    expected = sorted(
        brute_force.iterated_opponent_strength(*read_players_and_matches(leagues))
    )
    assert actual == [pytest.approx(row, rel=1e-11) for row in expected]
    assert log.rows_shuffled < 10 * NUM_GAMES


def test_only_large_tournament_edges_are_split_into_multiple_blocks(spark):
    games = [(0, 0, n) for n in range(1, 1001)] + [
        (t, 0, n) for t in range(1, 41) for n in range(1, 6)
    ]
    matches_df = table(
        spark, "match_records", [(n, *game) for n, game in enumerate(games)]
    )
    edges_df = opponent_links(matches_df).withColumnRenamed("opponent", "source")
    with settings(spark, {ROWS_PER_TASK: 200}):
        assignments = collect_tuples(assign_blocks_by_tournament(edges_df, matches_df))
    assert_same_rows([edge for _, *edge in assignments], edges_df.collect())
    assert (
        len(
            {
                (block, tournament)
                for block, tournament, *_ in assignments
                if tournament > 0
            }
        )
        == 40
    )
    assert max(Counter(block for block, *_ in assignments).values()) < 2 * 200


def test_byes_and_match_totals_are_counted_without_shuffling_match_log(
    spark, leagues, tmp_path
):
    with event_log(spark, tmp_path) as log:
        assert_matches_query(QUERIES["bye_audit"](spark, leagues), "bye_audit", leagues)
        assert (
            QUERIES["tournament_summary"](spark, leagues)
            .agg(F.sum("total_matches"))
            .first()[0]
            == NUM_GAMES
        )
    assert log.rows_shuffled < NUM_GAMES / 2


def test_standings_do_not_shuffle_wins_from_guest_home_tournament(spark, tmp_path):
    games = [(0, 2, 3, 1, 3), *((n, 1, 1, 2, 1 + n % 2) for n in range(1, 1001))]
    input_dir = write_tables(
        tmp_path,
        {"players": [(1, "A", 1), (2, "B", 1), (3, "C", 2)], "match_records": games},
    )
    with settings(spark, NO_BROADCAST_CONF), event_log(spark, tmp_path) as log:
        assert collect_tuples(
            field_standings(*load_players_and_matches(spark, input_dir), 2)
        ) == [(2, 3, "C", 1, 1, 500, 0)]
    assert log.rows_shuffled < 100


def test_join_lookup_shuffle_size_is_close_to_plain_join(spark, tmp_path):
    df = spark.range(0, 50_000, 1, 2)
    lookup_df = spark.range(1, 50_001, 1, 2)
    shuffle_bytes = []
    for join in (
        lambda: df.join(lookup_df, "id"),
        lambda: skew.join_lookup(df, lookup_df, ["id"]),
    ):
        with settings(spark, NO_BROADCAST_CONF), event_log(spark, tmp_path) as log:
            assert join().count() == 49_999
        shuffle_bytes.append(log.bytes_shuffled)
    assert shuffle_bytes[1] < 1.4 * shuffle_bytes[0]


def test_latest_merge_rows_are_read_without_shuffle(spark, store, tmp_path):
    for wins in (0, 1):
        store.merge(
            "standings",
            table(spark, "standings", [(1, n, "P", wins) for n in range(100)]),
            ["player_id"],
        )
    with settings(spark, NO_BROADCAST_CONF), event_log(spark, tmp_path) as log:
        assert [row.wins for row in store.table("standings").collect()] == [1] * 100
    assert log.rows_shuffled == 300, "the earlier rows once, and the merged keys twice"


def test_win_graph_iteration_shuffles_one_sum_per_winner(spark, tmp_path):
    rng = random.Random(2)
    games = [(n, 1, *(pair := rng.sample(range(200), 2)), pair[0]) for n in range(2000)]
    input_dir = write_tables(
        tmp_path, {"players": [(n, "P", 1) for n in range(200)], "match_records": games}
    )
    with settings(spark, {ROWS_PER_TASK: 300}), event_log(spark, tmp_path) as log:
        scores = sorted(collect_tuples(QUERIES["win_graph_scores"](spark, input_dir)))
    assert scores == [
        pytest.approx(row, rel=1e-11)
        for row in sorted(
            brute_force.win_graph_scores(*read_players_and_matches(input_dir))
        )
    ]
    assert log.rows_shuffled < 22 * len(games)


def test_suspicious_pair_reports_latest_game_without_max_by(spark, tmp_path):
    players = [
        (n, name, n // 4) for n, name in enumerate(["Ann", "Bob", "Cy", "Di"] * 2)
    ]
    games = [(t, 4 * t, 4 * t + 1, None) for t in (0, 1) for _ in range(8)]
    games += [
        (t, 4 * t + 2, 4 * t + 3, 4 * t + 2 + n % 2) for t in (0, 1) for n in range(60)
    ]
    input_dir = write_tables(
        tmp_path,
        {
            "players": players,
            "match_records": [(n, *game) for n, game in enumerate(games)],
        },
    )
    with event_log(spark, tmp_path) as log:
        (case,) = (
            QUERIES["suspicious_results"](spark, input_dir)
            .where("signal = 'pair_draws'")
            .collect()
        )
    assert (case.tournament, {case.player_id, case.other_id}, case.observed) == (
        1,
        {4, 5},
        16,
    )
    assert not [node for node in iter_plan_nodes(log.plans) if "max_by" in node]


def test_name_deletion_variants_are_shuffled_once(spark, tmp_path):
    rng = random.Random(3)
    # Use long synthetic names so that their deletion variants dominate the shuffle volume.
    players = [
        (n, "".join(rng.choices("abcdefghijklmnop", k=200)), 1) for n in range(50)
    ]
    input_dir = write_tables(
        tmp_path, {"players": players, "match_records": [(1, 1, 1, 2, 1)]}
    )
    with settings(spark, NO_BROADCAST_CONF), event_log(spark, tmp_path) as log:
        assert {
            row.linked_by for row in QUERIES["link_persons"](spark, input_dir).collect()
        } == {"none"}
    assert log.rows_shuffled < 1.5 * 50 * 200
