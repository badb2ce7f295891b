"""Shortest paths in the win graph from each tournament's leader."""

from collections import deque
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, pmod, sequence, when

from wallchart.graph.fields import (
    IndexedGames,
    build_adjacency_lists,
    apply_per_tournament,
    winners_and_losers,
)
from wallchart.operators.seats import (
    ENTRY_KEYS,
    select_entrants,
    score_matches,
    select_winner_loser_pairs,
)
from wallchart.operators.standings import leaders, standings
from wallchart.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metric,
    pinned,
)
from wallchart.runtime.session import rows_per_task
from wallchart.runtime.skew import join_lookup

_STEPS_PER_CHECKPOINT = 4


def _find_chains_local(entries: pd.DataFrame, games: IndexedGames) -> pd.DataFrame:
    adjacency = build_adjacency_lists(len(entries), *winners_and_losers(games))
    distances = dict.fromkeys(
        np.flatnonzero(entries["player_id"] == entries["leader_id"]).tolist(), 0
    )
    queue = deque(distances)
    while queue:
        player = queue.popleft()
        for loser in adjacency[player]:
            if loser not in distances:
                distances[loser] = distances[player] + 1
                queue.append(loser)
    return entries.assign(
        chain_length=pd.array(
            [distances.get(row) for row in range(len(entries))], "Int64"
        )
    )


def _find_chains_distributed(
    entries: DataFrame, games: DataFrame, size: int
) -> DataFrame:
    """Run a breadth-first search over pinned win edges, salting the winners that are hot keys.

    Each step shuffles only the players reached since the last checkpoint, and each checkpoint writes only the newly
    visited players. Previously visited players are shuffled once per checkpoint.
    """
    limit = rows_per_task(games.sparkSession)
    wins = materialize(
        select_winner_loser_pairs(games)
        .selectExpr("winner AS player_id", "loser")
        .distinct()
    )
    # Safe to collect: there is at most one hot key per `limit` rows.
    hot_keys = [
        row.player_id
        for row in wins.groupBy("player_id")
        .count()
        .where(col("count") > limit)
        .collect()
    ]
    num_salts = when(col("player_id").isin(hot_keys), -(-size // limit)).otherwise(1)

    def replicate_per_salt(players: DataFrame) -> DataFrame:
        salted = players.withColumn("part", explode(sequence(lit(0), num_salts - 1)))
        return salted.groupBy("player_id", "part").agg(
            F.min("chain_length").alias("chain_length")
        )

    def expand_frontier(
        reached: DataFrame, pinned_wins: DataFrame, depth: int
    ) -> DataFrame:
        join_condition = expr(
            f"player_id = winner AND part = winner_part AND chain_length = {depth - 1}"
        )
        expanded = reached.join(
            pinned_wins.toDF("winner", "loser", "winner_part").hint("merge"),
            join_condition,
            "left",
        )
        unpivot_expr = f"stack(2, player_id, chain_length, loser, {depth}L) AS (player_id, chain_length)"
        return replicate_per_salt(
            expanded.selectExpr(unpivot_expr).where("player_id IS NOT NULL")
        )

    sources = entries.where("player_id = leader_id").selectExpr(
        "player_id", "0L AS chain_length"
    )
    visited = frontier = materialize(sources)
    with pinned(
        wins.withColumn("part", pmod(F.hash("loser"), num_salts)), "player_id", "part"
    ) as pinned_wins:
        for start_depth in count(1, _STEPS_PER_CHECKPOINT):
            reached, end_depth = (
                replicate_per_salt(frontier),
                start_depth + _STEPS_PER_CHECKPOINT - 1,
            )
            for depth in range(start_depth, end_depth + 1):
                reached = expand_frontier(reached, pinned_wins, depth)
            candidates = visited.union(reached.drop("part"))
            shortest = candidates.groupBy("player_id").agg(
                F.min("chain_length").alias("chain_length")
            )
            discovered, max_depth = materialize_with_metric(
                shortest.where(col("chain_length") >= start_depth),
                F.max("chain_length"),
            )
            visited, frontier = visited.union(discovered), discovered.where(
                col("chain_length") == end_depth
            )
            if max_depth != end_depth:
                return entries.join(visited, "player_id", "left")


@frees_scratch
def leader_win_chains(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's ``leader_id`` and shortest win chain length from that leader (null if unreachable)."""
    tournament_leaders = materialize(
        leaders(standings(players, matches)).drop("leader_wins")
    )
    entries = join_lookup(
        select_entrants(players).select(*ENTRY_KEYS), tournament_leaders, ["tournament"]
    )
    schema = "tournament long, player_id long, leader_id long, chain_length long"
    return apply_per_tournament(
        entries,
        score_matches(matches),
        _find_chains_local,
        _find_chains_distributed,
        schema,
    )
