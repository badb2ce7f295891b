"""Cycles and strongly connected components (SCCs) in the win graph, where results alone cannot rank players."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    count,
    count_if,
    expr,
    least,
    lit,
    xxhash64,
)

from wallchart.graph.blocks import GameBlocks, BlockPairs, cut_into_blocks
from wallchart.graph.fields import (
    IndexedGames,
    build_adjacency_lists,
    apply_per_tournament,
    winners_and_losers,
)
from wallchart.operators.seats import (
    ENTRY_KEYS,
    orient_loser_first,
    select_entrants,
    games,
    score_matches,
    select_winner_loser_pairs,
)
from wallchart.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metric,
)
from wallchart.runtime.skew import join_lookup

_GROUPS_SCHEMA = "tournament long, player_id long, group_id long, group_size long"
_ITERATIONS_PER_CHECKPOINT = 4
# Maximum number of hops a label propagates within a block per iteration.
_SWEEPS = 16


def circular_triples(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Find all 3-cycles where ``id1`` beat ``id2``, ``id2`` beat ``id3`` and ``id3`` beat ``id1``, lowest id first.

    Each cycle is enumerated only from its lowest-degree player. This avoids the cross product of wins and losses
    for a high-degree player, such as a house player.
    """
    edges = materialize(select_winner_loser_pairs(games(players, matches)).distinct())
    degrees = materialize(
        edges.selectExpr("stack(2, winner, loser) AS player_id")
        .groupBy("player_id")
        .count()
    )
    with_degrees = edges
    for side in ("winner", "loser"):
        with_degrees = join_lookup(
            with_degrees, degrees.toDF(side, f"{side}_degree"), [side]
        )
    loser_has_higher_degree = expr(
        "winner_degree < loser_degree OR (winner_degree = loser_degree AND winner < loser)"
    )
    out_edges = with_degrees.where(loser_has_higher_degree).selectExpr(
        "winner AS a", "loser AS b"
    )
    in_edges = with_degrees.where(~loser_has_higher_degree).selectExpr(
        "loser AS a", "winner AS c"
    )
    cycles = out_edges.join(in_edges, "a").join(
        edges.toDF("tournament", "b", "c"), ["b", "c"]
    )
    rotate_expr = "CASE least(a, b, c) WHEN a THEN array(a, b, c) WHEN b THEN array(b, c, a) ELSE array(c, a, b) END AS ids"
    canonical_cycles = cycles.selectExpr("tournament", rotate_expr)
    return canonical_cycles.selectExpr(
        "tournament", "ids[0] AS id1", "ids[1] AS id2", "ids[2] AS id3"
    )


def _dfs_postorder(adjacency: list[list[int]]) -> list[int]:
    """Return player indices in depth-first postorder of the win graph."""
    visited, postorder = set(), []
    stack = [(None, iter(range(len(adjacency))))]
    while stack:
        for player in stack[-1][1]:
            if player not in visited:
                visited.add(player)
                stack.append((player, iter(adjacency[player])))
                break
        else:
            postorder.append(stack.pop()[0])
    return postorder[:-1]


def _find_scc_local(entries: pd.DataFrame, played: IndexedGames) -> pd.DataFrame:
    """Find SCCs with Kosaraju's algorithm, traversing the transposed win graph in reverse postorder."""
    winners, losers = winners_and_losers(played)
    reverse_adjacency = build_adjacency_lists(len(entries), losers, winners)
    labels: list[int | None] = [None] * len(entries)
    for start in reversed(
        _dfs_postorder(build_adjacency_lists(len(entries), winners, losers))
    ):
        stack = [start]
        while stack:
            if labels[player := stack.pop()] is None:
                labels[player] = start
                stack.extend(reverse_adjacency[player])
    by_component = entries["player_id"].groupby(pd.Series(labels, entries.index))
    return entries.assign(
        group_id=by_component.transform("min"),
        group_size=by_component.transform("size"),
    )


def _propagate_labels(
    visitors: pd.DataFrame, pairs: BlockPairs
) -> dict[str, np.ndarray]:
    above = visitors["above"].to_numpy(copy=True)
    below = visitors["below"].to_numpy(copy=True)
    losers, winners = pairs.first, pairs.second
    for _ in range(_SWEEPS):
        np.minimum.at(above, losers, above[winners])
        np.minimum.at(below, winners, below[losers])
    return {
        "above": above,
        "below": below,
        "moved": (above != visitors["above"]) | (below != visitors["below"]),
    }


def _find_min_reachable_labels(blocks: GameBlocks, label: Column) -> DataFrame:
    """Return each player's minimum ancestor label (``above``) and descendant label (``below``), including their own."""
    state = blocks.players().select(
        "player_id", "blocks", label.alias("above"), label.alias("below")
    )
    state = state.withColumn("moved", lit(True))
    checkpoint = None
    while True:
        for _ in range(_ITERATIONS_PER_CHECKPOINT):
            state = blocks.visit(
                state, _propagate_labels, above=F.min, below=F.min, moved=bool_or
            )
        checkpoint, num_changed = materialize_with_metric(
            state, count_if("moved"), replacing=checkpoint
        )
        if not num_changed:
            return checkpoint.select("player_id", "above", "below")
        # Pointer jumping speeds up long paths: reachability is transitive, so a label can be replaced by its owner's minimum.
        state = checkpoint
        for direction in ("above", "below"):
            shortcuts = (
                checkpoint.select(label.alias("own"), direction)
                .where(f"{direction} < own")
                .toDF(direction, "further")
            )
            state = join_lookup(state, shortcuts.hint("merge"), [direction], "left")
            state = state.withColumn(direction, least(direction, "further")).drop(
                "further"
            )


def _find_scc_distributed(
    seed: int, entries: DataFrame, played: DataFrame, size: int
) -> DataFrame:
    """Find SCCs by assigning random labels and propagating the minimum both forward and backward.

    Players whose two labels are equal form that label's SCC. Members of any other SCC share the same label pair, so
    the pairs partition the remaining players into smaller subgraphs, solved recursively as separate tournaments.
    Every table here grows with the tournament, so all joins are sort-merge joins: a broadcast would send the table
    through the driver on every iteration.
    """
    label = xxhash64(lit(seed), "player_id")
    with cut_into_blocks(orient_loser_first(played), size) as blocks:
        labelled = entries.join(
            _find_min_reachable_labels(blocks, label).hint("merge"), "player_id", "left"
        )
    labelled = materialize(
        labelled.withColumns(
            {direction: coalesce(direction, label) for direction in ("above", "below")}
        )
    )

    members = labelled.where("above = below")
    components = members.groupBy("above").agg(
        F.min("player_id").alias("group_id"), count("*").alias("group_size")
    )
    resolved = join_lookup(members, components.hint("merge"), ["above"]).select(
        *ENTRY_KEYS, "group_id", "group_size"
    )

    subgraphs = labelled.where("above != below").selectExpr(
        "xxhash64(above, below) AS tournament", "player_id"
    )
    subgraphs = subgraphs.hint("merge")
    subgraph_games = join_lookup(
        played.drop("tournament"), subgraphs.toDF("tournament", "player1"), ["player1"]
    )
    subgraph_sccs = apply_per_tournament(
        subgraphs,
        materialize(subgraph_games),
        _find_scc_local,
        partial(_find_scc_distributed, seed + 1),
        _GROUPS_SCHEMA,
    )
    return resolved.unionByName(
        entries.join(subgraph_sccs.drop("tournament").hint("merge"), "player_id")
    )


@frees_scratch
def win_cycle_groups(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's strongly connected component in the win graph as ``group_id`` and ``group_size``."""
    entries = select_entrants(players).select(*ENTRY_KEYS).hint("merge")
    return apply_per_tournament(
        entries,
        score_matches(matches),
        _find_scc_local,
        partial(_find_scc_distributed, 0),
        _GROUPS_SCHEMA,
    )
