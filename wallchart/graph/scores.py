"""Iterative graph scores that give more weight to results against stronger opponents."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, map_from_arrays, try_divide

from wallchart.graph.fields import (
    IndexedGames,
    apply_per_tournament,
    winners_and_losers,
)
from wallchart.graph.links import (
    assign_blocks_by_tournament,
    assign_blocks_by_range,
    pinned_links,
)
from wallchart.operators.seats import (
    ENTRY_KEYS,
    orient_loser_first,
    select_entrants,
    opponent_links,
    score_matches,
)
from wallchart.operators.standings import records
from wallchart.runtime.scratch import (
    frees_scratch,
    materialize,
    materialize_with_metric,
)

DAMPING = 0.85
PAGERANK_ITERATIONS = 20


@frees_scratch
def iterated_opponent_strength(
    players: DataFrame, matches: DataFrame, passes: int = 10
) -> DataFrame:
    """Compute ``win_rate`` and ``strength``, iteratively averaging a player's win rate and mean opponent strength."""
    win_rate_expr = "coalesce(try_divide(wins, total_matches), 0D) AS win_rate"
    win_rates = materialize(
        records(players, matches).selectExpr(*ENTRY_KEYS, win_rate_expr)
    )
    registered = win_rates.selectExpr("player_id AS opponent")
    edges = (
        opponent_links(matches)
        .where("tournament IS NOT NULL")
        .join(registered, "opponent", "left_semi")
    )
    with pinned_links(
        win_rates,
        assign_blocks_by_tournament(
            edges.selectExpr(*ENTRY_KEYS, "opponent AS source"), matches
        ),
    ) as graph:
        state, strength = graph.entries, col("win_rate")
        for _ in range(passes):
            state = graph.receive(graph.send(state, strength))
            strength = expr("(win_rate + coalesce(total / sources, win_rate)) / 2")
        return materialize(state.select(*win_rates.columns, strength.alias("strength")))


def _pagerank_local(entries: pd.DataFrame, games: IndexedGames) -> pd.DataFrame:
    winners, losers = winners_and_losers(games)
    tournament_idx = pd.factorize(entries["tournament"])[0]
    num_players = np.bincount(tournament_idx)[tournament_idx]
    losses = np.bincount(losers, minlength=len(entries))
    score = 1 / num_players
    for _ in range(PAGERANK_ITERATIONS):
        contributions = np.bincount(
            winners, score[losers] / losses[losers], len(entries)
        )
        dangling_mass = np.bincount(tournament_idx, score * (losses == 0))[
            tournament_idx
        ]
        score = (1 - DAMPING) / num_players + DAMPING * (
            contributions + dangling_mass / num_players
        )
    return entries.assign(score=score)


def _lookup_by_tournament(values: dict[int, float]) -> Column:
    return map_from_arrays(
        lit(list(values)).cast("array<long>"), lit(list(values.values()))
    )[col("tournament")]


def _pagerank_distributed(entries: DataFrame, games: DataFrame, size: int) -> DataFrame:
    """Run distributed PageRank, dividing teleport and dangling-node mass evenly among each tournament's players.

    That mass is derived from a metric collected while materializing each iteration.
    """
    player_counts = dict(entries.groupBy("tournament").count().collect())
    base_scores = {
        tournament: 1 / num_players for tournament, num_players in player_counts.items()
    }
    propagated_mass = array(
        *[
            expr(f"sum(if(tournament = {tournament}, total, 0))")
            for tournament in player_counts
        ]
    )
    wins = materialize(
        orient_loser_first(games).selectExpr(
            "tournament", "player2 AS player_id", "player1 AS source", "match_id"
        )
    )
    losses = wins.groupBy("source").count().toDF("player_id", "losses")
    with pinned_links(
        entries.join(losses.hint("merge"), "player_id", "left"),
        assign_blocks_by_range(wins, size),
    ) as graph:
        state, score, partial_sums = (
            graph.entries,
            _lookup_by_tournament(base_scores),
            None,
        )
        for _ in range(PAGERANK_ITERATIONS):
            contributions = graph.send(state, try_divide(score, "losses"))
            partial_sums, totals = materialize_with_metric(
                contributions, propagated_mass, replacing=partial_sums
            )
            for (tournament, num_players), total in zip(player_counts.items(), totals):
                base_scores[tournament] = (1 - DAMPING * (total or 0)) / num_players
            state, score = graph.receive(partial_sums), DAMPING * expr(
                "coalesce(total, 0)"
            ) + _lookup_by_tournament(base_scores)
        return materialize(state.select(*ENTRY_KEYS, score.alias("score")))


@frees_scratch
def win_graph_scores(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute PageRank per tournament over loser-to-winner edges. Each tournament's scores sum to 1."""
    entries = select_entrants(players).select(*ENTRY_KEYS)
    schema = "tournament long, player_id long, score double"
    return apply_per_tournament(
        entries, score_matches(matches), _pagerank_local, _pagerank_distributed, schema
    )
