"""Per-tournament execution of iterative algorithms, for tournaments of any size.

Nearly all tournaments are small. Iterating with joins would shuffle the entire match log on every iteration, so small
tournaments are shuffled once, in batches of whole tournaments, and processed with arrays inside each task. Tournaments
whose row count exceeds the per-task limit use a distributed implementation that produces the same result.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    map_from_entries,
    pmod,
    struct,
    when,
    xxhash64,
)

from wallchart.operators.seats import filter_entrant_matches
from wallchart.runtime.session import rows_per_task

# Use many batches per task to reduce skew from hash partitioning.
_BATCHES_PER_TASK = 20


class IndexedGames(NamedTuple):
    """Games in playing order, with both players as row indices into the entries and the first player's score."""

    first: np.ndarray
    second: np.ndarray
    score: np.ndarray


def index_games(entries: pd.DataFrame, matches: pd.DataFrame) -> IndexedGames:
    """Index scored ``matches`` against ``entries``, keeping those where both players entered the match's tournament."""
    matches = matches.sort_values("match_id")
    player_index = pd.Index(entries["player_id"])
    first = player_index.get_indexer(matches["player1"])
    second = player_index.get_indexer(matches["player2"])
    entry_tournaments = entries["tournament"].to_numpy()
    match_tournaments = matches["tournament"].to_numpy()
    is_valid = (
        (first >= 0)
        & (second >= 0)
        & (entry_tournaments[first] == match_tournaments)
        & (entry_tournaments[second] == match_tournaments)
    )
    return IndexedGames(
        first[is_valid], second[is_valid], matches["score"].to_numpy()[is_valid]
    )


def winners_and_losers(games: IndexedGames) -> tuple[np.ndarray, np.ndarray]:
    """Return the winner and loser indices of each game, excluding draws."""
    is_decisive = games.score != 0.5
    first_won = games.score == 1
    winners = np.where(first_won, games.first, games.second)
    losers = np.where(first_won, games.second, games.first)
    return winners[is_decisive], losers[is_decisive]


def build_adjacency_lists(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> list[list[int]]:
    """Return the targets of each node's outgoing edges."""
    adjacency: list[list[int]] = [[] for _ in range(num_nodes)]
    for source, target in zip(sources.tolist(), targets.tolist()):
        adjacency[source].append(target)
    return adjacency


def apply_per_tournament(
    entries: DataFrame,
    matches: DataFrame,
    local_fn: Callable[[pd.DataFrame, IndexedGames], pd.DataFrame],
    distributed_fn: Callable[[DataFrame, DataFrame, int], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``local_fn`` to batches of small tournaments and ``distributed_fn`` to all large tournaments.

    ``entries`` has one row per ``tournament, player_id``, and ``matches`` must be scored. Both functions receive
    entries and the games between them, and return rows matching ``schema``. ``distributed_fn`` also receives an
    upper bound on its input row count.
    """
    limit = rows_per_task(entries.sparkSession)
    row_counts = (
        entries.select("tournament")
        .union(matches.select("tournament"))
        .groupBy("tournament")
        .count()
    )
    # Safe to collect: there is at most one large tournament per `limit` rows.
    count_if_large = when(col("count") > limit, struct("tournament", "count"))
    total_rows, large_counts = row_counts.agg(
        F.sum("count"), map_from_entries(collect_list(count_if_large))
    ).first()
    batch_id = pmod(
        xxhash64("tournament"), lit((total_rows or 0) * _BATCHES_PER_TASK // limit + 1)
    )

    def process_batch(
        batch_entries: pd.DataFrame, batch_matches: pd.DataFrame
    ) -> pd.DataFrame:
        if batch_entries.empty:
            return pd.DataFrame()
        return local_fn(
            batch_entries.drop(columns="batch"),
            index_games(batch_entries, batch_matches),
        )

    def apply_in_batches(*dfs: DataFrame) -> DataFrame:
        left, right = (df.withColumn("batch", batch_id).groupBy("batch") for df in dfs)
        return left.cogroup(right).applyInPandas(process_batch, schema)

    if not large_counts:
        return apply_in_batches(entries, matches)
    is_large = col("tournament").isin(list(large_counts))
    large_entries = entries.where(is_large)
    large_results = distributed_fn(
        large_entries,
        filter_entrant_matches(matches.where(is_large), large_entries),
        sum(large_counts.values()),
    )
    return apply_in_batches(
        entries.where(~is_large), matches.where(~is_large)
    ).unionByName(large_results)
