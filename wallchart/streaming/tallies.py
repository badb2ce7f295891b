"""Compute standings with stateful streaming. A batch only touches the keyed state of its own players.

    records -> wins and opponent links, by block of players -> totals, by player

A player's tie-break (``omw``) increases when a past opponent wins again, or when a new opponent adds all their wins.
The first stage tracks opponents and emits these deltas; the second adds them to each player's own totals. A block
skewed by a house player splits its links across shards (the ``share`` column), and its wins are replicated to every
shard. Results can arrive arbitrarily late, so there is no watermark and state never expires.
"""

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, from_json, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from wallchart.operators.seats import ENTRY_KEYS, select_entrants, seats
from wallchart.operators.standings import compute_seat_totals
from wallchart.runtime.session import (
    rows_per_task,
    get_shuffle_partitions,
    with_settings,
)

_BLOCK = "player_id >> 10"
_ENTRY, _SCORE, _LINK = range(3)
EVENTS = """kind int, tournament long, player_id long, player_name string, wins long, total_matches long, byes long,
            opponent long"""
SETTINGS = {
    # Spark rejects chained stateful operators because a watermark could drop rows passed between them.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
    # A stream runs in a cloned session, and an isolated clone starts its own Python workers on every restart.
    "spark.sql.artifact.isolation.enabled": "false",
}


def as_events(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Convert new records to events: an entry per player, their score in these matches, and opponent links.

    Each link is emitted once, under the lower id; :func:`compute_standings_updates` expands it to both players.
    """
    links = (
        seats(matches)
        .select(*ENTRY_KEYS, "opponent")
        .dropna()
        .where("player_id <= opponent")
    )
    events_by_kind = {_SCORE: compute_seat_totals(matches), _LINK: links}
    events = select_entrants(players).withColumn("kind", lit(_ENTRY))
    for kind, df in events_by_kind.items():
        events = events.unionByName(
            df.withColumn("kind", lit(kind)), allowMissingColumns=True
        )
    return events


def plan_shards(events: DataFrame) -> dict[str, int]:
    """Return the shard count per skewed block, sizing shards at half a task's row limit so their seats can double."""
    seats_per_shard = max(rows_per_task(events.sparkSession) // 2, 1)
    block_sizes = (
        events.where(col("kind") == _SCORE)
        .groupBy(expr(_BLOCK))
        .agg(F.sum("total_matches").alias("seats"))
    )
    skewed_blocks = block_sizes.where(col("seats") > seats_per_shard)
    return {
        str(block): -(-size // seats_per_shard)
        for block, size in skewed_blocks.collect()
    }


def fits_shard_plan(events: DataFrame, shard_plan: dict[str, int]) -> bool:
    """Return whether the seats that new events add to each planned shard stay within the per-task row limit."""
    return all(
        required_shards <= 2 * shard_plan.get(block, 1)
        for block, required_shards in plan_shards(events).items()
    )


def _union_distinct(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows of both arrays in ascending order, and a mask of those present in ``left``."""
    rows = np.concatenate([left, right])
    order = np.lexsort(rows.T[::-1])
    is_first_occurrence = np.ones(len(rows), bool)
    is_first_occurrence[1:] = (rows[order[1:]] != rows[order[:-1]]).any(axis=1)
    return rows[order[is_first_occurrence]], order[is_first_occurrence] < len(left)


def _find_sorted_ids(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``lookup_ids`` that were found, and their indices in ``sorted_ids``."""
    found = np.isin(lookup_ids, sorted_ids)
    return found, np.searchsorted(sorted_ids, lookup_ids[found])


def _sum_gains_by_player(deltas: np.ndarray) -> np.ndarray:
    """Group a non-empty array by ``tournament, player`` and sum its third column."""
    deltas = deltas[np.lexsort(deltas.T[:2])]
    group_starts = np.flatnonzero(
        np.r_[True, (deltas[1:, :2] != deltas[:-1, :2]).any(axis=1)]
    )
    return np.column_stack(
        [deltas[group_starts, :2], np.add.reduceat(deltas[:, 2], group_starts)]
    )


def _propagate_wins(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a shard's ``player, home, wins`` and ``player, tournament, opponent`` state and emit ``omw`` deltas."""
    rows = np.concatenate([batch.to_numpy(np.int64) for batch in batches])
    new_entries, scores, new_links = (
        rows[rows[:, 2] == kind, 3:] for kind in (_ENTRY, _SCORE, _LINK)
    )
    entries, links = (
        np.frombuffer(buffer, np.int64).reshape(-1, 3)
        for buffer in state.getOption or (b"", b"")
    )
    (entries, _), (links, is_existing_link) = _union_distinct(
        entries, new_entries
    ), _union_distinct(links, new_links)

    (player_ids, home_tournaments, wins), new_wins = entries.T, np.zeros(
        len(entries), np.int64
    )
    found, indices = _find_sorted_ids(player_ids, scores[:, 0])
    np.add.at(
        new_wins,
        indices,
        scores[found, 2] * (scores[found, 1] == home_tournaments[indices]),
    )
    wins += new_wins
    state.update((entries.tobytes(), links.tobytes()))

    found, indices = _find_sorted_ids(player_ids, links[:, 0])
    deltas = np.column_stack(
        [
            links[found, 1:],
            np.where(is_existing_link[found], new_wins[indices], wins[indices]),
        ]
    )
    # Emit a zero delta for one input row, so that the shard size is reported even if no tie-break changes.
    deltas = _sum_gains_by_player(
        np.vstack([deltas[deltas[:, 2] > 0], [rows[0, 4], rows[0, 3], 0]])
    )
    yield pd.DataFrame(
        np.insert(deltas, 3, len(links), axis=1),
        columns=[*ENTRY_KEYS, "omw", "share_size"],
    )


def _passthrough(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    return batches


def warm_up_workers(spark: SparkSession) -> None:
    """Start the Python workers before :func:`compute_standings_updates` needs them. ``spark`` must use ``SETTINGS``.

    A single task runs first, so that the others do not occupy every core while waiting for the worker daemon.
    """
    num_tasks = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    single_partition_df = (
        with_settings(spark, {})
        .range(0, num_tasks, 1, 1)
        .mapInPandas(_passthrough, "id long")
    )
    repartitioned_df = single_partition_df.repartitionById(
        num_tasks, col("id").cast("int")
    )
    repartitioned_df.mapInPandas(_passthrough, "id long").write.format("noop").mode(
        "append"
    ).save()


def compute_standings_updates(
    events: DataFrame, shard_plan: dict[str, int]
) -> DataFrame:
    """Return the standings rows changed by each batch of an :func:`as_events` stream, for ``update`` output mode.

    A player's entry must arrive no later than their first match, and ``shard_plan`` must not change for a checkpoint.
    Rows that are not ``registered`` belong to guests. The maximum ``share_size`` indicates when to reshard.
    """
    shard_count = from_json(lit(json.dumps(shard_plan)), "map<string, long>")[
        expr(f"string({_BLOCK})")
    ]
    all_shards_expr = "sequence(0, shares - 1)"
    hashed_shard_expr = "array(pmod(xxhash64(player_id, value), shares))"
    # Pass only non-null integers to Python: pandas casts columns with nulls to float, which would round ids.
    both_sides_expr = "stack(2, player_id, coalesce(opponent, wins, 0), nullif(opponent, player_id), player_id)"
    expanded_events = events.selectExpr(
        "kind", "tournament", f"{both_sides_expr} AS (player_id, value)"
    ).where("player_id IS NOT NULL")
    sharded_events = expanded_events.withColumn(
        "shares", coalesce(shard_count, lit(1))
    ).selectExpr(
        f"{_BLOCK} AS block",
        f"explode(if(kind = {_LINK}, {hashed_shard_expr}, {all_shards_expr})) AS share",
        *("bigint(kind)", "player_id", "tournament", "value"),
    )
    omw_deltas = sharded_events.groupBy("block", "share").applyInPandasWithState(
        _propagate_wins,
        "tournament long, player_id long, omw long, share_size long",
        "entries binary, links binary",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    player_events = events.where(col("kind") != _LINK).withColumn(
        "registered", col("kind") == _ENTRY
    )
    sum_aggs = [
        expr(f"sum(nvl({column}, 0)) AS {column}")
        for column in ("wins", "total_matches", "omw", "byes")
    ]
    max_aggs = [
        F.max(column).alias(column)
        for column in ("player_name", "registered", "share_size")
    ]
    return (
        player_events.unionByName(omw_deltas, allowMissingColumns=True)
        .groupBy(*ENTRY_KEYS)
        .agg(*max_aggs, *sum_aggs)
    )
