"""Greedy pairing in rank order that avoids rematches.

The top unpaired player is paired with the best-ranked unpaired player they have not met, falling back to the best
remaining one. The rule is sequential, but a range of the standings depends only on which higher-ranked players are
still unpaired, and usually there are none. Large tournaments are therefore split into blocks that are paired in
parallel. Unpaired players are *carried* over to the next block, and blocks are recomputed until the carryovers
converge. A player still unpaired after the last block is *forced*: they are paired with the next available player.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, expr, lit, row_number

from wallchart.functions.outcomes import unordered_pair
from wallchart.operators.pairing import seating
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import rows_per_task
from wallchart.runtime.skew import add_window_measures, group_row_number

_BLOCK_KEYS = ["tournament", "block"]
_SEAT_KEYS = ["tournament", "seat"]
_QUEUE_COLUMNS = ["tournament", "block", "last_block", "seat", "forced"]
_PAIRED_SCHEMA = "tournament long, block long, last_block long, seat long, forced boolean, id1 long, id2 long"


def _pair_block(players: Iterable[tuple]) -> Iterator[tuple]:
    queue = deque(players)
    while queue:
        player = queue.popleft()
        # Skip carried-over candidates: each has already played everyone carried over ahead of them.
        eligible_indices = (
            i
            for i, other in enumerate(queue)
            if not other.carried and player.seat not in other.met
        )
        opponent_index = None if player.forced else next(eligible_indices, None)
        forced = player.forced or (
            opponent_index is None
            and player.block == player.last_block
            and not player.carried
        )
        if forced and queue:
            opponent_index = 0
        opponent_id = None
        if opponent_index is not None:
            opponent_id = queue[opponent_index].player_id
            del queue[opponent_index]
        yield player.tournament, player.block, player.last_block, player.seat, forced, player.player_id, opponent_id


def _pair_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    converted_batches = (
        batch.assign(met=[met.tolist() for met in batch["met"]]) for batch in batches
    )
    players = (
        player
        for batch in converted_batches
        for player in batch.itertuples(index=False)
    )
    blocks = groupby(players, lambda player: (player.tournament, player.block))
    for rows in batched(
        (row for _, block in blocks for row in _pair_block(block)), 10_000
    ):
        yield pd.DataFrame(rows, columns=[*_QUEUE_COLUMNS, "id1", "id2"], dtype=object)


def _pair_blocks(queue: DataFrame) -> DataFrame:
    """Pair each block of the queue independently. Unpaired players are returned with a null ``id2``."""
    return (
        queue.repartition(*_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "seat")
        .mapInPandas(_pair_partition, _PAIRED_SCHEMA)
    )


def _recompute_blocks(
    queue: DataFrame, overrides: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Recompute pairings for ``blocks``, applying the carried-over and forced players in ``overrides``."""
    overrides = overrides.join(blocks, _BLOCK_KEYS, "left_semi")
    override_rows = overrides.join(
        queue.selectExpr(*_SEAT_KEYS, "player_id", "met", "block AS home"), _SEAT_KEYS
    )
    override_rows = override_rows.withColumn(
        "carried", col("block") != col("home")
    ).drop("home")
    base_rows = queue.join(blocks, _BLOCK_KEYS, "left_semi").join(
        overrides, [*_BLOCK_KEYS, "seat"], "left_anti"
    )
    return _pair_blocks(base_rows.unionByName(override_rows))


def _assign_initial_block(block_size: int) -> Column:
    """Map each seat to a block. The last block absorbs the remainder so contention for the last opponents stays in it."""
    return expr(f"least((seat - 1) DIV {block_size}, last_block)")


def _collect_previous_opponents(
    active_players: DataFrame, matches: DataFrame
) -> DataFrame:
    """For each seat, collect into ``met`` the higher-ranked previous opponents' seats that could still be unpaired.

    A player only skips previous opponents and seats taken by previous opponents, so their lookahead is bounded by
    their match count. This keeps the list short even for a house player with very many opponents.
    """
    pairs = matches.select("tournament", *unordered_pair())
    for side in ("low", "high"):
        seat_lookup = active_players.selectExpr(
            "tournament",
            f"player_id AS {side}_id",
            f"struct(seat, total_matches) AS {side}",
        )
        pairs = pairs.join(seat_lookup, ["tournament", f"{side}_id"])
    ordered_pairs = pairs.selectExpr(
        "tournament",
        "least(low, high) AS better",
        "greatest(low.seat, high.seat) AS seat",
    )
    within_lookahead = ordered_pairs.where("seat - better.seat <= better.total_matches")
    return within_lookahead.groupBy(*_SEAT_KEYS).agg(
        collect_set("better.seat").alias("met")
    )


def _find_exhausted_blocks(queue: DataFrame, block_size: int) -> DataFrame:
    """Find blocks where a seat has played everyone; ``beyond`` is the first block after each consecutive run of them."""
    meetings = queue.where("block < last_block").select(
        *_BLOCK_KEYS, explode("met").alias("seat")
    )
    counts = meetings.groupBy(*_BLOCK_KEYS, "seat").count()
    run_id = col("block") - row_number().over(
        Window.partitionBy(*_SEAT_KEYS).orderBy("block")
    )
    next_block = F.max("block").over(Window.partitionBy(*_SEAT_KEYS, "run")) + 1
    return (
        counts.where(col("count") == block_size)
        .withColumn("run", run_id)
        .select(*_BLOCK_KEYS, "seat", next_block.alias("beyond"))
    )


def _carry_over_unpaired(
    unpaired: DataFrame, exhausted_blocks: DataFrame, block_size: int
) -> DataFrame:
    """Compute the carryovers into each block from the currently unpaired players.

    Two optimizations avoid one iteration per block when a house player has played a long range of the standings;
    neither affects the converged result. Such a player is carried through the whole range at once. Also, since each
    block receives an even number of carryovers, an odd count is corrected by toggling the previous block's last seat.
    """
    join_keys = [*_BLOCK_KEYS, "seat", "forced"]
    skippable = exhausted_blocks.withColumn("forced", lit(False))
    to_carry = unpaired.where("block < last_block").join(
        skippable, join_keys, "left_anti"
    )
    to_carry = to_carry.withColumn("block", col("block") + 1).join(
        skippable, join_keys, "left"
    )
    carryovers = to_carry.withColumn(
        "block", expr("explode(sequence(block, coalesce(beyond, block)))")
    ).select(*_QUEUE_COLUMNS)
    odd_count_blocks = (
        carryovers.groupBy(*_BLOCK_KEYS, "last_block").count().where("count % 2 = 1")
    )
    return _symmetric_difference(
        carryovers,
        odd_count_blocks.selectExpr(
            *_BLOCK_KEYS, "last_block", f"block * {block_size}", "false"
        ),
    )


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.union(right)
        .groupBy(*_QUEUE_COLUMNS)
        .count()
        .where("count = 1")
        .drop("count")
    )


def _resolve_carryovers(
    queue: DataFrame, unpaired: DataFrame, block_size: int
) -> DataFrame:
    """Iterate the carried-over and forced players to a fixed point, starting from the first pass's unpaired players."""
    exhausted_blocks = materialize(_find_exhausted_blocks(queue, block_size))
    overrides = forced = unpaired.limit(0)
    while True:
        next_overrides = materialize(
            _carry_over_unpaired(unpaired, exhausted_blocks, block_size).union(forced)
        )
        stale_blocks = materialize(
            _symmetric_difference(next_overrides, overrides).select(*_BLOCK_KEYS)
        )
        if not stale_blocks.isEmpty():
            overrides = next_overrides
            new_unpaired = (
                _recompute_blocks(queue, overrides, stale_blocks)
                .where("id2 IS NULL")
                .select(*_QUEUE_COLUMNS)
            )
            unpaired = materialize(
                unpaired.join(stale_blocks, _BLOCK_KEYS, "left_anti").unionByName(
                    new_unpaired
                )
            )
            continue
        # After convergence, the first unpaired player in the last block has played every available opponent.
        last_block_unpaired = unpaired.where("block = last_block")
        to_force = last_block_unpaired.groupBy("tournament", "last_block").agg(
            F.min("seat").alias("seat")
        )
        if to_force.isEmpty():
            return overrides
        forced = materialize(
            forced.unionByName(
                to_force.withColumns(
                    {"block": _assign_initial_block(block_size), "forced": lit(True)}
                )
            )
        )


def rematch_avoiding_pairings(table: DataFrame, matches: DataFrame) -> DataFrame:
    """Pair standings into ``tournament, board, id1, id2, is_rematch``; the bye follows the usual rule and comes last."""
    block_size = 2 * max(1, rows_per_task(table.sparkSession) // 4)
    seated = seating(table.drop("player_name"))
    seated = materialize(
        seated.select(*_SEAT_KEYS, "player_id", "total_matches", "field_size", "is_bye")
    )
    active_players = seated.where("NOT is_bye")
    queue = (
        active_players.join(
            _collect_previous_opponents(active_players, matches), _SEAT_KEYS, "left"
        )
        .withColumn("last_block", expr(f"greatest(field_size DIV {block_size} - 1, 0)"))
        .withColumns({"block": _assign_initial_block(block_size), "forced": lit(False)})
        .selectExpr(
            *_QUEUE_COLUMNS,
            "player_id",
            "false AS carried",
            "coalesce(met, array()) AS met",
        )
    )
    pairings = materialize(_pair_blocks(queue))
    unpaired = pairings.where("id2 IS NULL").select(*_QUEUE_COLUMNS)
    if not unpaired.isEmpty():
        queue = materialize(queue.where("last_block > 0"))
        overrides = _resolve_carryovers(queue, unpaired, block_size)
        pairings = pairings.join(overrides, _BLOCK_KEYS, "left_anti").unionByName(
            _recompute_blocks(queue, overrides, overrides.select(*_BLOCK_KEYS))
        )

    byes = seated.where("is_bye").selectExpr(
        *_SEAT_KEYS, "player_id AS id1", "false AS forced"
    )
    boards = pairings.where("id2 IS NOT NULL").unionByName(
        byes, allowMissingColumns=True
    )
    numbered_boards = add_window_measures(
        boards, ["tournament"], ["seat"], sized_like=seated, board=group_row_number()
    )
    return numbered_boards.selectExpr(
        "tournament", "board", "id1", "id2", "forced AS is_rematch"
    )
