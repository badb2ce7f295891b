"""Block-partitioned iteration for tournaments that are too large for one task.

Games are partitioned into blocks once and never reshuffled. Each iteration replicates a player's state to the blocks
containing their games, then aggregates the results per player. This needs no joins and avoids hot keys, because even
a high-degree player, such as a house player, has only one state row per block.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    collect_set,
    count,
    explode,
    spark_partition_id,
)
from pyspark.sql.types import StructType

from wallchart.runtime.scratch import materialize, pinned
from wallchart.runtime.session import rows_per_task


class BlockPairs(NamedTuple):
    """A block's player pairs as indices into its state rows, with ``games`` and the first player's total ``score``."""

    first: np.ndarray
    second: np.ndarray
    games: np.ndarray
    score: np.ndarray


def apply_in_blocks(
    replicated_state: DataFrame,
    games: DataFrame,
    func: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Cogroup state and games by block and apply ``func``. If the games are pinned, only the state is shuffled."""
    return (
        replicated_state.groupBy("block")
        .cogroup(games.groupBy("block"))
        .applyInPandas(func, schema)
    )


class GameBlocks(NamedTuple):
    """Block-partitioned games, pinned as rows of ``block, tournament, player1, player2, games, score``."""

    pairs: DataFrame

    def players(self) -> DataFrame:
        """Return ``blocks``, total ``games`` and games as ``player1`` (``as_first``) per ``tournament, player_id``."""
        unpivot_expr = "stack(2, player1, games, player2, 0L) AS (player_id, as_first)"
        by_player = self.pairs.selectExpr(
            "tournament", "block", "games", unpivot_expr
        ).groupBy("tournament", "player_id")
        sums = [F.sum(column).alias(column) for column in ("games", "as_first")]
        return by_player.agg(collect_set("block").alias("blocks"), *sums)

    def visit(
        self,
        state: DataFrame,
        update_fn: Callable[[pd.DataFrame, BlockPairs], dict],
        **agg_fns: Callable[[str], Column]
    ) -> DataFrame:
        """Run one iteration: ``update_fn`` computes new column values per block and ``agg_fns`` merge them per player."""

        def update_block(
            block_state: pd.DataFrame, pairs: pd.DataFrame
        ) -> pd.DataFrame:
            first, second = map(
                pd.Index(block_state["player_id"]).get_indexer,
                (pairs["player1"], pairs["player2"]),
            )
            indexed_pairs = BlockPairs(
                first, second, pairs["games"].to_numpy(), pairs["score"].to_numpy()
            )
            return block_state.assign(**update_fn(block_state, indexed_pairs))

        replicated_state = state.withColumn("block", explode("blocks")).drop("blocks")
        group_cols = [
            column for column in state.columns if column not in (*agg_fns, "blocks")
        ]
        agg_exprs = [agg_fn(name).alias(name) for name, agg_fn in agg_fns.items()]
        block_results = apply_in_blocks(
            replicated_state, self.pairs, update_block, replicated_state.schema
        )
        return block_results.groupBy(*group_cols).agg(
            collect_list("block").alias("blocks"), *agg_exprs
        )


@contextmanager
def cut_into_blocks(games: DataFrame, size: int) -> Iterator[GameBlocks]:
    """Range-partition scored games into blocks, aggregate rematches and pin the result.

    ``size`` is an upper bound on the number of games. Each player's games are co-located where they fit.
    """
    pair_keys = ["tournament", "player1", "player2"]
    pairs = games.repartitionByRange(
        -(-size // rows_per_task(games.sparkSession)), *pair_keys, "match_id"
    )
    pairs = pairs.withColumn("block", spark_partition_id()).groupBy("block", *pair_keys)
    # Materialize the block assignments because range boundaries can change between evaluations.
    with pinned(
        materialize(
            pairs.agg(count("*").alias("games"), F.sum("score").alias("score"))
        ),
        "block",
    ) as pinned_pairs:
        yield GameBlocks(pinned_pairs)
