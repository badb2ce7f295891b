"""Iterative message passing that sums a value over each player's incoming edges (links).

Edges are partitioned into blocks once, by tournament and player, and never reshuffled. Instead of one row per edge,
each iteration shuffles one value to each block that needs it and one partial sum back. The edges of a high-degree
player, such as a house player, span many blocks, which avoids hot keys.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    lit,
    pmod,
    spark_partition_id,
)

from wallchart.graph.blocks import apply_in_blocks
from wallchart.operators.seats import ENTRY_KEYS
from wallchart.runtime.scratch import materialize, pinned
from wallchart.runtime.session import rows_per_task

_SUMS_SCHEMA = "tournament long, player_id long, total double, sources long"
# A tournament's edges are left unsplit only if at least this many tournaments of its size fit in a block.
_SMALL_TOURNAMENTS_PER_BLOCK = 4


def _sum_in_block(visitors: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
    edge_values = links.assign(
        value=links["source"].map(visitors.groupby("source")["value"].first())
    )
    return edge_values.groupby(ENTRY_KEYS, as_index=False)["value"].agg(
        total="sum", sources="size"
    )


class PartitionedEdges(NamedTuple):
    """Pinned edges (``block, tournament, player_id, source``) and entries with the ``blocks`` they are routed to."""

    held: DataFrame
    entries: DataFrame

    def send(self, state: DataFrame, value: Column) -> DataFrame:
        """Compute partial sums of ``value`` per block. ``state`` must have the rows and columns of ``entries``."""
        messages = state.select("player_id", value, explode("blocks")).toDF(
            "source", "value", "block"
        )
        return apply_in_blocks(messages, self.held, _sum_in_block, _SUMS_SCHEMA)

    def receive(self, partial_sums: DataFrame) -> DataFrame:
        """Return ``entries`` with their aggregated ``total`` and count of ``sources``, both null if nothing was sent."""
        sums = partial_sums.groupBy(*ENTRY_KEYS).agg(
            F.sum("total").alias("total"), F.sum("sources").alias("sources")
        )
        return self.entries.join(sums.hint("merge"), ENTRY_KEYS, "left")


def assign_blocks_by_range(links: DataFrame, size: int) -> DataFrame:
    """Assign a ``block`` to each ``tournament, player_id, source`` edge by range partitioning.

    ``size`` is an upper bound on the edge count. Extra columns allow duplicate edges to be split across blocks.
    """
    partitioned = links.repartitionByRange(
        size // rows_per_task(links.sparkSession) + 1, *links.columns
    )
    sorted_links = partitioned.sortWithinPartitions("player_id", "source")
    return sorted_links.select(
        spark_partition_id().alias("block"), *ENTRY_KEYS, "source"
    )


def assign_blocks_by_tournament(links: DataFrame, matches: DataFrame) -> DataFrame:
    """Hash each small tournament to a negative block id without a shuffle; large ones use :func:`assign_blocks_by_range`.

    Assumes that each match produces at most two edges and that every edge has a non-null tournament.
    """
    limit = rows_per_task(links.sparkSession)
    link_counts = matches.groupBy("tournament").agg(expr("2 * count(*) AS links"))
    large_counts = dict(
        link_counts.dropna()
        .where(col("links") > limit // _SMALL_TOURNAMENTS_PER_BLOCK)
        .collect()
    )
    is_large = col("tournament").isin(list(large_counts))
    large_total = sum(large_counts.values())
    num_blocks = (2 * matches.count() - large_total) // limit + 1
    small_links = links.where(~is_large).sortWithinPartitions(
        "tournament", "source", "player_id"
    )
    hashed_links = small_links.select(
        (pmod(F.hash("tournament"), lit(num_blocks)) - num_blocks).alias("block"),
        *ENTRY_KEYS,
        "source"
    )
    return (
        hashed_links.union(assign_blocks_by_range(links.where(is_large), large_total))
        if large_counts
        else hashed_links
    )


@contextmanager
def pinned_links(entries: DataFrame, links: DataFrame) -> Iterator[PartitionedEdges]:
    """Pin edges that have been assigned to blocks. Every edge's source must be in ``entries``."""
    # Materialize the block assignments because range boundaries can change between evaluations.
    edges = materialize(links)
    routing_table = edges.groupBy(col("source").alias("player_id")).agg(
        collect_set("block").alias("blocks")
    )
    routed_entries = materialize(
        entries.join(routing_table.hint("merge"), "player_id", "left")
    )
    with pinned(edges, "block") as pinned_edges, pinned(
        routed_entries, *ENTRY_KEYS
    ) as pinned_entries:
        yield PartitionedEdges(pinned_edges, pinned_entries)
