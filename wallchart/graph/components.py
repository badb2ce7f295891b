"""Connected components of the opponent graph. Cross-tournament matches can connect any number of tournaments."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from wallchart.operators.seats import ENTRY_KEYS, select_entrants
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import rows_per_task, get_shuffle_partitions
from wallchart.runtime.skew import join_lookup

_ROOTS_SCHEMA = "node long, root long"


def _find_roots(edges: pd.DataFrame) -> pd.DataFrame:
    """Run vectorized union-find: repeatedly link each root to a smaller adjacent root and compress paths."""
    endpoints, nodes = pd.factorize(edges.to_numpy().ravel())
    src = endpoints[0::2]
    dst = endpoints[1::2]
    parent = np.arange(len(nodes))
    while (roots_differ := parent[src] != parent[dst]).any():
        src = parent[src[roots_differ]]
        dst = parent[dst[roots_differ]]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
    return pd.DataFrame({"node": nodes, "root": nodes[parent]})


def _find_roots_by_chunk(
    limit: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    chunk: list[pd.DataFrame] = []
    for batch in batches:
        chunk.append(batch)
        if sum(map(len, chunk)) > limit:
            yield _find_roots(pd.concat(chunk))
            chunk = []
    if chunk:
        yield _find_roots(pd.concat(chunk))


def _contract_graph(edges: DataFrame, roots: DataFrame, seed: int) -> DataFrame:
    """Contract each node into its root, find the contracted graph's components and return each node's final root."""
    for endpoint in edges.columns:
        edges = (
            edges.join(roots.toDF(endpoint, "merged"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("merged", endpoint)
        )
    endpoints = edges.columns
    contracted = (
        edges.select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
        .where("a != b")
        .distinct()
    )
    final_roots = _find_components(materialize(contracted), seed + 1).toDF(
        "root", "final"
    )
    return roots.join(final_roots, "root", "left").selectExpr(
        "node", "coalesce(final, root) AS root"
    )


def _find_components(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``node, root`` with one root per component, using random contraction until the graph fits in one task.

    Each node merges into the node with the lowest hash among itself and its neighbours. This removes a constant
    fraction of the nodes on average, so the number of iterations is logarithmic even for a single long path.
    """
    limit = rows_per_task(edges.sparkSession)
    if edges.count() <= limit:
        return edges.coalesce(1).mapInPandas(
            partial(_find_roots_by_chunk, limit), _ROOTS_SCHEMA
        )
    neighbours = edges.selectExpr("stack(4, a, b, b, a, a, a, b, b) AS (node, near)")
    roots = neighbours.groupBy("node").agg(
        min_by("near", xxhash64(lit(seed), "near")).alias("root")
    )
    return materialize(_contract_graph(edges, materialize(roots), seed))


def opponent_groups(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's connected component: ``group_id`` (lowest player id), ``group_size`` and tournament count."""
    spark = matches.sparkSession
    # Co-locate each tournament's matches so that most components are resolved before any further shuffle.
    edges = matches.where("player2 IS NOT NULL").repartitionByRange(
        get_shuffle_partitions(spark), "tournament", "id"
    )
    local_roots = edges.select("player1", "player2").mapInPandas(
        partial(_find_roots_by_chunk, rows_per_task(spark)), _ROOTS_SCHEMA
    )
    local_roots = materialize(local_roots)
    roots = _contract_graph(
        local_roots,
        materialize(local_roots.groupBy("node").agg(F.min("root").alias("root"))),
        seed=0,
    )

    members = select_entrants(players).join(
        roots.toDF("player_id", "root"), "player_id", "left"
    )
    members = materialize(
        members.selectExpr(*ENTRY_KEYS, "coalesce(root, player_id) AS root")
    )
    components = members.groupBy("root").agg(
        F.min("player_id").alias("group_id"),
        count("*").alias("group_size"),
        count_distinct("tournament").alias("group_tournaments"),
    )
    return join_lookup(members, components, ["root"]).drop("root")
