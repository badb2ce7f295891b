"""Connected components using hierarchical union-find, with a bounded number of edges per task."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import rows_per_task
from wallchart.runtime.skew import join_lookup

_ROOTS_SCHEMA = "node long, root long"


def find_roots(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of a ``(2, n)`` edge array and their roots, using union by smallest ID and path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parent]


def _find_partition_roots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        yield pa.record_batch(list(find_roots(np.hstack(edges))), ["node", "root"])


def find_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node, root`` for every endpoint in the materialized ``edges_df`` (``a, b``).

    The root is the smallest node in the component. Each task runs union-find on one range partition of the edges, and
    a high-degree node's edges can span multiple partitions. If a node gets different roots in different partitions,
    those roots are connected by new edges, and the resulting smaller graph is solved recursively.
    """
    num_partitions = -(-edges_df.count() // rows_per_task(edges_df.sparkSession))
    if num_partitions <= 1:
        return materialize(
            edges_df.coalesce(1).mapInArrow(_find_partition_roots, _ROOTS_SCHEMA)
        )
    local_roots_df = materialize(
        edges_df.repartitionByRange(num_partitions, "a", "b").mapInArrow(
            _find_partition_roots, _ROOTS_SCHEMA
        )
    )
    min_roots_df = materialize(
        local_roots_df.groupBy("node").agg(F.min("root").alias("a"))
    )
    root_edges_df = (
        local_roots_df.join(min_roots_df, "node")
        .where("a != root")
        .selectExpr("a", "root AS b")
        .distinct()
    )
    global_roots_df = find_components(materialize(root_edges_df)).toDF("a", "root")
    return materialize(
        join_lookup(min_roots_df, global_roots_df, ["a"], "left").selectExpr(
            "node", "coalesce(root, a) AS root"
        )
    )


def with_roots(df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``, defaulting to the node itself if it has no edges."""
    return join_lookup(df, roots_df, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )


def update_components(roots_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the connected components after adding the materialized ``edges_df``."""
    return (
        roots_df
        if edges_df.isEmpty()
        else find_components(
            edges_df.unionByName(roots_df.selectExpr("root AS a", "node AS b"))
        )
    )
