"""Shard assignment by weighted rendezvous hashing over a region/rack/shard tree, using only DataFrame functions.

At each level, every child scores ``ln(u) / weight``, where ``u`` is a hash of the document key and the child's name.
The highest score is selected (the "straw" draws of Weil et al., CRUSH, 2006). Selection is proportional to weight, and
a child's score is independent of its siblings, so documents move only into or out of subtrees whose weight changes.
"""

import json
import math
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_max,
    col,
    from_json,
    lit,
    ln,
    monotonically_increasing_id,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    xxhash64,
)

from wallchart.llm.columns import unique_column_name, with_struct_fields
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import add_window_measures, group_row_number

_FRACTION_BITS = 52


class Shard(NamedTuple):
    """A leaf of the tree. Rack and region weights are the sum of their shard weights; weight 0 drains a shard."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards numbered from 0, filling racks and regions in order.

    Adding a shard in a new region moves documents only to that shard. Adding one to an existing region increases the
    region's weight, so documents from other regions also move to its existing shards.
    """
    racks = (number // shards_per_rack for number in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def _build_tree_levels(
    tree: Sequence[Shard],
) -> tuple[list[list[list[dict]]], list[tuple]]:
    """Return each level's nodes grouped by parent, and the path to every leaf."""
    if len({shard.number for shard in tree}) != len(tree):
        raise ValueError("Shard numbers must differ.")
    if not all(0 <= shard.weight < math.inf for shard in tree) or not any(
        shard.weight for shard in tree
    ):
        raise ValueError(
            "Weights must be finite and not negative, and at least one must be positive."
        )
    levels, parents = [], [()]
    for depth in (1, 2, 3):
        weights: dict[tuple, float] = defaultdict(float)
        for shard in tree:
            if shard.weight:
                weights[shard[:depth]] += shard.weight
        children: dict[tuple, list[dict]] = {parent: [] for parent in parents}
        for node, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"node": node, "name": json.dumps(path), "weight": weight}
            )
        levels.append(list(children.values()))
        parents = list(weights)
    return levels, parents


def _typed_literal(value: list, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def compute_placement(key: Column, tree: Sequence[Shard]) -> Column:
    """Return a ``region``, ``rack``, ``shard`` struct that depends only on the key and tree. Null keys are valid."""
    levels, leaves = _build_tree_levels(tree)

    def score_child(child: Column) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(key, child["name"]), 64 - _FRACTION_BITS) + 0.5
        ) / 2**_FRACTION_BITS
        return struct(
            (ln(uniform) / child["weight"]).alias("draw"), child["node"].alias("node")
        )

    node = lit(0)
    for level in levels:
        children = _typed_literal(
            level, "array<array<struct<node: int, name: string, weight: double>>>"
        )[node]
        node = array_max(transform(children, score_child))["node"]
    paths = [dict(zip(("region", "rack", "shard"), leaf)) for leaf in leaves]
    return _typed_literal(
        paths, "array<struct<region: string, rack: string, shard: int>>"
    )[node]


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a contiguous zero-based row index within the shard.

    Slots are ordered by key hash, so row order is pseudorandom. Rows with equal keys, including null, share a shard
    and get consecutive slots. Large shards are numbered across multiple tasks. All columns are materialized once and
    shuffled, so select only those needed. Existing output columns are overwritten. Empty input returns no rows.
    """
    sharded = with_struct_fields(docs, compute_placement(col(key), tree))
    packed = sharded.select(
        "shard",
        xxhash64(key).alias("turn"),
        monotonically_increasing_id().alias("copy"),
        struct("*").alias("row"),
    )
    numbered = add_window_measures(
        materialize(packed),
        ["shard"],
        ["turn", "copy"],
        stored=True,
        place=group_row_number(),
    )
    return numbered.select(
        col("row").withField("slot", col("place") - 1).alias("row")
    ).select("row.*")


def write_shards(
    docs: DataFrame, tree: Sequence[Shard], path: str, key: str = "doc_id"
) -> None:
    """Write a new Parquet dataset partitioned by region, rack and shard, with each shard's files in slot order."""
    hash_col = unique_column_name(docs, "turn")
    sharded = with_struct_fields(docs, compute_placement(col(key), tree)).withColumn(
        hash_col, xxhash64(key)
    )
    sort_cols = ["region", "rack", "shard", hash_col]
    # Salt with the source partition id so that a skewed key can be split across several files.
    salt_col = unique_column_name(docs, "source_partition")
    repartitioned = sharded.withColumn(
        salt_col, spark_partition_id()
    ).repartitionByRange(*sort_cols, salt_col)
    repartitioned.sortWithinPartitions(*sort_cols).drop(
        hash_col, salt_col
    ).write.partitionBy(*sort_cols[:3]).parquet(path)
