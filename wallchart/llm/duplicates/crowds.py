"""Exact similarity join for documents in unresolved LSH buckets, avoiding an all-pairs comparison per bucket.

These buckets come from passages shared by many different documents and from large clusters of near-duplicates.
Shingles are ordered by ascending document frequency. The overlap of two sets cannot exceed the length of either suffix
starting at their first shared shingle (Xiao et al., 2008), which prunes nearly all pairs that only share a passage.
Each cluster is first linked through a pivot, its most central member. The remaining documents are compared with the
cluster in bounded-size tiles, which emit only the edges that merge components rather than every matching pair.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    rank,
    sequence,
    struct,
    xxhash64,
)

from wallchart.llm.batches import release_memory
from wallchart.llm.columns import broadcast_if_small
from wallchart.llm.duplicates.union_find import find_roots
from wallchart.llm.ragged import Ragged
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup

# Approximate maximum number of shingles per tile side, and the per-document overhead counted towards it.
TILE_SHINGLES, _DOCUMENT_WEIGHT = 1 << 20, 384
# Minimum number of tile rows for documents outside the largest component; the minimum tile width takes precedence.
_FEWEST_ROWS, _NARROWEST_TILE = 4, 1 << 14
_ROWS_AT_ONCE, _COLUMNS_AT_ONCE = 64, 512
_LINKS = "a long, b long"


def meets_jaccard_threshold[T: (Column, np.ndarray)](
    overlap: T, total_size: T, threshold_pct: int
) -> T:
    """Return whether two sets meet the Jaccard threshold, given their intersection size and the sum of their sizes."""
    return (100.0 + threshold_pct) * overlap >= float(threshold_pct) * total_size


def select_prefix_shingles(sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``shingle, node, size, remaining`` for shingles that could be a set's first match with a similar set."""
    # Hash in a separate step: in the same select as the explode, the whole set would be rehashed for every shingle.
    hashed_df = sets_df.withColumn("set", xxhash64("shingles"))
    postings_df = hashed_df.select(
        "node", "size", "set", explode("shingles").alias("shingle")
    )
    doc_freq_df = (
        postings_df.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    freq_window = Window.partitionBy("node", "set").orderBy(desc("holders"), "shingle")
    ranked_df = join_lookup(postings_df, doc_freq_df, ["shingle"]).withColumn(
        "remaining", rank().over(freq_window).cast("long")
    )
    prefix_df = ranked_df.where(100 * col("remaining") >= threshold_pct * col("size"))
    return materialize(prefix_df.select("shingle", "node", "size", "remaining"))


def _with_pivots(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Keep entries whose shingle spans multiple components, adding its pivot (``centre``) and ``smallest`` set size.

    The pivot is the document containing the shingle whose overlap bound has the most slack over the threshold.
    """
    slack = (100 + threshold_pct) * col("remaining") - threshold_pct * col("size")
    shingle_stats_df = entries.groupBy("shingle").agg(
        F.max(struct(slack, "node", "root", "size", "remaining")).alias("centre"),
        F.min("size").alias("smallest"),
        (F.min("root") != F.max("root")).alias("divided"),
    )
    return join_lookup(entries, shingle_stats_df.where("divided"), ["shingle"])


def pair_with_pivots(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Pair each document with its prefix shingles' pivots, if they are in different components and could be similar."""
    is_candidate = meets_jaccard_threshold(
        least("remaining", "centre.remaining"),
        col("size") + col("centre.size"),
        threshold_pct,
    )
    candidates_df = _with_pivots(entries, threshold_pct).where(
        is_candidate & (col("root") != col("centre.root"))
    )
    return candidates_df.selectExpr("centre.node AS a", "node AS b").distinct()


def find_candidate_groups(entries: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``crowd, node, root, size``, where any two similar documents in different components share a ``crowd``."""
    is_candidate = meets_jaccard_threshold(
        col("remaining"), col("size") + col("smallest"), threshold_pct
    )
    members_df = _with_pivots(entries, threshold_pct).where(is_candidate)
    return members_df.selectExpr(
        "centre.node AS crowd", "node", "root", "size"
    ).distinct()


def _intersection_sizes(left: Ragged, right: Ragged) -> np.ndarray:
    """Compute the intersection size of every left/right pair of sets by multiplying membership matrices."""
    common = np.intersect1d(left.values, right.values)
    encoded_sides = []
    for sets in (left, right):
        columns = np.searchsorted(common, sets.values).astype(np.int32)
        is_shared = np.append(common, 0)[columns] == sets.values
        encoded_sides.append(
            Ragged(columns, sets.offsets).where(is_shared & (columns < len(common)))
        )

    def build_membership_matrix(start: int, sets: Ragged) -> np.ndarray:
        matrix = np.zeros(
            (sets.n_rows, min(_COLUMNS_AT_ONCE, len(common) - start)), np.float32
        )
        chunk = sets.where(
            (sets.values >= start) & (sets.values < start + _COLUMNS_AT_ONCE)
        )
        matrix[chunk.owners(), chunk.values - start] = 1
        return matrix

    overlaps = np.zeros((left.n_rows, right.n_rows), np.int32)
    for start in range(0, len(common), _COLUMNS_AT_ONCE):
        rows, columns = (build_membership_matrix(start, sets) for sets in encoded_sides)
        for row_slice in _row_slices(left.n_rows):
            overlaps[row_slice] += (rows[row_slice] @ columns.T).astype(np.int32)
    return overlaps


def _row_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_AT_ONCE) for start in range(0, n_rows, _ROWS_AT_ONCE)
    ]


def link_tile(tile: pa.Table, threshold_pct: int) -> pa.Table:
    """Return edges that merge a tile's components, working in row slices to skip pairs that are already connected."""
    sets = Ragged.of_lists(tile["shingles"].combine_chunks())
    rows, columns = (
        np.flatnonzero(tile["outsider"].to_numpy() == side) for side in (True, False)
    )
    overlaps = _intersection_sizes(sets.take(rows), sets.take(columns))
    sizes = sets.lengths
    roots, labels = np.unique(tile["root"].to_numpy(), return_inverse=True)
    parent = np.arange(len(roots))
    for row_slice in _row_slices(len(rows)):
        left = parent[labels[rows[row_slice]]]
        right = parent[labels[columns]]
        is_similar = meets_jaccard_threshold(
            overlaps[row_slice],
            sizes[rows[row_slice], None] + sizes[columns],
            threshold_pct,
        )
        row_idx, col_idx = np.nonzero(is_similar & (left[:, None] != right))
        label_map = np.arange(len(roots))
        old_labels, new_labels = find_roots(np.stack([left[row_idx], right[col_idx]]))
        label_map[old_labels] = new_labels
        parent = label_map[parent]
    is_merged = parent != np.arange(len(roots))
    return pa.table({"a": roots[parent[is_merged]], "b": roots[is_merged]})


def link_candidate_groups(
    members_df: DataFrame, sets_df: DataFrame, threshold_pct: int
) -> DataFrame:
    """Return edges ``a, b`` between components that contain similar documents.

    ``members_df`` must be the materialized output of :func:`find_candidate_groups`.
    """
    weights_df = members_df.groupBy("crowd", "root").agg(
        F.sum(col("size") + _DOCUMENT_WEIGHT).alias("weight")
    )
    minority_weight = F.sum("weight") - F.max("weight")
    # Tiles are roughly square. A small minority side is cheap to replicate, so its group is spread over many tasks.
    tile_size = least(
        greatest(minority_weight / _FEWEST_ROWS, lit(_NARROWEST_TILE)),
        lit(TILE_SHINGLES),
    )
    grid_df = weights_df.groupBy("crowd").agg(
        F.max(struct("weight", "root"))["root"].alias("majority"),
        ceil(minority_weight / tile_size).alias("rows"),
        ceil(F.sum("weight") / tile_size).alias("columns"),
    )
    members_df = materialize(
        join_lookup(members_df, grid_df.where("rows > 0"), ["crowd"])
    )
    member_sets_df = sets_df.join(
        broadcast_if_small(members_df.select("node")), "node", "left_semi"
    )
    members_df = join_lookup(members_df, member_sets_df, ["node", "size"])

    def assign_tiles(df: DataFrame, hash_axis: str, replica_axis: str) -> DataFrame:
        tile_idx = pmod(xxhash64("node"), col(hash_axis)).alias(hash_axis)
        replica_idx = explode(sequence(lit(0), col(replica_axis) - 1)).alias(
            replica_axis
        )
        return df.select(
            "crowd",
            tile_idx,
            replica_idx,
            lit(hash_axis == "rows").alias("outsider"),
            "root",
            "shingles",
        )

    def process_tile(tile: pa.Table) -> pa.Table:
        edges = link_tile(tile, threshold_pct)
        release_memory()
        return edges

    # If two documents are in different components, at least one of them is outside the largest component.
    tiles_df = assign_tiles(
        members_df.where("root != majority"), "rows", "columns"
    ).unionByName(assign_tiles(members_df, "columns", "rows"))
    return tiles_df.groupBy("crowd", "rows", "columns").applyInArrow(
        process_tile, _LINKS
    )
