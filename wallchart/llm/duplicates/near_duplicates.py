"""Near-duplicate detection using SuperMinHash, LSH banding, Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed into one node, so any number of exact copies costs one row.
Nodes that match on a band share a bucket. Each node is verified against its bucket leaders, and verified edges are
merged into components. A bucket is resolved once all its members are in one component; members of unresolved buckets
fall back to an exact similarity join.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_max,
    bool_and,
    col,
    collect_list,
    count,
    explode,
    first,
    min_by,
    size,
    struct,
    to_json,
    when,
)

from wallchart.llm.batches import add_computed_columns
from wallchart.llm.columns import broadcast_if_small, sanitize_text
from wallchart.llm.duplicates import crowds
from wallchart.llm.duplicates.superminhash import band_keys, shingle_sets
from wallchart.llm.duplicates.union_find import (
    find_components,
    update_components,
    with_roots,
)
from wallchart.llm.ragged import Ragged
from wallchart.runtime.scratch import frees_scratch, materialize
from wallchart.runtime.skew import join_lookup


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling and LSH settings. Documents match if their word shingles have a Jaccard similarity >= ``percent``.

    With 48 bands of 5 rows, the probability that a pair shares no bucket is 2e-6 at exactly 75% similarity and 5e-9
    at 80%. A lower ``percent`` requires fewer ``band_rows``.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.shingle_words)
        keys = band_keys(sets, similarity.bands, similarity.band_rows).view(np.int64)
        fingerprints = [
            xxhash.xxh3_128_digest(sets.row(row)) for row in range(sets.n_rows)
        ]
        bands = Ragged(keys.ravel(), np.arange(len(keys) + 1) * similarity.bands)
        return [sets.lengths, fingerprints, bands.to_lists()]

    return add_computed_columns(
        texts,
        col("text"),
        sketch_batch,
        "size long, fingerprint binary, bands array<long>",
    ).drop("text")


def _materialize_shingle_sets(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Materialize the deduplicated shingle sets of ``nodes``, which must already be materialized."""

    def shingle_batch(batch: pa.Array) -> list:
        sets = shingle_sets(batch, similarity.shingle_words)
        return [
            sets.lengths,
            Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
        ]

    node_texts_df = texts.withColumnRenamed("id", "node").join(
        broadcast_if_small(nodes), "node", "left_semi"
    )
    shingled_df = add_computed_columns(
        node_texts_df, col("text"), shingle_batch, "size long, shingles array<long>"
    ).drop("text")
    sets_df = materialize(shingled_df)
    # Duplicate rows on both sides of a pair would multiply its comparisons. Skip the shuffle if there are none.
    return (
        materialize(sets_df.distinct(), replacing=sets_df)
        if sets_df.count() > nodes.count()
        else sets_df
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, leader, population`` for multi-node buckets, without collecting a bucket in one task."""
    members_df = nodes.select("node", explode("bands").alias("bucket"))
    buckets_df = members_df.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("population")
    )
    return join_lookup(members_df, buckets_df.where("population > 1"), ["bucket"])


def _pair_with_leaders(members_df: DataFrame) -> DataFrame:
    """Return candidate pairs: every two-node bucket, plus each node with the leader it shares the most buckets with."""
    by_pair = members_df.where("node != leader").groupBy("node", "leader")
    pair_stats_df = by_pair.agg(
        count("*").alias("bands"), F.min("population").alias("population")
    )
    leaders_df = pair_stats_df.groupBy("node").agg(
        collect_list(struct("bands", "leader", "population")).alias("leaders")
    )
    top_leader = array_max("leaders")["leader"]
    selected_leaders = F.filter(
        "leaders", lambda x: (x["population"] == 2) | (x["leader"] == top_leader)
    )
    return leaders_df.select(
        explode(selected_leaders["leader"]).alias("a"), col("node").alias("b")
    )


def _verify(pairs_df: DataFrame, sets_df: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the pairs whose full shingle sets meet the Jaccard threshold. Join key ``a`` may be heavily skewed."""
    pairs_df = joined_df = materialize(pairs_df)
    if pairs_df.isEmpty():
        return pairs_df
    for join_key in ("b", "a"):
        lookup_df = sets_df.selectExpr(
            f"node AS {join_key}", f"shingles AS of_{join_key}"
        )
        joined_df = join_lookup(
            joined_df,
            lookup_df.join(
                broadcast_if_small(pairs_df.select(join_key)), join_key, "left_semi"
            ),
            [join_key],
        )
    is_similar = crowds.meets_jaccard_threshold(
        size(array_intersect("of_a", "of_b")),
        size("of_a") + size("of_b"),
        threshold_pct,
    )
    return materialize(joined_df.where(is_similar).select("a", "b"))


def _find_unresolved_nodes(members_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Return the nodes in buckets that span multiple components and contain a pair not yet compared."""
    labeled_df = with_roots(members_df.where("population > 2"), roots_df)
    unresolved_df = (
        labeled_df.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("divided"))
        .where("divided")
    )
    return join_lookup(members_df, unresolved_df, ["bucket"]).select("node").distinct()


@frees_scratch
def _find_duplicate_roots(
    texts: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    members_df = materialize(_find_shared_buckets(nodes))
    sets_df = _materialize_shingle_sets(
        texts, materialize(members_df.select("node").distinct()), similarity
    )
    roots_df = find_components(
        _verify(_pair_with_leaders(members_df), sets_df, similarity.percent)
    )

    unresolved_df = materialize(_find_unresolved_nodes(members_df, roots_df))
    if unresolved_df.isEmpty():
        return roots_df
    prefix_df = crowds.select_prefix_shingles(
        sets_df.join(broadcast_if_small(unresolved_df), "node", "left_semi"),
        similarity.percent,
    )
    pairs_df = crowds.pair_with_pivots(
        with_roots(prefix_df, roots_df), similarity.percent
    )
    roots_df = update_components(
        roots_df, _verify(pairs_df, sets_df, similarity.percent)
    )
    groups_df = materialize(
        crowds.find_candidate_groups(
            with_roots(prefix_df, roots_df), similarity.percent
        )
    )
    return update_components(
        roots_df,
        materialize(
            crowds.link_candidate_groups(groups_df, sets_df, similarity.percent)
        ),
    )


def near_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return only the integer ``key``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest key in the connected component, and the document with that key is ``kept``.
    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle width yields one shingle;
    a null or blank text yields none and matches nothing. Rows that share a key are treated as one document, which can
    match through any of their texts. Rows with a null key are not matched: they get a null component and are kept.
    """
    texts = docs.select(
        col(key).cast("long").alias("id"), sanitize_text(text).alias("text")
    )
    sketches_df = materialize(_compute_sketches(texts, similarity))
    is_eligible = col("id").isNotNull() & (col("size") > 0)
    by_fingerprint = sketches_df.where(is_eligible).groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(F.min("id").alias("node"), first("bands").alias("bands"))
    )
    labels_df = with_roots(
        nodes.select("fingerprint", "node"),
        _find_duplicate_roots(texts, nodes, similarity),
    )
    component_id = when(is_eligible, col("root")).otherwise(col("id"))
    return join_lookup(sketches_df, labels_df, ["fingerprint"], "left").select(
        col("id").alias(key),
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        col("id").eqNullSafe(component_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
) -> DataFrame:
    """Return one row per near-duplicate group, with only the input columns.

    If several rows share the kept key, the one whose JSON representation sorts first is returned.
    """
    groups_df = near_duplicate_groups(docs, key, text, similarity).where(
        col(key).isNotNull()
    )
    key_stats_df = groups_df.groupBy(col(key).alias("id")).agg(
        bool_and("kept").alias("kept"), count("*").alias("rows")
    )
    affected_keys_df = materialize(key_stats_df.where("NOT kept OR rows > 1"))
    packed_df = docs.select(col(key).cast("long").alias("id"), struct("*").alias("row"))
    deduped_df = packed_df.join(
        broadcast_if_small(affected_keys_df.select("id")), "id", "left_anti"
    )
    if not (duplicate_keys_df := affected_keys_df.where("kept").select("id")).isEmpty():
        duplicates_df = packed_df.join(
            broadcast_if_small(duplicate_keys_df), "id", "left_semi"
        )
        deduped_df = deduped_df.union(
            duplicates_df.groupBy("id").agg(min_by("row", to_json("row")))
        )
    return deduped_df.select("row.*")
