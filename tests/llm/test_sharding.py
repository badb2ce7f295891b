"""Test key distribution, rebalancing and slot assignment in the weighted hash tree."""

import json
import math
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tests.llm.support import documents
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.sharding import (
    Shard,
    assign_shards,
    compute_placement,
    build_uniform_tree,
    write_shards,
)

NUM_KEYS = 40_000


def count_shard_moves(spark, old_tree, new_tree):
    """Return the number of keys for each (old shard, new shard) pair."""
    shards = [
        compute_placement(col("id"), tree)["shard"] for tree in (old_tree, new_tree)
    ]
    return {
        (old, new): count
        for old, new, count in spark.range(NUM_KEYS).groupBy(*shards).count().collect()
    }


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_distributes_keys_by_weight_regardless_of_shard_order(spark):
    tree = list(map(Shard, "nnnss", "aabac", range(5), [4, 1, 2, 3, 0]))
    fractions = {
        pair: count / NUM_KEYS
        for pair, count in count_shard_moves(spark, tree, tree[::-1]).items()
    }
    assert fractions == pytest.approx(
        {(0, 0): 0.4, (1, 1): 0.1, (2, 2): 0.2, (3, 3): 0.3}, abs=0.01
    )


def test_reweighting_within_rack_only_moves_keys_within_rack(spark):
    tree = build_uniform_tree(16)
    reweighted_tree = [
        tree[0]._replace(weight=1.5),
        tree[1]._replace(weight=0.5),
        *tree[2:],
    ]
    moves = {
        pair
        for pair in count_shard_moves(spark, tree, reweighted_tree)
        if pair[0] != pair[1]
    }
    assert moves == {(1, 0), (2, 0), (3, 0), (1, 2), (1, 3)}


def test_increasing_shard_weight_only_moves_keys_into_enclosing_subtrees(spark):
    tree = build_uniform_tree(24)
    for old, new in count_shard_moves(
        spark, tree, [tree[0]._replace(weight=3), *tree[1:]]
    ):
        if old != new:
            divergence_depth = next(
                depth for depth in (1, 2, 3) if tree[old][:depth] != tree[new][:depth]
            )
            assert tree[new][:divergence_depth] == tree[0][:divergence_depth]


def test_adding_shard_in_new_region_only_moves_its_share_of_keys(spark):
    pair_counts = count_shard_moves(
        spark, build_uniform_tree(16), build_uniform_tree(17)
    )
    moves = {
        (old, new): count for (old, new), count in pair_counts.items() if old != new
    }
    assert {new for _, new in moves} == {16}
    assert sum(moves.values()) / NUM_KEYS == pytest.approx(1 / 17, abs=0.005)


@pytest.mark.parametrize(
    "tree",
    [[], [Shard("r", "k", 0, 0)], [Shard("r", "k", 0, -1)], [Shard("r", "k", 0)] * 2],
)
def test_rejects_invalid_tree(spark, tree):
    with pytest.raises(ValueError, match="must"):
        compute_placement(lit(1), tree)


def test_slots_are_contiguous_with_skew_from_null_and_duplicate_keys(spark, tiny_tasks):
    ids = [*range(300), *[7] * 300, *[None] * 300]
    rows = assign_shards(
        documents(spark, [None] * len(ids), ids), build_uniform_tree(4)
    ).collect()
    assert Counter(row.doc_id for row in rows) == Counter(ids)
    assert len({(row.doc_id, row.shard) for row in rows}) == len(set(ids))
    assert_contiguous_slots(rows)


def test_written_shards_read_back_in_slot_order(spark, tmp_path):
    docs = documents(spark, ["text"] * 200)
    tree = build_uniform_tree(3)
    write_shards(docs, tree, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("region=*/rack=*/shard=*/*.parquet"))
    written_ids = [
        key
        for path in files
        for key in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id
        for row in assign_shards(docs, tree).orderBy("shard", "slot").collect()
    ]


def test_document_shards_query_on_sample_data(spark, sample_dir):
    texts = {
        doc.doc_id: doc.text.encode() for doc in read_rows(sample_dir, "documents")
    }
    rows = queries.document_shards(spark, sample_dir).collect()
    expected = [
        (key, len(text) + 1, zlib.crc32(text), "key")
        for key, text in sorted(texts.items())
    ]
    assert sorted(tuple(row)[:4] for row in rows) == expected
    assert {row.shard for row in rows} == set(range(16))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
    assert_contiguous_slots(rows)


def test_shards_and_slots_match_python_reference(spark):
    tree = [
        Shard(f"r{shard_id % 3}", f"k{shard_id % 2}", shard_id, shard_id % 4 * 1.5)
        for shard_id in range(14)
    ]

    def hash_key(key):
        return xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)

    def find_shard_path(key):
        def rendezvous_score(path):
            uniform = (
                (xxhash.xxh64_intdigest(json.dumps(path).encode(), hash_key(key)) >> 12)
                + 0.5
            ) / 2**52
            return math.log(uniform) / sum(
                shard.weight for shard in tree if shard[: len(path)] == path
            )

        path = ()
        for depth in range(3):
            path = max(
                {
                    shard[: depth + 1]
                    for shard in tree
                    if shard.weight and shard[:depth] == path
                },
                key=rendezvous_score,
            )
        return path

    shard_sizes, expected = Counter(), {}
    for key in sorted(range(-300, 300), key=lambda key: hash_key(key) ^ 1 << 63):
        path = find_shard_path(key)
        expected[key] = (*path, shard_sizes[path])
        shard_sizes[path] += 1
    assert {
        row[0]: row[1:]
        for row in assign_shards(spark.range(-300, 300), tree, "id").collect()
    } == expected
