"""Test near-duplicate grouping against an exact all-pairs comparison, and SuperMinHash signature properties."""

import random
import tracemalloc
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
    split_into_words,
)
from tests.support import assert_same_rows, event_log, read_rows, collect_tuples
from wallchart.llm import queries
from wallchart.llm.duplicates import crowds
from wallchart.llm.duplicates.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from wallchart.llm.duplicates.superminhash import compute_signatures
from wallchart.llm.duplicates.union_find import find_components
from wallchart.llm.hashing import GOLDEN_GAMMA, mix64
from wallchart.llm.ragged import Ragged, lengths_to_offsets


def shingles(text):
    words = split_into_words(text, lower=True)
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_duplicate_groups(texts):
    sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    overlaps = Counter(
        pair for doc_ids in postings.values() for pair in combinations(doc_ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)
    ]
    return [
        (doc_id, len(sets[doc_id]), root, doc_id == root)
        for doc_id, root in reference_components(sets, edges).items()
    ]


def generate_near_duplicate_corpus():
    """Generate edited copies near the threshold, a chain of successive edits, texts sharing a passage and exact duplicates."""
    rng = random.Random(3)
    passage = generate_prose(1, 60)
    chain = [generate_prose(2, 120)]
    for step in range(40):
        chain.append(replace_random_words(chain[-1], step, 2))
    texts = [
        *(
            replace_random_words(
                generate_prose(base_seed, 100), seed, rng.randint(1, 5)
            )
            for base_seed in (10, 11)
            for seed in range(150)
        ),
        *(
            f"{passage} {generate_prose(100 + seed, rng.randint(6, 40))}"
            for seed in range(200)
        ),
        *(" ".join(passage.split()[: rng.randint(20, 60)]) for _ in range(30)),
        *[generate_prose(3, 30)] * 300,
        *chain,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    return texts


def to_ragged(sets):
    return Ragged(
        np.concatenate(sets).astype(np.uint64),
        lengths_to_offsets([len(elements) for elements in sets]),
    )


def test_early_termination_matches_full_permutation_signature():
    size, rng = 12, np.random.default_rng(0)
    sets = [rng.integers(1 << 62, size=length) for length in (1, 0, 2, 7, 200)]
    for elements, signature in zip(sets, compute_signatures(to_ragged(sets), size)):
        expected = [2**64 - 1] * size
        for element in elements.astype(np.uint64):
            permutation = list(range(size))
            for rank, draw in enumerate(
                mix64(
                    element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
                ).tolist()
            ):
                swap_index = rank + ((draw >> 32) * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                expected[permutation[rank]] = min(
                    expected[permutation[rank]], rank << 32 | draw & 0xFFFFFFFF
                )
        assert signature.tolist() == expected


def test_large_set_signature_is_minimum_of_subset_signatures():
    elements = np.random.default_rng(1).integers(1 << 62, size=100_000)
    full_signature, *subset_signatures = compute_signatures(
        to_ragged([elements, elements[:10], elements[10:]]), 240
    )
    assert full_signature.tolist() == np.minimum(*subset_signatures).tolist()


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(2).integers(1 << 62, size=(600, 80))
    estimates = (
        compute_signatures(to_ragged(unions[:, :70]), 240)
        == compute_signatures(to_ragged(unions[:, 10:]), 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.004)
    assert estimates.var() < 0.7 * (0.75 * 0.25 / 240)


def test_union_find_resolves_chain_and_star_graphs_across_tasks(spark, tiny_tasks):
    chain = random.Random(0).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(2000, 2100)),
        (-7, 9000),
    ]
    roots = find_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        roots.collect(),
        reference_components({node for edge in edges for node in edge}, edges).items(),
    )


def test_oversized_buckets_lose_no_matches(spark):
    texts = generate_near_duplicate_corpus()
    assert_same_rows(
        near_duplicate_groups(documents(spark, texts)).collect(),
        reference_duplicate_groups(dict(enumerate(texts))),
    )


def test_shared_passage_alone_produces_no_candidates(spark):
    sets = [
        (node, 80, [*range(64), *range(1000 * node, 1000 * node + 16)])
        for node in range(1, 700)
    ]
    prefix_shingles = crowds.select_prefix_shingles(
        spark.createDataFrame(sets, "node long, size long, shingles array<long>"), 75
    )
    assert not prefix_shingles.isEmpty()
    assert crowds.find_candidate_groups(
        prefix_shingles.selectExpr("*", "node AS root"), 75
    ).isEmpty()


def test_tiled_comparison_covers_all_cross_component_pairs(spark, monkeypatch):
    """Nodes below 20 form one component, each node has one duplicate, and the sets are large enough to need several tiles."""
    monkeypatch.setattr(crowds, "TILE_SHINGLES", 40_000)
    nodes = spark.range(60).selectExpr("id AS node", "3000L AS size")
    sets = nodes.selectExpr(
        "*", "sequence(node % 30 * 500, node % 30 * 500 + 2999) AS shingles"
    )
    edges = crowds.link_candidate_groups(
        nodes.selectExpr("*", "7L AS crowd", "if(node < 20, 0, node) AS root"), sets, 75
    )
    assert set(collect_tuples(edges)) == {
        (0 if node < 20 else node, node + 30) for node in range(30)
    }


def test_threshold_is_inclusive_and_only_ascii_case_is_ignored(spark):
    texts = [
        "a b c d e f g h",
        "A B\tc d e\nf g",
        "p q r s t u v w x y z",
        "p q r s t u v w x",
        "É b",
        "é b",
        "é  B",
    ]
    groups = collect_sorted_by_id(near_duplicate_groups(documents(spark, texts)))
    assert [row.n_shingles for row in groups] == [4, 3, 7, 5, 1, 1, 1]
    assert [row.component_id for row in groups] == [0, 0, 2, 3, 4, 5, 5]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "a b"),
        (None, "a b"),
        (3, None),
        (4, None),
        (5, "c"),
        (5, "d"),
        (6, "d"),
    ]
    ids, texts = zip(*rows)
    deduplicated = drop_near_duplicates(documents(spark, texts, ids))
    assert_same_rows(
        collect_tuples(deduplicated),
        [(1, "a b"), (None, "a b"), (3, None), (4, None), (5, "c")],
    )


def test_duplicate_ids_do_not_cause_edge_fan_out(spark, tmp_path):
    texts = [generate_prose(1, 100), replace_random_words(generate_prose(1, 100), 0, 1)]
    copies = 300
    with event_log(spark, tmp_path) as log:
        groups = collect_tuples(
            near_duplicate_groups(documents(spark, texts * copies, [0, 1] * copies))
        )
    assert_same_rows(groups, [(0, 96, 0, True), (1, 96, 0, False)] * copies)
    assert log.rows_read < copies**2 / 10


def test_query_matches_all_pairs_reference_on_sample(spark, sample_dir):
    texts = {doc.doc_id: doc.text for doc in read_rows(sample_dir, "documents")}
    assert_same_rows(
        queries.near_duplicates(spark, sample_dir).collect(),
        reference_duplicate_groups(texts),
    )


def test_full_tile_of_similar_sets_has_bounded_peak_memory():
    rows_per_side = crowds.TILE_SHINGLES // (384 + 60)
    sets = [[*range(59), 1000 + i] for i in range(2 * rows_per_side)]
    tile = pa.table(
        {
            "outsider": [True] * rows_per_side + [False] * rows_per_side,
            "root": range(2 * rows_per_side),
            "shingles": sets,
        }
    )
    tracemalloc.start()
    edges = crowds.link_tile(tile, 75)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert edges.to_pydict() == {
        "a": [0] * (2 * rows_per_side - 1),
        "b": list(range(1, 2 * rows_per_side)),
    }
    assert peak < 50 << 20
