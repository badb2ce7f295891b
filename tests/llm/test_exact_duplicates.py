"""Test exact deduplication against brute-force grouping, and which rows the Bloom filter keeps out of the shuffle."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    split_into_words,
)
from tests.support import assert_same_rows, event_log, run_sql, collect_tuples
from wallchart.llm import queries
from wallchart.llm.duplicates import bloom
from wallchart.llm.duplicates.bloom import BloomFilterConfig, split_duplicate_candidates
from wallchart.llm.duplicates.exact import drop_exact_duplicates, exact_duplicate_groups


def reference_duplicate_groups(ids, texts):
    groups = defaultdict(list)
    for doc_id, text in zip(ids, texts):
        groups["".join(split_into_words(text))].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for text, members in groups.items():
        canonical, digest = min(members), hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member[-1], canonical[-1], len(members), member == canonical, digest)
            for member in members
        )


@pytest.mark.parametrize(
    "size",
    [BloomFilterConfig(), BloomFilterConfig(max_bytes=8)],
    ids=["roomy", "saturated"],
)
def test_groups_match_brute_force_regardless_of_filter_saturation(spark, size):
    rng = random.Random(2)
    texts = [
        generate_prose(rng.randrange(400), 9).replace(
            " ", rng.choice([" ", "", "\t\n"])
        )
        for _ in range(600)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *["the same"] * 300,
        "The same",
        "the\xa0same",
        "long " * 1_000_000,
        "long" * 1_000_000,
    ]
    ids = rng.sample(range(-500, 2**62), len(texts))
    docs = documents(spark, texts, ids).repartition(7)
    assert_same_rows(
        exact_duplicate_groups(docs, size=size).collect(),
        reference_duplicate_groups(ids, texts),
    )
    expected_ids = [
        (row[0],) for row in reference_duplicate_groups(ids, texts) if row[3]
    ]
    assert_same_rows(
        drop_exact_duplicates(docs, size=size).select("doc_id").collect(), expected_ids
    )


def test_handles_ties_null_keys_and_duplicate_rows(spark):
    ids = [5, 3, None, 9, 9, None, None, 2]
    texts = ["a b", "a\nb", "ab ", "c", "c", "d", "e  ", "e"]
    docs = documents(spark, texts, ids).withColumns(
        {"digest": lit("mine"), "row": lit(1), "_block": lit(2)}
    )
    expected_groups = [
        (5, 3, 3, False),
        (3, 3, 3, True),
        (None, 3, 3, False),
        *[(9, 9, 2, True)] * 2,
        (None, None, 1, True),
    ]
    expected_groups += [(None, None, 2, True), (2, None, 2, False)]
    assert_same_rows(
        exact_duplicate_groups(docs).drop("text_sha256").collect(), expected_groups
    )
    expected_rows = [(3, "a\nb"), (9, "c"), (None, "d"), (None, "e  ")]
    assert_same_rows(
        drop_exact_duplicates(docs).collect(),
        [(*row, "mine", 1, 2) for row in expected_rows],
    )
    assert drop_exact_duplicates(docs.limit(0)).collect() == []


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_BYTES_PER_MERGE", 400_000)
    df = spark.range(0, 600_000, 1, 6).selectExpr("id", "string(id % 590000) AS digest")
    unique_df, candidates_df = split_duplicate_candidates(df, "digest")
    duplicate_predicate = "id < 10000 OR id >= 590000"
    assert collect_tuples(unique_df.selectExpr(f"count_if({duplicate_predicate})")) == [
        (0,)
    ]
    assert unique_df.count() + candidates_df.count() == 600_000
    assert candidates_df.count() < 20_000 + 580_000 / 150


def test_unique_rows_are_not_shuffled(spark, tmp_path):
    docs = spark.range(0, 50_000, 1, 4).selectExpr(
        "id AS doc_id", "string(id % 49900) AS text"
    )
    with event_log(spark, tmp_path) as log:
        assert drop_exact_duplicates(docs).toArrow().num_rows == 49_900
    assert log.rows_shuffled < 600


@pytest.mark.parametrize("repeats", [0, 400])
def test_heavy_mode_identifies_unique_rows_beyond_filter_capacity(spark, repeats):
    df = spark.range(0, 50_000, 1, 4).selectExpr(
        "id", f"string(id % {50_000 - repeats}) AS digest"
    )
    config_for_500_keys = BloomFilterConfig(max_bytes=1000)
    assert (
        split_duplicate_candidates(df, "digest", config_for_500_keys)[1].count()
        > 45_000
    )
    unique_df, candidates_df = split_duplicate_candidates(
        df, "digest", config_for_500_keys, heavy=True
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert {*range(repeats), *range(50_000 - repeats, 50_000)} <= candidate_ids
    assert len(candidate_ids) <= 3 * repeats and unique_df.count() == 50_000 - len(
        candidate_ids
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(queries.EXACT_DUPLICATES_SQL, sample_dir).fetchall()
    assert not all(is_canonical for *_, is_canonical, _ in expected)
    assert_same_rows(queries.exact_duplicates(spark, sample_dir).collect(), expected)
