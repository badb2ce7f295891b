"""Test graph-based phrase counts and collocations against a brute-force count of the n-grams in each clause."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.llm.support import EDGE_CASE_TEXTS, split_into_words
from tests.support import assert_same_rows, read_rows, collect_tuples
from wallchart.llm import queries
from wallchart.llm.phrases import flow, graph
from wallchart.llm.phrases.collocations import (
    MiningConfig,
    association_score,
    mine_collocations,
)
from wallchart.llm.phrases.flow import count_phrases
from wallchart.llm.phrases.graph import build_graph


def create_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def generate_repetitive_texts():
    """Generate texts from a small vocabulary so that phrases of every length repeat."""
    rng = random.Random(4)
    parts = [
        "a ",
        "B ",
        "b\t",
        "c ",
        "é ",
        "É ",
        "z ",
        "\x00 ",
        "new york city ",
        ". ",
        ",",
        "\r\n",
        " ",
        "😀 ",
        "～ ",
    ]
    weights = [30, 10, 10, 8, 4, 2, 2, 1, 4, 4, 2, 1, 2, 3, 3]
    texts = [
        "".join(rng.choices(parts, weights, k=rng.randrange(120))) + f"rare{n} a b"
        for n in range(300)
    ]
    return [
        (rng.choice(["en", "en", "de", "und", "", None]), text)
        for text in [*texts, *texts[:20], *EDGE_CASE_TEXTS]
    ]


def reference_phrase_counts(rows, max_length):
    counts = defaultdict(Counter)
    for lang, text in rows:
        lang_counts = counts["und" if lang is None else lang]
        for words in (
            split_into_words(clause, lower=True)
            for clause in re.split(r"[.,;:!?\x0A-\x0D]", text or "")
        ):
            lang_counts[()] += len(words)
            for length in range(1, max_length + 1):
                lang_counts.update(zip(*(words[offset:] for offset in range(length))))
    return counts


def reference_collocations(rows, config):
    for lang, counts in reference_phrase_counts(rows, config.longest).items():
        candidates = {
            phrase: freq
            for phrase, freq in counts.items()
            if len(phrase) > 1 and freq >= config.min_count
        }
        fragments = {
            candidate[start:stop]
            for candidate, count in candidates.items()
            for start in range(len(candidate))
            for stop in range(start + 2, len(candidate) + (start > 0))
            if 100 * count >= config.fragment_percent * counts[candidate[start:stop]]
        }
        scored, n = [], counts[()]
        for phrase in candidates.keys() - fragments:
            split_counts = [
                (counts[phrase[:split]], counts[phrase[split:]])
                for split in range(1, len(phrase))
            ]
            scores = [
                1000 * counts[phrase] * n // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    " ".join(phrase),
                    counts[phrase],
                    *split_counts[scores.index(min(scores))],
                    n,
                    min(scores),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from (
            (lang, rank, *row) for rank, row in enumerate(scored[: config.top], 1)
        )


def test_unary_paths_are_compacted_up_to_branch_points(spark):
    docs = create_corpus_df(
        spark, [("en", "a b c d e. A b c d e! b c d x, q"), ("en", "o o o o o")]
    ).coalesce(1)
    paths = [("a b c", 2), ("b c d", 3), ("c d e", 2), ("c d x", 1), ("o o o", 3)]
    clause_ends = [("d e", 2), ("d x", 1), ("q", 1), ("o o", 1)]
    assert_same_rows(
        build_graph(docs, 3).select("words", "weight").collect(), paths + clause_ends
    )
    single_path_docs = create_corpus_df(
        spark, [("en", "a b c d e f g h")] * 3
    ).coalesce(1)
    assert collect_tuples(
        build_graph(single_path_docs, 3).select("words", "weight")
    ) == [("a b c d e f g h", 3), ("g h", 3)]


@pytest.mark.parametrize("longest", [2, 5])
def test_phrase_counts_match_brute_force(spark, monkeypatch, longest):
    monkeypatch.setattr(graph, "BYTES_AT_ONCE", 3000)
    monkeypatch.setattr(flow, "STEPS_PER_SHARD", 100)
    rows = [(lang or "", text or "") for lang, text in generate_repetitive_texts()] + [
        ("en", " ".join(map(str, range(700))))
    ]
    expected = [
        (lang, " ".join(phrase), len(phrase), count)
        for lang, counts in reference_phrase_counts(rows, longest).items()
        for phrase, count in counts.items()
    ]
    assert_same_rows(
        count_phrases(
            build_graph(create_corpus_df(spark, rows), longest), longest, 1
        ).collect(),
        expected,
    )


def test_common_prefix_does_not_skew_shards(spark):
    docs = spark.range(20_000).selectExpr(
        "'en' AS lang", "concat('thanks to our dear w', id) AS text"
    )
    shard_sizes = (
        flow.partition_steps(build_graph(docs, 5), 5)
        .groupBy("shard")
        .agg(F.sum(F.length("lengths")).alias("steps"))
    )
    assert shard_sizes.selectExpr(
        "count(*) = 8 AND max(steps) < 1.1 * min(steps)"
    ).first()[0]


@pytest.mark.parametrize(
    "mining",
    [MiningConfig(min_count=3), MiningConfig(3, 12, fragment_percent=45, top=7)],
)
def test_collocations_match_brute_force(spark, mining):
    docs = create_corpus_df(spark, generate_repetitive_texts()).withColumns(
        dict.fromkeys(["phrase", "count", "a", "rank"], lit("mine"))
    )
    assert_same_rows(
        mine_collocations(docs, mining=mining).collect(),
        reference_collocations(generate_repetitive_texts(), mining),
    )


def test_collocation_matches_hand_computed_example(spark):
    docs = create_corpus_df(
        spark, [(None, "New York City. new york city; new shoes, old city")]
    )
    result_df = mine_collocations(docs, mining=MiningConfig(min_count=2))
    assert collect_tuples(result_df) == [("und", 1, "new york city", 2, 3, 2, 10, 3333)]


def test_scores_are_exact_beyond_64_bits(spark):
    cases = [
        (10**13 - 1, 10**14 + 1, 10**13, 10**14),
        (3 * 10**12, 7 * 10**13, 7 * 10**12, 3 * 10**12),
    ]
    scores = spark.createDataFrame(cases, "a long, n long, l long, r long").select(
        association_score(*map(col, "anlr"))
    )
    assert collect_tuples(scores) == [
        (1000 * a * n // (left * right),) for a, n, left, right in cases
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", ". ,")]], ids=["no rows", "no words"]
)
def test_empty_corpus_returns_no_rows(spark, rows):
    assert (
        mine_collocations(
            create_corpus_df(spark, rows), mining=MiningConfig(min_count=1)
        ).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    expected = list(
        reference_collocations(
            [(doc.lang, doc.text) for doc in read_rows(sample_dir, "documents")],
            MiningConfig(),
        )
    )
    assert expected
    assert_same_rows(queries.collocations(spark, sample_dir).collect(), expected)
