"""Test block-max WAND against exhaustive BM25 scoring, and decontamination on injected benchmark leaks."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)
from tests.support import read_rows, collect_tuples
from wallchart.llm import queries
from wallchart.llm.hashing import mix64
from wallchart.llm.leaks.bm25 import BlockMaxIndex, inverse_document_frequency
from wallchart.llm.leaks.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_leaks,
    split_items,
    unsearched_items,
)
from wallchart.llm.ragged import Ragged, lengths_to_offsets
from wallchart.runtime import files
from wallchart.runtime.scratch import scratch_scope

# The questions and answers in this file are synthetic test data.
BENCHMARK_ITEMS = [
    (number, generate_prose(500 + number, 24), generate_prose(600 + number, 14))
    for number in range(30)
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return spark.createDataFrame(items, "item_id long, question string, answer string")


def collect_leaked_ids(df):
    return [[leak.item_id for leak in row.leaks] for row in collect_sorted_by_id(df)]


@pytest.mark.parametrize("n_items", [1, 8, 203])
def test_search_matches_exhaustive_scoring(n_items):
    rng = np.random.default_rng(n_items)
    items = [
        (rng.zipf(1.3, rng.integers(1, 40)) % 300).tolist() for _ in range(n_items)
    ]
    passages = rng.zipf(1.3, (900, 20)) % 400
    doc_freqs = Counter(word for item in items for word in set(item))
    avg_length = np.mean(list(map(len, items)))
    words = np.concatenate(items)
    idf = inverse_document_frequency(
        np.array([doc_freqs[word] for word in words]), n_items
    )
    index = BlockMaxIndex(
        Ragged(
            mix64(words.astype(np.uint64)), lengths_to_offsets(list(map(len, items)))
        ),
        idf,
        avg_length,
        6,
    )

    expected = {}
    for item_id, item in enumerate(items):
        length_norm = 1.2 * (0.25 + 0.75 * len(item) / avg_length)
        weights = {
            word: math.log((n_items + 1) / (doc_freqs[word] + 0.5))
            * count
            * 2.2
            / (count + length_norm)
            for word, count in Counter(item).items()
        }
        threshold = min(
            sum(map(weights.get, set(item[i : i + 6])))
            for i in range(max(len(item) - 5, 1))
        )
        for passage_id, passage in enumerate(passages.tolist()):
            if (
                score := sum(weights.get(word, 0) for word in set(passage))
            ) >= threshold - 1e-9:
                expected[passage_id, item_id] = score
    hits = index.search(
        index.terms(mix64(passages.ravel().astype(np.uint64))).reshape(passages.shape)
    )
    assert expected and len(hits.scores) == len(expected)
    assert dict(
        zip(zip(hits.passages.tolist(), hits.items.tolist()), hits.scores)
    ) == pytest.approx(expected)


def test_question_and_answer_overlap_distinguish_leak_types(spark):
    _, question, answer = BENCHMARK_ITEMS[7]
    injected = [
        f"{question} {answer}",
        " | ".join(f"{question} {answer}".upper().split()),
        question,
        answer,
        replace_random_words(f"{question} {answer}", 1, 3),
        " ".join(question.split()[:9]),
        " ".join(sorted(f"{question} {answer}".split())),
    ]
    texts = [
        f"{generate_prose(i, 100 + i)} {text} {generate_prose(50 + i, 80)}"
        for i, text in enumerate(injected)
    ]
    verbatim, reformatted, question_only, answer_only, edited, *clean = (
        collect_sorted_by_id(find_leaks(documents(spark, texts), benchmark(spark)))
    )
    overlaps = [
        tuple(row.leaks[0])[2:]
        for row in (verbatim, reformatted, question_only, answer_only)
    ]
    assert overlaps == [(1, 1, 38), (1, 1, 38), (1, 0, 24), (0, 1, 14)]
    assert [leak.item_id for leak in edited.leaks] == [7]
    assert [row.contaminated for row in clean] == [False, False]


def test_ngram_match_is_found_across_passage_boundaries(spark):
    ngram = " ".join(BENCHMARK_ITEMS[3][1].split()[5:18])
    texts = [
        f"{generate_prose(1, n_before)} {ngram} {generate_prose(2, n_after)}"
        for n_before in range(45)
        for n_after in (0, 30)
    ]
    assert collect_leaked_ids(
        find_leaks(documents(spark, texts), benchmark(spark))
    ) == [[3]] * len(texts)


def test_distant_partial_matches_do_not_combine_into_a_leak(spark):
    _, question, answer = BENCHMARK_ITEMS[11]
    first = " ".join(question.split()[:12])
    second = " ".join(question.split()[12:])
    texts = [
        f"{first} {generate_prose(1, 3)} {second}",
        f"{first} {generate_prose(1, 3000)} {second}",
        f"{answer} {generate_prose(1, 3000)} {question} {answer} {generate_prose(2, 3000)} {question}",
    ]
    nearby, distant, repeated = collect_sorted_by_id(
        find_leaks(documents(spark, texts), benchmark(spark))
    )
    assert nearby.contaminated and not distant.contaminated
    assert [tuple(leak)[2:] for leak in repeated.leaks] == [(1, 1, 38)]


def test_sharded_index_matches_single_index(spark):
    docs = documents(
        spark,
        [
            " ".join(question for _, question, _ in BENCHMARK_ITEMS[::3]),
            generate_prose(1, 50),
        ],
    )
    expected = collect_sorted_by_id(find_leaks(docs, benchmark(spark)))
    assert len(expected[0].leaks) == 10
    with scratch_scope(spark) as scratch_dirs:
        assert (
            collect_sorted_by_id(
                find_leaks(
                    docs, benchmark(spark), matching=MatchingConfig(max_index_words=400)
                )
            )
            == expected
        )
        # One table for the items and one for the hits, regardless of the number of index shards.
        assert sum(files.exists(spark, folder) for folder in scratch_dirs) == 2


def test_flags_for_edited_questions_match_ngram_overlap_reference(spark):
    def is_contaminated(text, question):
        text_words = text.replace(".", "").split()
        question_words = question.replace(".", "").split()
        ngrams = set(zip(*(text_words[offset:] for offset in range(4))))
        starts = [
            i
            for i in range(len(question_words) - 3)
            if tuple(question_words[i : i + 4]) in ngrams
        ]
        has_long_match = any(
            " ".join(question_words[i : i + 13]) in " ".join(text_words)
            for i in range(len(question_words) - 12)
        )
        return has_long_match or len(
            {i + offset for i in starts for offset in range(4)}
        ) >= 0.6 * len(question_words)

    rng = random.Random(0)
    questions = [question for _, question, _ in BENCHMARK_ITEMS] * 20
    texts = [
        f"{generate_prose(seed, rng.randint(1, 60))} {replace_random_words(question, seed, rng.randint(1, 7))} {generate_prose(-seed, 30)}"
        for seed, question in enumerate(questions, 1000)
    ]
    expected = list(map(is_contaminated, texts, questions))
    assert 200 < sum(expected) < 450
    assert [
        row.contaminated
        for row in collect_sorted_by_id(
            find_leaks(documents(spark, texts), benchmark(spark))
        )
    ] == expected


def test_handles_edge_case_documents_and_items(spark, caplog):
    short = (2, "How many legs has a spider?", "Eight")
    chinese = (3, "这条河一共有多少座桥", None)
    items = [
        BENCHMARK_ITEMS[0],
        BENCHMARK_ITEMS[0],
        short,
        chinese,
        (4, None, None),
        (5, "x", ""),
        (None, generate_prose(9, 20), None),
    ]
    leaks_by_text = {
        f"{generate_prose(1, 60_000)} {BENCHMARK_ITEMS[0][1]}": [0],
        "Q: How many legs has a “spider”?\nA: eight.": [2],
        "How many legs has a spider? Nobody knows.": [],
        "请问，这条河一共有多少座桥？": [3],
        generate_prose(9, 20): [None],
    }
    docs = documents(spark, [*EDGE_CASE_TEXTS, *leaks_by_text])
    assert collect_leaked_ids(find_leaks(docs, benchmark(spark, items))) == [[]] * len(
        EDGE_CASE_TEXTS
    ) + list(leaks_by_text.values())
    assert "2 benchmark items are too short" in caplog.text
    assert sorted(collect_tuples(unsearched_items(benchmark(spark, items)))) == [
        (4, 0),
        (5, 1),
    ]
    assert drop_contaminated(docs, benchmark(spark, [])).count() == docs.count()


def test_splits_item_text_into_question_and_answer(spark):
    qa_pairs = [
        ("Why? Really?", " Yes. So."),
        ("One. Two. ", "Three."),
        ("Just this.", ""),
        ("", ""),
    ]
    texts = [
        (None if not question else question + answer,) for question, answer in qa_pairs
    ] + [("Sum? Answer: 4",)]
    split_df = split_items(spark.createDataFrame(texts, "text string")).select(
        "question", "answer"
    )
    assert collect_tuples(split_df) == [*qa_pairs, ("Sum? ", " 4")]


def test_query_flags_sample_documents_with_13gram_overlap(spark, sample_dir):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.casefold())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(item.text) for item in read_rows(sample_dir, "benchmark"))
    )
    expected = {
        doc.doc_id: not benchmark_ngrams.isdisjoint(extract_ngrams(doc.text))
        for doc in read_rows(sample_dir, "documents")
    }
    assert any(expected.values())
    assert (
        dict(
            collect_tuples(
                queries.benchmark_leaks(spark, sample_dir).select(
                    "doc_id", "contaminated"
                )
            )
        )
        == expected
    )
