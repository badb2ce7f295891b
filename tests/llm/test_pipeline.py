"""Test the pipeline on synthetic documents, and each operator and stage on edge-case inputs."""

from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, xxhash64

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    replace_random_words,
    generate_prose,
)
from wallchart.llm.duplicates.exact import exact_duplicate_groups
from wallchart.llm.duplicates.near_duplicates import near_duplicate_groups
from wallchart.llm.language import LanguageModel, TrainingConfig, identify_language
from wallchart.llm.leaks.decontamination import find_leaks, split_items
from wallchart.llm.pages.main_text import extract_main_text
from wallchart.llm.perplexity.counting import train_kneser_ney
from wallchart.llm.perplexity.scoring import score_texts
from wallchart.llm.pii.detector import default_detector, find_personal_data
from wallchart.llm.quality.rules import score_quality
from wallchart.llm.quality.signals import with_signals
from wallchart.llm.queries import BYTE_VOCABULARY, PIECE_MODEL, tokenizer_path
from wallchart.llm.repeats.runs import find_periodic_runs
from wallchart.llm.sharding import assign_shards, build_uniform_tree
from wallchart.llm.tokens.counts import count_tokens
from wallchart.llm.tokens.pieces import encode_pieces

BENCHMARK_ITEM = generate_prose(900, 30)
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = "kept score ids shard n_tokens runs keep_id decoded".split()
CONFLICTING_COLUMNS += (
    "id row fields fresh gathered redacted node size turn copy place _slice".split()
)


@cache
def long_text():
    return generate_prose(7, 500_000)


@cache
def one_language():
    return LanguageModel(["kaki"], ["aa"], TrainingConfig(bucket_bits=8))


OPERATORS = {
    "leaks": lambda docs: find_leaks(
        docs, split_items(docs.selectExpr("doc_id AS item_id", "text"))
    ),
    "personal data": lambda docs: find_personal_data(docs, default_detector()),
    "language": lambda docs: identify_language(docs, one_language()),
    "near duplicates": near_duplicate_groups,
    "quality": lambda docs: score_quality(with_signals(docs)),
    "perplexity": lambda docs: score_texts(docs, train_kneser_ney(docs, 1)),
    "main text": lambda docs: extract_main_text(docs, "text"),
    "pieces": lambda docs: encode_pieces(docs, tokenizer_path(PIECE_MODEL)),
    "token counts": lambda docs: count_tokens(docs, tokenizer_path(BYTE_VOCABULARY)),
    "shards": lambda docs: assign_shards(docs, build_uniform_tree(2)),
    "exact duplicates": exact_duplicate_groups,
    "periodic runs": find_periodic_runs,
}


@pytest.fixture
def folder(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        tmp_path / "benchmark.parquet",
    )
    return tmp_path


def write_documents(data_dir, ids, texts):
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        "lang": pa.nulls(len(ids), pa.string()),
        "n_chars": pa.nulls(len(ids), pa.int64()),
    }
    columns |= {
        name: pa.array(["mine"] * len(ids), pa.string()) for name in CONFLICTING_COLUMNS
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    return list(columns)


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_handles_empty_input_and_conflicting_columns(spark, name):
    empty_df = OPERATORS[name](documents(spark, []))
    assert empty_df.collect() == []
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "with.dot"], lit("mine"))
    rows = OPERATORS[name](
        documents(
            spark, [BENCHMARK_ITEM, BENCHMARK_ITEM, None], [1, 1, None]
        ).withColumns(extra_columns)
    ).collect()
    assert len(rows) == 3
    for row in rows:
        assert {
            column for column, value in row.asDict().items() if value != "mine"
        } == set(empty_df.columns)


@pytest.mark.parametrize(
    "name",
    [name for name in OPERATORS if name not in ("leaks", "shards", "periodic runs")],
)
def test_operator_handles_multi_megabyte_text(spark, name):
    docs = documents(spark, [long_text(), "short"])
    assert OPERATORS[name](docs).select(xxhash64("*")).distinct().count() == 2


def test_detects_leak_at_end_of_multi_megabyte_text(spark, folder):
    docs = documents(spark, [f"{long_text()} {BENCHMARK_ITEM}", long_text()])
    assert [
        row.doc_id
        for row in corpus_pipeline.remove_benchmark_leaks(
            spark, docs, str(folder)
        ).collect()
    ] == [1]


def test_pipeline_applies_every_stage(spark, folder):
    # The address is made up for the test.
    pii_text = f"{generate_prose(3, 80)} Write to jo@example.org today."
    texts = [generate_prose(1, 200), generate_prose(2, 30_000), pii_text]
    texts += [
        generate_prose(1, 200),
        replace_random_words(generate_prose(1, 200), 0, 2),
        f"{generate_prose(4, 90)} {BENCHMARK_ITEM}",
        " | ".join(generate_prose(5, 90).split()),
    ]
    columns = write_documents(
        folder,
        [0, *range(len(texts) + len(EDGE_CASE_TEXTS))],
        [texts[0], *texts, *EDGE_CASE_TEXTS],
    )

    result = corpus_pipeline.run(spark, str(folder))
    expected = [*texts[:2], pii_text.replace("jo@example.org", "[EMAIL]")]
    assert result.columns == [*columns, "starts", "ends", "lossless"]
    rows = collect_sorted_by_id(result)
    assert [(row.doc_id, row.text) for row in rows] == list(enumerate(expected))
    assert [row.n_chars for row in rows] == list(map(len, expected))
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 0 and row.kept == "mine"
        for row in rows
    )


def test_pipeline_handles_empty_corpus(spark, folder):
    write_documents(folder, [], [])
    assert corpus_pipeline.run(spark, str(folder)).collect() == []


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_later_stages_keep_rows_with_nulls_and_empty_texts(spark, folder, stage):
    result = stage(
        spark,
        documents(spark, [None, "", "some words", None], [1, 2, None, None]),
        str(folder),
    )
    assert stage is corpus_pipeline.tokenize or result.columns == ["doc_id", "text"]
    assert sorted(str((row.doc_id, row.text)) for row in result.collect()) == sorted(
        map(str, [(1, None), (2, ""), (None, "some words"), (None, None)])
    )
