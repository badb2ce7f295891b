"""Test the Kneser-Ney model against a dictionary-based reference implementation of the textbook recursion."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark import TaskContext

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    split_into_words,
)
from tests.support import read_rows
from wallchart.llm import queries
from wallchart.llm.hashing import mix64
from wallchart.llm.perplexity import runs
from wallchart.llm.perplexity.counting import load_kneser_ney, train_kneser_ney
from wallchart.llm.perplexity.scoring import score_texts

BEGIN, END = 0, 1


def tokenize(text):
    return [*split_into_words(text, lower=True), END]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order, raw_counts = order, Counter()
        for text in texts:
            tokens = (BEGIN, *tokenize(text))
            for end in range(2, len(tokens) + 1):
                raw_counts.update(
                    tokens[start:end] for start in range(max(end - order, 0), end)
                )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        self.counts = {
            ngram: (
                n
                if len(ngram) == order or ngram[0] == BEGIN
                else continuation_counts[ngram]
            )
            for ngram, n in raw_counts.items()
        }
        counts_of_counts = Counter((len(ngram), n) for ngram, n in self.counts.items())
        self.discounts = {}
        for k in range(1, order + 1):
            n1, n2, n3, n4 = (counts_of_counts[k, n] for n in (1, 2, 3, 4))
            self.discounts[k] = [0, 0.5, 1, 1.5]
            if n1 and n2 and n3 and n4:
                y = n1 / (n1 + 2 * n2)
                if (
                    min(
                        estimates := [
                            1 - 2 * y * n2 / n1,
                            2 - 3 * y * n3 / n2,
                            3 - 4 * y * n4 / n3,
                        ]
                    )
                    > 0
                ):
                    self.discounts[k] = [0, *estimates]
        self.totals = Counter()
        self.set_aside = defaultdict(float)
        for ngram, n in self.counts.items():
            self.totals[ngram[:-1]] += n
            self.set_aside[ngram[:-1]] += self.discounts[len(ngram)][min(n, 3)]
        self.vocabulary = [ngram[0] for ngram in raw_counts if len(ngram) == 1]

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.vocabulary) + 1)
        lower_order_prob = self.probability(ngram[1:])
        n = self.counts.get(ngram, 0)
        context = ngram[:-1]
        if not self.totals[context]:
            return lower_order_prob
        return (
            n
            - self.discounts[len(ngram)][min(n, 3)]
            + self.set_aside[context] * lower_order_prob
        ) / self.totals[context]

    def score(self, text):
        tokens = (BEGIN, *tokenize(text))
        ngrams = (
            tokens[max(end - self.order, 0) : end] for end in range(2, len(tokens) + 1)
        )
        return sum(math.log10(self.probability(ngram)) for ngram in ngrams)


def generate_markov_texts(seed, count):
    """Generate texts in which each word depends on the previous word."""
    rng, texts = random.Random(seed), []
    for _ in range(count):
        words = [0]
        for _ in range(rng.randint(0, 40)):
            words.append((words[-1] * 7 + int(rng.paretovariate(0.8))) % 500)
        texts.append(" ".join(f"W{word}" for word in words[1:]))
    return texts


TRAINING = [*generate_markov_texts(1, 300), *EDGE_CASE_TEXTS]
UNSEEN = [*generate_markov_texts(2, 40), "never seen at all"]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, order):
    model = train_kneser_ney(documents(spark, TRAINING), order)
    reference = ReferenceKneserNey(TRAINING, order)
    for context in [(BEGIN,), ("w1",), ("w1", "w8", "w57"), ("never",)]:
        ngrams = [
            (*context, word)[-order:] for word in [*reference.vocabulary, "unknown"]
        ]
        assert sum(map(reference.probability, ngrams)) == pytest.approx(1)
    texts = TRAINING + UNSEEN
    scored = collect_sorted_by_id(score_texts(documents(spark, texts), model))
    assert [row.score for row in scored] == pytest.approx(
        list(map(reference.score, texts)), rel=1e-10
    )
    assert [row.perplexity for row in scored] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in scored]
    )


def test_large_model_code_paths_produce_identical_scores(spark, monkeypatch, tmp_path):
    training = documents(spark, TRAINING)
    docs = documents(spark, UNSEEN + EDGE_CASE_TEXTS)
    expected = collect_sorted_by_id(score_texts(docs, train_kneser_ney(training, 3)))
    monkeypatch.setattr(runs, "FAN_OUT_BITS", 2)
    model = train_kneser_ney(training, 3, folder=str(tmp_path / "kept model"))
    assert (
        collect_sorted_by_id(score_texts(docs, model, max_mapped_bytes=0)) == expected
    )
    assert score_texts(documents(spark, []), model, max_mapped_bytes=0).collect() == []

    keys = np.concatenate(
        [
            model.files.open(3, shard)["key"]
            for shard in range(1 << model.files.shard_bits)
        ]
    )
    assert (keys[1:] > keys[:-1]).all()


def test_saved_model_can_be_reloaded_and_is_never_overwritten(spark, tmp_path):
    folder = str(tmp_path / "kept model")
    docs = documents(spark, UNSEEN)
    with pytest.raises(FileNotFoundError):
        load_kneser_ney(spark, folder)
    model = train_kneser_ney(docs, 2, folder=folder)
    with pytest.raises(FileExistsError):
        train_kneser_ney(docs, 1, folder=folder)
    assert load_kneser_ney(spark, folder) == model


def test_resharding_limits_task_input_to_shard_size(spark, monkeypatch):
    monkeypatch.setattr(runs, "FAN_OUT_BITS", 1)
    shard_bits, n_records = 3, 8000

    def emit_sorted_runs(batches):
        for batch in batches:
            keys = np.sort(mix64(batch["id"].to_numpy().view(np.uint64)))
            yield runs.to_runs({"key": keys}, keys, 1)

    def tag_partition_and_split(next_bits, columns):
        order = np.argsort(columns["key"])
        columns[f"task{next_bits}"] = np.full(
            len(order), TaskContext.get().partitionId()
        )
        return runs.to_runs(
            {name: values[order] for name, values in columns.items()},
            columns["key"][order],
            next_bits,
        )

    initial_runs = spark.range(0, n_records, numPartitions=8).mapInArrow(
        emit_sorted_runs, runs.RUNS_DDL
    )
    resharded_runs = (
        runs.reshard_runs(initial_runs, shard_bits, tag_partition_and_split)
        .toArrow()
        .sort_by("shard")
    )
    columns = runs.from_runs(resharded_runs)
    assert len(np.unique(columns["key"])) == len(columns["key"]) == n_records
    assert (np.diff((columns["key"] >> 64 - shard_bits).astype(int)) >= 0).all()
    for task_column in ("task2", "task3"):
        assert np.bincount(columns[task_column]).max() < 1.2 * n_records / 2**shard_bits


def test_word_order_affects_perplexity_on_unseen_text(spark):
    model = train_kneser_ney(documents(spark, TRAINING), 2)
    text = " ".join(UNSEEN)
    original_row, reversed_row = collect_sorted_by_id(
        score_texts(documents(spark, [text, " ".join(reversed(text.split()))]), model)
    )
    assert original_row.unigram_score == pytest.approx(reversed_row.unigram_score)
    assert original_row.score > original_row.unigram_score
    assert 5 * original_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize("max_mapped_bytes", [1 << 30, -1], ids=["mapped", "shuffled"])
def test_empty_model_treats_all_tokens_as_out_of_vocabulary(spark, max_mapped_bytes):
    model = train_kneser_ney(documents(spark, []), 2)
    docs = documents(spark, ["two words"]).selectExpr(
        "*", "'a' AS id", "'b' AS shard", "'c' AS row", "'d' AS score"
    )
    (row,) = score_texts(docs, model, max_mapped_bytes=max_mapped_bytes).collect()
    assert (row.id, row.shard, row.row) == ("a", "b", "c")
    assert (model.tokens, row.n_tokens, row.n_known, row.score, row.perplexity) == (
        0,
        3,
        0,
        0,
        1,
    )


def test_query_matches_reference_model_on_sample(spark, sample_dir):
    docs = sorted(read_rows(sample_dir, "documents"), key=lambda doc: doc.doc_id)
    held_out = [zlib.crc32(str(doc.doc_id).encode()) % 7 == 2 for doc in docs]
    training = [doc.text for doc, is_held_out in zip(docs, held_out) if not is_held_out]
    counts = Counter(token for text in training for token in tokenize(text))
    total = counts.total()
    reference = ReferenceKneserNey(training, queries.NGRAM_ORDER)
    for doc, is_held_out, row in zip(
        docs,
        held_out,
        collect_sorted_by_id(queries.document_perplexities(spark, sample_dir)),
        strict=True,
    ):
        token_freqs = [counts[token] for token in tokenize(doc.text)]
        assert tuple(row)[:5] == (
            doc.doc_id,
            is_held_out,
            len(token_freqs),
            sum(map(bool, token_freqs)),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((n + 1) / (total + len(counts) + 1)) for n in token_freqs)
        )
        assert row.score == pytest.approx(reference.score(doc.text))
