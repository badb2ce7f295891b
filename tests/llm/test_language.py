"""Test held-out accuracy of language identification on the sample data and on small synthetic languages."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted_by_id, documents
from tests.support import read_rows
from wallchart.llm import language as language_module
from wallchart.llm import queries
from wallchart.llm.language import (
    TrainingConfig,
    identify_language,
    train_language_model,
)

SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni".split(),
    "bb": "ka ki ta bre dro glu sva ni".split(),
    "cc": "да но ли ве ро ми".split(),
}
SMALL_TRAINING_CONFIG = TrainingConfig(max_rows=900, bucket_bits=14)


def generate_text(language, rng, num_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(0)
    sizes = {"aa": 3000, "bb": 300, "cc": 30}
    rows = [
        (generate_text(language, rng, 40), language)
        for language, size in sizes.items()
        for _ in range(size)
    ]
    edge_cases = [(None, "aa"), ("123", "digits"), ("kaki", None), *[rows[-1]] * 20]
    return spark.createDataFrame(rows + edge_cases, "text string, lang string")


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, training=SMALL_TRAINING_CONFIG)


def test_learns_rare_language_despite_class_imbalance(spark, model):
    rng = random.Random(1)
    labels = list(SYLLABLES) * 100
    rows = collect_sorted_by_id(
        identify_language(
            documents(spark, [generate_text(language, rng, 20) for language in labels]),
            model,
        )
    )
    assert model.languages == list(SYLLABLES)
    assert (
        np.mean(
            [
                row.lang_pred == language and not row.rejected
                for row, language in zip(rows, labels)
            ]
        )
        > 0.98
    )


def test_scores_are_calibrated_and_rejection_reduces_errors_on_short_texts(
    spark, model
):
    rng = random.Random(2)
    labels = ["aa", "bb"] * 1000
    rows = collect_sorted_by_id(
        identify_language(
            documents(
                spark,
                [generate_text(label, rng, rng.randint(1, 4)) for label in labels],
            ),
            model,
        )
    )
    correct = np.array(
        [row.lang_pred == language for row, language in zip(rows, labels)]
    )
    accepted = ~np.array([row.rejected for row in rows])
    assert np.mean([row.score for row in rows]) == pytest.approx(
        correct.mean(), abs=0.05
    )
    assert (~correct[accepted]).mean() < (~correct).mean() / 2


def test_unknown_script_is_rejected_and_long_text_is_not_truncated(spark, model):
    rng = random.Random(3)
    texts = [
        "αυτή είναι μια άλλη γλώσσα",
        f"{generate_text('aa', rng, 5000)} {generate_text('cc', rng, 60_000)}",
    ]
    unknown_script_row, long_text_row = collect_sorted_by_id(
        identify_language(documents(spark, texts), model)
    )
    assert unknown_script_row.rejected and unknown_script_row.lang_pred in SYLLABLES
    assert long_text_row.lang_pred == "cc"


def test_learns_language_from_small_part_of_long_texts(spark):
    """The two classes differ only in the last 5% of each text."""
    rng = random.Random(4)
    suffix_languages = {"plain": "aa", "signed": "cc"}
    rows = [
        (
            f"{generate_text('aa', rng, 1900)} {generate_text(suffix_languages[label], rng, 100)}",
            label,
        )
        for label in list(suffix_languages) * 40
    ]
    trained_model = train_language_model(
        spark.createDataFrame(rows[:60], "text string, lang string"),
        training=SMALL_TRAINING_CONFIG,
    )
    texts, labels = zip(*rows[60:])
    assert tuple(trained_model.predict(pa.array(texts))[0]) == labels


def test_scores_match_naive_subword_average_across_window_boundaries(
    model, monkeypatch
):
    def hash_subwords(text):
        for word in re.findall(r"[^\W\d_]+", text.lower()):
            for start in range(len(word) + 1):
                hashed = 1
                for character in f" {word} "[start : start + 4].ljust(4, "\0"):
                    hashed = (
                        (hashed ^ hashed >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
                    )
                    yield hashed >> 32 - SMALL_TRAINING_CONFIG.bucket_bits

    def reference_prediction(text):
        subwords = list(hash_subwords(text))
        logits = (
            model._embeddings[:, subwords].mean(axis=1, dtype=float) @ model._output
        )
        exp_logits = np.exp(
            logits * model.sharpness * (len(subwords) / 4) ** model.length_power
        )
        return model.languages[exp_logits.argmax()], pytest.approx(
            exp_logits.max() / exp_logits.sum(), rel=1e-4
        )

    monkeypatch.setattr(language_module, "_WINDOW", 12)
    texts = [
        "Ka, 12 taNI!",
        "a",
        "ka ki ta ni ka ki ta ni ka ni",
        "kata\nnika\tkiki.tata да",
    ]
    assert list(zip(*model.predict(pa.array(texts))[:2])) == list(
        map(reference_prediction, texts)
    )


def test_only_texts_without_letters_are_undetermined(spark, model):
    for row in identify_language(
        documents(spark, [*EDGE_CASE_TEXTS, "́ ①"]), model
    ).collect():
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES, 0 < row.score <= 1) == (
            has_letter,
            has_letter,
        )
        assert has_letter or (row.lang_pred, row.rejected) == ("und", True)


def test_model_is_independent_of_partitioning(spark, labelled, model):
    docs = documents(spark, ["ka", "ta ni bre"])
    retrained_model = train_language_model(
        labelled.repartition(3), training=SMALL_TRAINING_CONFIG
    )
    assert collect_sorted_by_id(
        identify_language(docs, retrained_model)
    ) == collect_sorted_by_id(identify_language(docs, model))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([("kaki", "aa")], ("aa", 1))]
)
def test_handles_empty_or_single_row_training_data(spark, rows, expected):
    trained_model = train_language_model(
        spark.createDataFrame(rows, "text string, lang string"),
        training=SMALL_TRAINING_CONFIG,
    )
    assert (
        tuple(
            identify_language(documents(spark, ["toto"]), trained_model)
            .select("lang_pred", "score")
            .first()
        )
        == expected
    )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    labels = {doc.doc_id: doc.lang for doc in read_rows(sample_dir, "documents")}
    rows = queries.document_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
