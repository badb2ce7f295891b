"""Language identification using averaged hashed subword embeddings and a linear softmax (Joulin et al., 2017).

The model is trained with stochastic gradient descent on a bounded sample, calibrated on held-out texts, and
broadcast. Prediction processes every text in full and requires no shuffle.
"""

import re
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit, pmod, xxhash64

from wallchart.llm.batches import CHUNK_SIZE, add_computed_columns, share
from wallchart.llm.columns import sanitize_text
from wallchart.llm.ragged import Ragged, lengths_to_offsets

UNDETERMINED = "und"

_SUBWORD_LENGTHS = 4
# Misclassifications are rare, so calibration needs this many crops to observe enough of them.
_CALIBRATION_CROPS = 4000
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = ord(" ")
_WINDOW = CHUNK_SIZE // 4
_UP_TO_LAST_GAP = re.compile(r".*[\s.,;:!?。、]", re.DOTALL)
# Beyond this many characters, text length no longer increases confidence.
_SURE_LENGTH = 400


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The training sample contains at most ``max_rows`` untruncated texts."""

    max_rows: int = 8_000
    bucket_bits: int = 18
    dimensions: int = 16
    epochs: int = 5
    batch_size: int = 32
    learning_rate: float = 1.0
    # Target precision of accepted predictions, and the fraction of known-language texts that may be rejected as
    # out-of-distribution.
    precision: float = 0.99
    unfamiliar_share: float = 0.005
    seed: int = 0


def _build_letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps everything else to a space."""
    table = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    letters = [
        code for code in range(len(table)) if unicodedata.category(chr(code))[0] in "LM"
    ]
    table[letters] = [ord(chr(code).lower()[0]) for code in letters]
    return table


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _random_crops(texts: list[str], rng: np.random.Generator) -> list[str]:
    """Return a random-length substring of each text, so that training and calibration also cover short texts."""
    lengths = [min(round(len(text) ** rng.uniform(0.2, 1)), _WINDOW) for text in texts]
    starts = [
        rng.integers(len(text) - length + 1) for text, length in zip(texts, lengths)
    ]
    return [
        text[start : start + length]
        for text, start, length in zip(texts, starts, lengths)
    ]


def _iter_text_chunks(text: str) -> Iterator[str]:
    """Yield chunks of at most ``_WINDOW`` characters, split at word boundaries unless a word exceeds that size."""
    start = 0
    while len(text) - start > _WINDOW:
        boundary = _UP_TO_LAST_GAP.match(text, start, start + _WINDOW)
        yield text[start : (start := boundary.end() if boundary else start + _WINDOW)]
    yield text[start:]


class LanguageModel:
    """A trained, calibrated classifier. Its size depends on ``bucket_bits`` and ``dimensions``, not on data volume."""

    def __init__(
        self,
        texts: list[str],
        languages: list[str],
        training: TrainingConfig = TrainingConfig(),
    ):
        self.languages = sorted(set(languages))
        self._letters = _build_letter_table()
        self._bucket_bits = training.bucket_bits
        self._seen = np.zeros(1 << training.bucket_bits, bool)
        self.sharpness = 1.0
        self.length_power = 0.0
        self.least_score = 0.0
        self.least_familiarity = 0.0
        if not texts:
            return
        rng = np.random.default_rng(training.seed)
        labels = np.searchsorted(self.languages, languages)
        # Hold out every fifth text of each language for calibration.
        label_order = np.argsort(labels, kind="stable")
        is_holdout = (
            np.arange(len(labels))
            - np.searchsorted(labels[label_order], labels[label_order])
        ) % 5 == 4
        train_rows, holdout_rows = label_order[~is_holdout], label_order[is_holdout]
        self._descend(
            [texts[row] for row in train_rows], labels[train_rows], training, rng
        )
        if len(holdout_rows):
            holdout_rows = np.resize(
                holdout_rows, max(len(holdout_rows), _CALIBRATION_CROPS)
            )
            self._calibrate(
                _random_crops([texts[row] for row in holdout_rows], rng),
                labels[holdout_rows],
                training,
            )

    def _subwords(self, texts: list[str]) -> list[Ragged]:
        """Return, per subword length, the hash bucket of the subword starting at each letter or leading space."""
        padding = " " * _SUBWORD_LENGTHS
        joined = "".join(f" {text}{padding}" for text in texts) + padding
        codes = self._letters[np.frombuffer(joined.encode("utf-32-le"), "<u4")]
        offsets = lengths_to_offsets([len(text) + 1 + len(padding) for text in texts])
        size = offsets[-1]
        is_letter = codes != _SPACE
        starts = np.flatnonzero(is_letter[:size] | is_letter[1 : size + 1])
        offsets = np.searchsorted(starts, offsets)
        hashes = np.ones(len(starts), np.uint32)
        in_word = np.ones(len(starts), bool)
        buckets = []
        for step in range(_SUBWORD_LENGTHS):
            next_codes = codes[step:][starts]
            hashes = (hashes ^ hashes >> 15 ^ next_codes * in_word) * _HASH_MULTIPLIER
            buckets.append(
                Ragged((hashes >> (32 - self._bucket_bits)).astype(np.intp), offsets)
            )
            if step:
                in_word &= next_codes != _SPACE
        return buckets

    def _descend(
        self,
        texts: list[str],
        labels: np.ndarray,
        training: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        """Minimise cross-entropy over shuffled mini-batches, decaying the learning rate linearly to zero."""
        embeddings = np.zeros((len(self._seen), training.dimensions), np.float32)
        output_weights = rng.normal(
            size=(training.dimensions, len(self.languages))
        ).astype(np.float32)
        # Run more epochs on small samples to ensure enough gradient steps.
        epochs = max(training.epochs, 200 * training.batch_size // len(texts))
        order = np.concatenate([rng.permutation(len(texts)) for _ in range(epochs)])
        for start in range(0, len(order), training.batch_size):
            rows = order[start : start + training.batch_size]
            subwords = self._subwords(_random_crops([texts[row] for row in rows], rng))
            bucket_ids, columns = np.unique(
                np.concatenate([buckets.values for buckets in subwords]),
                return_inverse=True,
            )
            flat_indices = (
                np.tile(subwords[0].owners(), len(subwords)) * len(bucket_ids) + columns
            )
            counts = (
                np.bincount(flat_indices, minlength=len(rows) * len(bucket_ids))
                .reshape(len(rows), -1)
                .astype(np.float32)
            )
            frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

            mean_embeddings = frequencies @ embeddings[bucket_ids]
            logit_grads = _softmax(mean_embeddings @ output_weights)
            logit_grads[np.arange(len(rows)), labels[rows]] -= 1
            learning_rate = training.learning_rate * (1 - start / len(order))
            embeddings[bucket_ids] -= (
                learning_rate * frequencies.T @ (logit_grads @ output_weights.T)
            )
            output_weights -= (
                learning_rate / len(rows) * mean_embeddings.T @ logit_grads
            )
            self._seen[bucket_ids] = True
        # Only the output layer's column space affects the logits, so project onto it. With few languages, this
        # reduces the embedding dimension.
        basis, self._output = np.linalg.qr(output_weights)
        self._embeddings = np.ascontiguousarray((embeddings @ basis).T)

    def _totals(self, texts: list[str]) -> np.ndarray:
        """Return each text's position count, count of longest subwords seen in training, and embedding sum."""
        subwords = self._subwords(texts)
        per_position = [
            sum(component[buckets.values] for buckets in subwords)
            for component in self._embeddings
        ]
        per_position.insert(0, self._seen[subwords[-1].values])
        return np.stack(
            [
                subwords[0].lengths,
                *(
                    Ragged(values, subwords[0].offsets).sums()
                    for values in per_position
                ),
            ]
        )

    def _evidence(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's logits, capped length, and coverage (fraction of longest subwords seen in training).

        Long texts are aggregated chunk by chunk to limit memory usage.
        """
        chunk_iters = list(map(_iter_text_chunks, texts))
        totals = self._totals(list(map(next, chunk_iters)))
        for row, remaining_chunks in enumerate(chunk_iters):
            for chunk in remaining_chunks:
                totals[:, row] += self._totals([chunk])[:, 0]
        lengths = np.maximum(totals[0], 1)
        logits = np.einsum(
            "dt,dl->tl", totals[2:] / (_SUBWORD_LENGTHS * lengths), self._output
        )
        return logits, np.minimum(lengths, _SURE_LENGTH)[:, None], totals[1] / lengths

    def _calibrate(
        self, texts: list[str], labels: np.ndarray, training: TrainingConfig
    ) -> None:
        """Fit length-dependent temperature scaling, then the score and coverage thresholds for rejection."""
        logits, lengths, coverage = self._evidence(texts)

        def log_loss(params: tuple[float, float]) -> float:
            probs = _softmax(logits * params[0] * lengths ** params[1])[
                np.arange(len(labels)), labels
            ]
            return -np.log(probs + 1e-12).mean()

        self.sharpness, self.length_power = min(
            product(np.geomspace(0.02, 5, 25), np.linspace(0, 1, 6)), key=log_loss
        )
        probs = _softmax(logits * self.sharpness * lengths**self.length_power)
        score_order = np.argsort(-probs.max(axis=1), kind="stable")
        precisions = np.cumsum(
            (probs.argmax(axis=1) == labels)[score_order]
        ) / np.arange(1, len(labels) + 1)
        cutoff = np.flatnonzero(precisions >= training.precision).max(initial=0)
        self.least_score = (
            probs[score_order[cutoff]].max() if cutoff < len(labels) - 1 else 0.0
        )
        # Assume one extra unseen word per text, so the threshold leaves a margin even if the sample is fully covered.
        smoothed_coverage = (
            coverage * lengths[:, 0] / (lengths[:, 0] + _SUBWORD_LENGTHS)
        )
        self.least_familiarity = np.quantile(
            smoothed_coverage,
            training.unfamiliar_share,
            weights=lengths[:, 0],
            method="inverted_cdf",
        )

    def predict(self, batch: pa.Array) -> list[np.ndarray]:
        """Return the predicted language, calibrated probability and rejection flag for each text."""
        texts = batch.to_pylist()
        if not self.languages:
            return [
                np.full(len(texts), UNDETERMINED),
                np.zeros(len(texts)),
                np.ones(len(texts), bool),
            ]
        logits, lengths, coverage = self._evidence(texts)
        probs = _softmax(logits * self.sharpness * lengths**self.length_power)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        scores = probs.max(axis=1) * has_letter
        predictions = np.where(
            has_letter, np.array(self.languages)[probs.argmax(axis=1)], UNDETERMINED
        )
        return [
            predictions,
            scores,
            ~has_letter
            | (scores < self.least_score)
            | (coverage < self.least_familiarity),
        ]


def train_language_model(
    labelled_df: DataFrame,
    text: str = "text",
    language: str = "lang",
    training: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on a sample of at most ``training.max_rows`` rows, balanced across languages.

    Rows with a null language or no letters are excluded, and the sample is deduplicated. Sampling is independent
    of row order and partitioning. If there are no usable rows, the model has no languages.
    """
    examples_df = labelled_df.select(
        sanitize_text(text).alias("text"),
        col(language).cast("string").alias("language"),
    )
    examples_df = examples_df.where(col("language").isNotNull())
    language_counts = dict(
        examples_df.groupBy("language").count().limit(training.max_rows + 1).collect()
    )
    if len(language_counts) > training.max_rows:
        raise ValueError("There are more languages than rows in the sample.")
    if not language_counts:
        return LanguageModel([], [], training)

    # Stratified sampling: estimate each text's rank by hash within its language, then take the lowest ranks overall.
    row_count = create_map(
        *[lit(value) for pair in language_counts.items() for value in pair]
    )[col("language")]
    approx_rank = pmod(xxhash64("text"), lit(1 << 53)) / (1 << 53) * row_count
    candidates_df = examples_df.withColumn("place", approx_rank).where(
        col("place") < 2 * training.max_rows / len(language_counts)
    )
    valid_df = candidates_df.where(col("text").rlike(r"\p{L}")).distinct()
    sample = (
        valid_df.orderBy("place", "language", "text").limit(training.max_rows).collect()
    )
    return LanguageModel(
        [row.text for row in sample], [row.language for row in sample], training
    )


def identify_language(
    docs_df: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``.

    A prediction is rejected if its confidence is too low or the text is out-of-distribution; ``lang_pred`` still
    holds the most likely language, with ties broken alphabetically. Null texts, texts with no letters, and all texts
    scored by an untrained model get ``und`` with score 0 and are rejected. Texts are never truncated. Duplicate rows
    get the same result, existing columns with the output names are overwritten, and empty input gives empty output.
    """
    broadcast_model = share(docs_df.sparkSession, model)
    output_schema = "lang_pred string, score double, rejected boolean"
    return add_computed_columns(
        docs_df,
        sanitize_text(text),
        lambda texts: broadcast_model.value.predict(texts),
        output_schema,
        _WINDOW,
    )
