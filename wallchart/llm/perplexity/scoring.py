"""Compute document log probability and perplexity under a Kneser-Ney model."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from wallchart.llm.batches import CHUNK_SIZE, add_computed_columns, split_values
from wallchart.llm.columns import sanitize_text
from wallchart.llm.perplexity.counting import KneserNeyModel
from wallchart.llm.perplexity.excerpts import (
    NgramLookup,
    fetch_model_subsets,
    read_model_subset,
)
from wallchart.llm.perplexity.hash_arrays import ShardReader
from wallchart.llm.perplexity.ngrams import STAT_COLUMNS, ngrams, suffix_keys
from wallchart.llm.perplexity.runs import compute_shard_bits
from wallchart.llm.ragged import Ragged, lengths_to_offsets
from wallchart.runtime.scratch import materialize_with_metric

MAX_MAPPED_BYTES = 32 << 30
# Well below the OS limit on memory mappings per process.
_MAX_MAPPED_FILES = 1 << 14
_PIECE_BYTES = 2 * CHUNK_SIZE
_BATCH_BYTES = 8 * CHUNK_SIZE
# Per-row overhead added to the text size, so that batches of empty texts are bounded too.
_ROW_BYTES = 64
_SCORE_TYPES = {
    "n_tokens": "long",
    "n_known": "long",
    "unigram_score": "double",
    "score": "double",
    "perplexity": "double",
}
_SCORES_DDL = ", ".join(map(" ".join, _SCORE_TYPES.items()))


def token_probabilities(model: KneserNeyModel, stats: list[np.ndarray]) -> np.ndarray:
    """Compute token probabilities from each order's statistics at consecutive positions.

    Interpolation starts from the uniform distribution and proceeds to higher orders. An n-gram's context is the
    (n-1)-gram at the previous position, so no probability is returned for the first position.
    """
    probs = np.full(len(stats[0]) - 1, 1 / (model.vocabulary + 1))
    context = np.array(model.empty_context)
    for discounts, order_stats in zip(model.discounts, stats):
        _, _, total, n1, n2, n3_plus = context
        count = order_stats[1:, STAT_COLUMNS.index("count")]
        discounted_count = count - np.array([0, *discounts])[np.minimum(count, 3)]
        backoff_mass = discounts[0] * n1 + discounts[1] * n2 + discounts[2] * n3_plus
        probs = np.where(
            total > 0,
            (discounted_count + backoff_mass * probs) / np.maximum(total, 1),
            probs,
        )
        context = order_stats[:-1].T
    return probs


def _aggregate_scores(
    model: KneserNeyModel, stats: list[np.ndarray], lengths: np.ndarray
) -> list[np.ndarray]:
    """Aggregate token scores per text. ``lengths`` counts each text's positions, including the leading ``BEGIN``."""
    n_tokens = lengths - 1
    is_token = np.ones(lengths.sum(), bool)
    is_token[lengths_to_offsets(lengths)[:-1]] = False
    occurrences = stats[0][is_token, STAT_COLUMNS.index("occurrences")]
    unigram_probs = (occurrences + 1) / (model.tokens + model.vocabulary + 1)
    per_token = (
        occurrences > 0,
        np.log10(unigram_probs),
        np.log10(token_probabilities(model, stats)[is_token[1:]]),
    )
    n_known, unigram_score, score = (
        Ragged(values, lengths_to_offsets(n_tokens)).sums() for values in per_token
    )
    return [n_tokens, n_known, unigram_score, score, 10 ** (-score / n_tokens)]


def _score_with_lookup(
    model: KneserNeyModel, source: NgramLookup, texts: pa.Array
) -> list[np.ndarray]:
    def lookup_stats(order: int, keys: np.ndarray) -> np.ndarray:
        unique_keys, inverse_idx = np.unique(keys, return_inverse=True)
        return source(order, unique_keys).take(inverse_idx, axis=0)

    words, lengths = ngrams(texts, model.order, with_begin=True)
    return _aggregate_scores(
        model,
        [lookup_stats(order, keys) for order, keys in enumerate(suffix_keys(words), 1)],
        lengths,
    )


def _score_by_shuffle(docs: DataFrame, model: KneserNeyModel, text: str) -> DataFrame:
    """Hash-partition texts into batches and score each batch against the model subset it needs."""

    def score_batch(batch: pa.Table, runs: pa.Table) -> pa.Table:
        lookup = read_model_subset(runs)
        texts = batch["text"].combine_chunks()
        chunk_scores = [
            _score_with_lookup(model, lookup, chunk)
            for chunk in split_values(texts, _PIECE_BYTES)
        ]
        return pa.table(
            [batch["id"], *map(np.concatenate, zip(*chunk_scores))],
            ["id", *_SCORE_TYPES],
        )

    docs_with_id = docs.select(
        monotonically_increasing_id().alias("id"), struct("*").alias("row")
    )
    rows, size_bytes = materialize_with_metric(
        docs_with_id, F.sum(octet_length(sanitize_text(f"row.{text}")) + _ROW_BYTES)
    )
    bits = compute_shard_bits(docs.sparkSession, size_bytes or 0, _BATCH_BYTES)
    shard = pmod(xxhash64("id"), lit(1 << bits)).cast("int")
    texts = rows.select(
        shard.alias("shard"), "id", sanitize_text(f"row.{text}").alias("text")
    )
    batches = texts.repartitionById(1 << bits, "shard").groupBy("shard")
    model_subsets = (
        fetch_model_subsets(batches, bits, model)
        .repartitionById(1 << bits, "shard")
        .groupBy("shard")
    )
    scored = batches.cogroup(model_subsets).applyInArrow(
        score_batch, f"id long, {_SCORES_DDL}"
    )
    row = col("row")
    for name in _SCORE_TYPES:
        row = row.withField(name, col(name))
    return rows.join(scored, "id").select(row.alias("row")).select("row.*")


def score_texts(
    docs: DataFrame,
    model: KneserNeyModel,
    text: str = "text",
    max_mapped_bytes: int = MAX_MAPPED_BYTES,
) -> DataFrame:
    """Add ``score`` (the log10 probability of the full text) and per-token ``perplexity`` columns.

    Also adds ``n_tokens`` (ASCII-lowercased words plus one end token), ``n_known`` (tokens seen in training) and
    ``unigram_score`` (an add-one smoothed baseline). A null or empty text has only the end token. Out-of-vocabulary
    words share one extra vocabulary entry. Duplicate rows get the same scores, existing columns with the same names
    are overwritten, and empty input returns an empty DataFrame.

    Workers memory-map the model and score texts without a shuffle. If the model exceeds ``max_mapped_bytes`` or is not
    on a mounted file system, each batch fetches the entries it needs via a shuffle. Both paths give the same scores.
    """
    n_files = model.order << model.files.shard_bits
    if (
        not model.files.mounted
        or model.size_bytes > max_mapped_bytes
        or n_files > _MAX_MAPPED_FILES
    ):
        return _score_by_shuffle(docs, model, text)
    score_locally = partial(
        _score_with_lookup, model, ShardReader(model.files, n_files).figures
    )
    return add_computed_columns(
        docs, sanitize_text(text), score_locally, _SCORES_DDL, _PIECE_BYTES
    )
