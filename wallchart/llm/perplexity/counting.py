"""Train an unpruned modified Kneser-Ney model (Chen and Goodman, 1998) on the full training corpus.

Tasks pre-aggregate n-gram counts, and Spark shuffles the partial counts by n-gram hash. A frequent word or passage
therefore contributes one row per batch, which avoids skew. The task that aggregates a shard writes it as a sorted array
and emits the counts needed by the next lower order.
"""

import json
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from wallchart.llm.batches import CHUNK_SIZE, split_values
from wallchart.llm.columns import sanitize_text
from wallchart.llm.perplexity.hash_arrays import Arrays, HashArrays
from wallchart.llm.perplexity.ngrams import BEGIN, STAT_COLUMNS, ngrams, suffix_keys
from wallchart.llm.perplexity.runs import (
    RUNS_DDL,
    compute_shard_bits,
    first_stage_bits,
    from_runs,
    downcast_counts,
    reshard_runs,
    to_runs,
)
from wallchart.llm.ragged import run_offsets
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize, new_folder

_TEXT_BYTES_PER_SHARD = 12 << 20
_METADATA_FILE = "model.json"
# Used when the corpus is too small or atypical to estimate discounts.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
# Per-shard summary: size, totals, and the number of n-grams with a count of 1, 2, 3, 4 and more than 4.
_SUMMARY_FIELDS = ("bytes", "occurrences", "total", "n1", "n2", "n3", "n4", "more")


class KneserNeyModel(NamedTuple):
    """A model's shard files and metadata. ``discounts`` holds three values per order, starting with unigrams."""

    files: HashArrays
    discounts: list[tuple[float, float, float]]
    empty_context: tuple[int, ...]
    tokens: int
    vocabulary: int
    size_bytes: int

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.discounts)


class _NgramCounts(NamedTuple):
    """Distinct n-grams sorted by key, with one array per word position and a subset of ``STAT_COLUMNS``."""

    keys: np.ndarray
    words: list[np.ndarray]
    figures: Arrays


def _aggregate_counts(words: list[np.ndarray], stats: Arrays) -> _NgramCounts:
    keys = suffix_keys(words)[-1]
    sort_idx = np.argsort(keys)
    starts = run_offsets(keys[sort_idx])[:-1]
    totals = {
        name: downcast_counts(np.add.reduceat(v[sort_idx], starts, dtype=np.uint64))
        for name, v in stats.items()
    }
    first_idx = sort_idx[starts]
    return _NgramCounts(keys[first_idx], [word[first_idx] for word in words], totals)


def _counts_to_runs(counts: _NgramCounts, bits: int) -> pa.RecordBatch:
    words = {f"word{i}": word for i, word in enumerate(counts.words)}
    return to_runs(words | counts.figures, counts.keys, bits)


def _merge_counts(columns: Arrays, order: int) -> _NgramCounts:
    if not columns:
        empty = np.zeros(0, np.uint64)
        return _NgramCounts(empty, [empty] * order, dict.fromkeys(STAT_COLUMNS, empty))
    return _aggregate_counts([columns.pop(f"word{i}") for i in range(order)], columns)


def _count_ngrams(
    order: int, bits: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in split_values(batch["text"], 8 * CHUNK_SIZE):
            words, _ = ngrams(texts, order)
            yield _counts_to_runs(
                _aggregate_counts(
                    words, {"occurrences": np.ones(len(words[0]), np.uint8)}
                ),
                bits,
            )


def _reshard_counts(order: int, bits: int, columns: Arrays) -> pa.RecordBatch:
    return _counts_to_runs(_merge_counts(columns, order), bits)


def _kneser_ney_counts(counts: _NgramCounts) -> np.ndarray:
    """Return adjusted counts: raw at the highest order or the start of a text, otherwise distinct preceding words.

    An n-gram with two ``BEGIN`` tokens is only a padded form of a shorter n-gram, so its count is zero.
    """
    occurrences = counts.figures["occurrences"]
    adjusted = np.where(
        counts.words[0] == BEGIN, occurrences, counts.figures.get("count", occurrences)
    )
    return adjusted * (counts.words[1] != BEGIN) if len(counts.words) > 1 else adjusted


def _lower_order_counts(counts: _NgramCounts, adjusted: np.ndarray) -> _NgramCounts:
    """Aggregate each n-gram's contribution to its suffix and its context (prefix) at the next lower order."""
    suffix_stats = {"occurrences": counts.figures["occurrences"], "count": adjusted > 0}
    context_stats = {
        "total": adjusted,
        "once": adjusted == 1,
        "twice": adjusted == 2,
        "often": adjusted > 2,
    }
    parts = _aggregate_counts(counts.words[1:], suffix_stats), _aggregate_counts(
        counts.words[:-1], context_stats
    )
    stats = {
        name: np.concatenate(
            [
                part.figures.get(name, np.zeros(len(part.keys), np.uint8))
                for part in parts
            ]
        )
        for name in STAT_COLUMNS
    }
    return _aggregate_counts(
        [np.concatenate(word) for word in zip(*(part.words for part in parts))], stats
    )


def _finalize_shard(
    store: HashArrays, order: int, bits: int, runs: pa.Table
) -> pa.Table:
    counts = _merge_counts(from_runs(runs), order)
    adjusted = _kneser_ney_counts(counts)
    shard_columns = {"key": counts.keys, **counts.figures, "count": adjusted}
    if order > 1:
        del shard_columns["occurrences"]
    size_bytes = store.write(order, runs["shard"][0].as_py(), shard_columns)
    counts_of_counts = np.bincount(
        np.minimum(adjusted, 5).astype(np.intp), minlength=6
    )[1:]
    summary = [
        size_bytes,
        *map(
            int,
            (counts.figures["occurrences"].sum(), adjusted.sum(), *counts_of_counts),
        ),
    ]
    lower_order_runs = (
        [pa.table(_counts_to_runs(_lower_order_counts(counts, adjusted), bits))]
        if order > 1
        else []
    )
    summary_row = pa.table(
        {
            "shard": pa.nulls(1, pa.int32()),
            "run": pa.nulls(1, pa.binary()),
            "summary": [summary],
        }
    )
    return pa.concat_tables([summary_row, *lower_order_runs], promote_options="default")


def _finalize_order(runs: DataFrame, store: HashArrays, order: int) -> DataFrame:
    """Write each shard, even if empty, in its own task. Return each ``summary`` and the next lower order's runs."""
    bits = store.shard_bits
    stage_bits = first_stage_bits(store.shard_bits)
    all_shards = runs.sparkSession.range(0, 1 << bits, numPartitions=1).selectExpr(
        "int(id) AS shard"
    )
    runs = reshard_runs(runs, bits, partial(_reshard_counts, order)).unionByName(
        all_shards, allowMissingColumns=True
    )
    shards = runs.repartitionById(1 << bits, "shard").groupBy("shard")
    return shards.applyInArrow(
        lambda group: _finalize_shard(store, order, stage_bits, group),
        f"{RUNS_DDL}, summary array<long>",
    )


def _estimate_discounts(summary: dict[str, int]) -> tuple[float, float, float]:
    n = [summary[f"n{count}"] for count in (1, 2, 3, 4)]
    if not all(n):
        return _FALLBACK_DISCOUNTS
    estimates = tuple(
        c - (c + 1) * n[0] / (n[0] + 2 * n[1]) * n[c] / n[c - 1] for c in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def train_kneser_ney(
    docs: DataFrame, order: int, text: str = "text", folder: str | None = None
) -> KneserNeyModel:
    """Train a Kneser-Ney model on all texts, without truncation or deduplication.

    Null texts are treated as empty, and empty input produces an empty model.

    Files are written to ``folder``, which must be accessible to all executors and must not already contain a model. It
    defaults to a new folder in the shared checkpoint directory, deleted when the application exits.
    """
    if order < 1:
        raise ValueError("The order must be at least 1.")
    spark = docs.sparkSession
    if folder and files.exists(spark, f"{folder}/{_METADATA_FILE}"):
        raise FileExistsError(f"There is a model at {folder} already.")
    texts = docs.select(sanitize_text(text).alias("text"))
    shard_bits = compute_shard_bits(
        spark,
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0,
        _TEXT_BYTES_PER_SHARD,
    )
    file_system, path = files.get_filesystem_and_path(
        spark, folder or new_folder(spark, "ngrams")
    )
    file_system.mkdirs(path)
    if folder is None:
        file_system.deleteOnExit(path)
    store = HashArrays(file_system.makeQualified(path).toString(), shard_bits)

    runs = texts.mapInArrow(
        partial(_count_ngrams, order, first_stage_bits(shard_bits)), RUNS_DDL
    )
    finalized = None
    summaries = []
    summary_aggs = [
        F.sum(col("summary")[i]).alias(name) for i, name in enumerate(_SUMMARY_FIELDS)
    ]
    for current_order in range(order, 0, -1):
        finalized = materialize(
            _finalize_order(runs, store, current_order), replacing=finalized
        )
        summaries.insert(0, finalized.agg(*summary_aggs).first().asDict())
        runs = finalized.where("run IS NOT NULL").drop("summary")

    unigrams = summaries[0]
    counts_of_counts = (
        unigrams["n1"],
        unigrams["n2"],
        unigrams["n3"] + unigrams["n4"] + unigrams["more"],
    )
    model = KneserNeyModel(
        store,
        discounts=list(map(_estimate_discounts, summaries)),
        empty_context=(0, 0, unigrams["total"], *counts_of_counts),
        tokens=unigrams["occurrences"],
        vocabulary=sum(counts_of_counts),
        size_bytes=sum(summary["bytes"] for summary in summaries),
    )
    # Write the metadata last so that it serves as a completion marker.
    metadata = model._asdict() | {"files": {"shard_bits": shard_bits}}
    files.create_text(spark, f"{store.folder}/{_METADATA_FILE}", json.dumps(metadata))
    return model


def load_kneser_ney(spark: SparkSession, folder: str) -> KneserNeyModel:
    """Load the model in ``folder``, even if it was trained by another application or has since been moved."""
    if not files.exists(spark, f"{folder}/{_METADATA_FILE}"):
        raise FileNotFoundError(f"There is no finished model at {folder}.")
    metadata = KneserNeyModel(
        **json.loads(files.read_text(spark, f"{folder}/{_METADATA_FILE}"))
    )
    return metadata._replace(
        files=HashArrays(files.to_absolute_path(spark, folder), **metadata.files),
        discounts=list(map(tuple, metadata.discounts)),
        empty_context=tuple(metadata.empty_context),
    )
