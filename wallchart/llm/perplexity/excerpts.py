"""Fetch the model subset each batch of texts needs, for models that workers cannot memory-map in full.

Each batch emits one lookup request per distinct n-gram. Requests are shuffled by n-gram key to a task that opens the
corresponding shard, and matching entries are shuffled back by batch ID. Both shuffles use compressed runs.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from wallchart.llm.perplexity.counting import KneserNeyModel
from wallchart.llm.perplexity.hash_arrays import Arrays, ShardReader, look_up
from wallchart.llm.perplexity.ngrams import STAT_COLUMNS, ngrams, suffix_keys
from wallchart.llm.perplexity.runs import (
    RUNS_DDL,
    map_shards,
    first_stage_bits,
    from_runs,
    downcast_counts,
    reshard_runs,
    to_runs,
)
from wallchart.llm.ragged import run_offsets

# Takes an n-gram order and sorted keys, and returns one row of ``STAT_COLUMNS`` per key.
NgramLookup = Callable[[int, np.ndarray], np.ndarray]


def _sort_by_column(name: str, records: Arrays) -> Arrays:
    sort_idx = np.argsort(records.get(name, ()), kind="stable")
    return {column: values[sort_idx] for column, values in records.items()}


def _partition_by_key(bits: int, requests: Arrays) -> pa.RecordBatch:
    requests = _sort_by_column("key", requests)
    return to_runs(requests, requests["key"], bits)


def _partition_by_batch(batch_bits: int, bits: int, entries: Arrays) -> pa.RecordBatch:
    entries = _sort_by_column("batch", entries)
    return to_runs(
        entries, entries["batch"].astype(np.uint64) << 1 << (63 - batch_bits), bits
    )


def _build_lookup_requests(order: int, bits: int, batch: pa.Table) -> pa.Table:
    words, _ = ngrams(batch["text"].combine_chunks(), order, with_begin=True)
    unique_keys = [
        keys[run_offsets(keys)[:-1]] for keys in map(np.sort, suffix_keys(words))
    ]
    orders = np.repeat(
        downcast_counts(np.arange(1, order + 1)), list(map(len, unique_keys))
    )
    batch_ids = np.full(len(orders), batch["shard"][0].as_py(), np.uint32)
    return pa.table(
        _partition_by_key(
            bits,
            {"key": np.concatenate(unique_keys), "order": orders, "batch": batch_ids},
        )
    )


def _serve_lookup_requests(
    reader: ShardReader, batch_bits: int, requests: Arrays
) -> pa.RecordBatch:
    requests = _sort_by_column("key", requests)
    orders = requests.pop("order")
    stats = np.zeros((len(orders), len(STAT_COLUMNS)), np.int64)
    for order in np.unique(orders).tolist():
        stats[orders == order] = reader.figures(order, requests["key"][orders == order])
    matched_idx = np.flatnonzero(stats.any(axis=1))
    entries = {name: values[matched_idx] for name, values in requests.items()}
    entries |= {
        name: downcast_counts(stats[matched_idx, col_idx])
        for col_idx, name in enumerate(STAT_COLUMNS)
    }
    return _partition_by_batch(batch_bits, first_stage_bits(batch_bits), entries)


def fetch_model_subsets(
    batches: GroupedData, batch_bits: int, model: KneserNeyModel
) -> DataFrame:
    """Return runs of model entries for each group of ``text`` rows. ``shard`` must be less than ``2 ** batch_bits``.

    If there are more batches than model shards, each shard's key range is split across several tasks.
    """
    key_bits = max(batch_bits, model.files.shard_bits)
    requests = batches.applyInArrow(
        lambda batch: _build_lookup_requests(
            model.order, first_stage_bits(key_bits), batch
        ),
        RUNS_DDL,
    )
    serve_requests = partial(
        _serve_lookup_requests,
        ShardReader(model.files, max_open=model.order),
        batch_bits,
    )
    entries = map_shards(
        reshard_runs(requests, key_bits, _partition_by_key), key_bits, serve_requests
    )
    return reshard_runs(entries, batch_bits, partial(_partition_by_batch, batch_bits))


def read_model_subset(runs: pa.Table) -> NgramLookup:
    """Build a lookup from one batch's fetched entries. Keys are distinct across orders, so they share one array."""
    subset = _sort_by_column("key", from_runs(runs))
    return lambda order, keys: look_up(subset, keys)
