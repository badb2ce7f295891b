"""Count phrases of every length from the flow through the de Bruijn graph of the longest phrases.

A walk that reaches a node either follows an outgoing edge or ends there, so a node's count is its outflow plus the
number of clauses that end in it. The nodes are the edges of the next lower-order graph, and so on down to unigrams.

Edges and clause suffixes, together called *steps*, are sharded by their first word. A shard therefore holds all the
flow for phrases with that prefix, and one shuffle covers every length. To limit skew, a hot prefix is recursively split
across shards by the next word, and only its own partial counts need to be summed afterwards.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, desc, lit, rtrim

from wallchart.llm.batches import gathered, share
from wallchart.llm.hashing import HashIndex, extend, hash_runs
from wallchart.llm.phrases.graph import BYTES_AT_ONCE
from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import get_shuffle_partitions

STEPS_PER_SHARD = 1 << 19
_SHARDS_PER_TASK, _MOST_TASKS = 4, 1 << 17
# Hot prefixes are detected from a sample. Sampling only affects shard balance, never the counts.
_SAMPLED_PER_SHARD = 400
_SAMPLED_IF_CROWDED = 50
_MOST_CROWDED = 1 << 20
# Each row holds the steps that one batch sends to one shard, as packed arrays.
_DEALT = "lang string, shard long, words binary, lengths binary, spreads binary, weights binary"


class _Steps(NamedTuple):
    """The row index, first word offset, length and prefix hashes (one per prefix length) of each step in a batch."""

    rows: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    beginnings: np.ndarray


def _extract_steps(batch: pa.RecordBatch, max_length: int) -> _Steps:
    """Expand each path into its edges and each clause end into its suffixes."""
    text = Ragged.of_bytes(batch["words"])
    words = hash_runs(text, text.values != ord(" "))
    counts = np.where(
        words.lengths < max_length, words.lengths, words.lengths - max_length + 1
    )
    rows = np.repeat(np.arange(len(batch)), counts)
    starts = concat_ranges(words.offsets[:-1], counts)
    lengths = np.minimum(words.offsets[rows + 1] - starts, max_length)
    prefix_hashes = np.tile(words.values[starts], (max_length, 1))
    for depth in range(1, max_length):
        extended = extend(
            prefix_hashes[depth - 1], words.values.take(starts + depth, mode="clip")
        )
        prefix_hashes[depth] = np.where(
            depth < lengths, extended, prefix_hashes[depth - 1]
        )
    return _Steps(rows, starts, lengths, prefix_hashes)


def _find_hot_prefixes(sample: DataFrame, max_length: int) -> HashIndex:
    def extract_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for steps in (
            _extract_steps(batch, max_length)
            for batch in gathered(batches, BYTES_AT_ONCE)
        ):
            prefix_hashes = steps.beginnings[
                np.arange(max_length)[:, None] < steps.lengths
            ]
            yield pa.record_batch({"beginning": prefix_hashes.view(np.int64)})

    counts = (
        sample.mapInArrow(extract_prefixes, "beginning long")
        .groupBy("beginning")
        .count()
    )
    hot_prefixes = (
        counts.where(col("count") >= _SAMPLED_IF_CROWDED)
        .orderBy(desc("count"))
        .limit(_MOST_CROWDED)
    )
    return HashIndex.of(
        np.sort(hot_prefixes.toArrow()["beginning"].to_numpy().view(np.uint64))
    )


def _pack_steps(
    batch: pa.RecordBatch, max_length: int, hot_prefixes: HashIndex, n_shards: int
) -> pa.RecordBatch:
    rows, starts, lengths, prefix_hashes = _extract_steps(batch, max_length)
    split_depths = np.zeros(len(rows), np.uint8)
    active_steps = np.arange(len(rows))
    for depth in range(max_length - 1):
        is_hot = (
            hot_prefixes.find(prefix_hashes[depth, active_steps])
            < len(hot_prefixes.keys) - 1
        )
        active_steps = active_steps[is_hot & (depth < lengths[active_steps])]
        split_depths[active_steps] += 1
    shards = (
        prefix_hashes[split_depths, np.arange(len(rows))] % np.uint64(n_shards)
    ).view(np.int64)
    partition_keys = (
        batch["lang"].dictionary_encode().indices.to_numpy()[rows].astype(np.int64)
        * n_shards
        + shards
    )

    order = np.argsort(partition_keys)
    bounds = run_offsets(partition_keys[order])
    lengths = lengths[order]
    text = Ragged.of_bytes(batch["words"]).values
    words = Ragged(text, np.append(0, np.flatnonzero(text == ord(" ")) + 1)).to_binary()
    step_words = Ragged.of_bytes(words.take(concat_ranges(starts[order], lengths)))
    arrays = {
        "words": Ragged(
            step_words.values, step_words.offsets[lengths_to_offsets(lengths)[bounds]]
        ),
        "lengths": Ragged(lengths.astype(np.uint8), bounds),
        "spreads": Ragged(split_depths[order], bounds),
        "weights": Ragged(
            batch["weight"].to_numpy()[rows[order]].astype(np.uint32), bounds
        ),
    }
    first_steps = order[bounds[:-1]]
    packed = {
        name: values.to_binary().cast(pa.binary()) for name, values in arrays.items()
    }
    return pa.record_batch(
        {
            "lang": batch["lang"].take(rows[first_steps]),
            "shard": shards[first_steps],
            **packed,
        }
    )


def partition_steps(graph: DataFrame, max_length: int) -> DataFrame:
    """Pack and partition the steps of a materialized graph by ``lang, shard``. Every word has a trailing space."""
    spark = graph.sparkSession
    n_steps = (
        graph.selectExpr(
            f"sum(if(length < {max_length}, length, length - {max_length - 1}))"
        ).first()[0]
        or 1
    )
    n_shards = max(get_shuffle_partitions(spark), n_steps // STEPS_PER_SHARD)
    df = graph.select("lang", concat("words", lit(" ")).alias("words"), "weight")
    hot_prefixes = share(
        spark,
        _find_hot_prefixes(
            df.sample(min(1.0, _SAMPLED_PER_SHARD * n_shards / n_steps), seed=0),
            max_length,
        ),
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _pack_steps(batch, max_length, hot_prefixes.value, n_shards)
            for batch in gathered(batches, BYTES_AT_ONCE)
        )

    n_partitions = max(
        get_shuffle_partitions(spark), min(n_shards // _SHARDS_PER_TASK, _MOST_TASKS)
    )
    return df.mapInArrow(pack_batches, _DEALT).repartition(
        n_partitions, "lang", "shard"
    )


def _count_shard_phrases(shard: pa.Table, max_length: int, min_count: int) -> pa.Table:
    """Return a shard's phrase counts that reach ``min_count``, plus partial counts of phrases split across shards."""
    dtypes = {
        "words": np.uint8,
        "lengths": np.uint8,
        "spreads": np.uint8,
        "weights": np.uint32,
    }
    text, lengths, split_depths, weights = (
        Ragged.of_bytes(shard[name].combine_chunks()).values.view(dtype)
        for name, dtype in dtypes.items()
    )
    word_bounds = np.append(0, np.flatnonzero(text == ord(" ")) + 1)
    first_words = lengths_to_offsets(lengths)[:-1]
    flows = weights.astype(np.int64)
    is_representative = np.zeros(len(lengths), bool)
    level_tables = []
    for length in range(max_length, -1, -1):
        # Roll up the previous level (one representative step holds each phrase's count) and add clause suffixes.
        steps = np.flatnonzero(is_representative | (lengths == length))
        offsets = np.append(
            word_bounds[first_words[steps, None] + [0, length]], len(text)
        )
        phrases = (
            Ragged(text, offsets)
            .to_binary()
            .take(2 * np.arange(len(steps)))
            .dictionary_encode()
        )
        counts, representatives = np.zeros((2, len(phrases.dictionary)), np.int64)
        np.add.at(counts, phrases.indices.to_numpy(), flows[steps])
        representatives[phrases.indices.to_numpy()] = steps
        is_representative[steps] = False
        is_representative[representatives], flows[representatives] = True, counts

        selected = np.flatnonzero(
            (counts >= min_count) | (split_depths[representatives] >= length)
        )
        decoded = phrases.dictionary.take(selected).cast(pa.string())
        level_tables.append(
            pa.table(
                {
                    "phrase": decoded,
                    "length": np.full(len(selected), length),
                    "flow": counts[selected],
                }
            )
        )
    result = pa.concat_tables(level_tables)
    return result.append_column("lang", pa.repeat(shard["lang"][0], len(result)))


def count_phrases(graph: DataFrame, max_length: int, min_count: int) -> DataFrame:
    """Materialize ``lang, phrase, length, count`` for phrases that occur at least ``min_count`` times.

    The empty phrase holds the total word count.
    """
    flows = (
        partition_steps(graph, max_length)
        .groupBy("lang", "shard")
        .applyInArrow(
            lambda shard: _count_shard_phrases(shard, max_length, min_count),
            "phrase string, length long, flow long, lang string",
        )
    )
    phrases = flows.groupBy(
        "lang",
        rtrim("phrase").alias("phrase"),
        col("length").cast("int").alias("length"),
    )
    return materialize(
        phrases.agg(F.sum("flow").alias("count")).where(col("count") >= min_count)
    )
