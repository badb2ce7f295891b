"""Shuffle n-gram columns as compressed sorted runs, which is much cheaper than one Spark row per n-gram.

A record's shard ID is the leading bits of its 64-bit partition key. Each shuffle has a fan-out of at most 2^10 to keep
runs long, so more shards require more stages. Every stage has as many tasks as there are shards: bits not yet resolved
by the key come from the source partition ID. Each task therefore processes about one shard of data at any scale.
"""

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, spark_partition_id

from wallchart.llm.perplexity.hash_arrays import Arrays, get_shard_ids
from wallchart.llm.ragged import run_offsets
from wallchart.runtime.session import get_shuffle_partitions

FAN_OUT_BITS = 10
RUNS_DDL = "shard int, run binary"
_RUNS = pa.schema({"shard": pa.int32(), "run": pa.binary()})


def compute_shard_bits(spark: SparkSession, size: int, size_per_shard: int) -> int:
    """Return the number of shard ID bits for the data size, with a lower bound based on shuffle parallelism."""
    return max(
        (max(size // size_per_shard, 1) - 1).bit_length(),
        get_shuffle_partitions(spark).bit_length() - 1,
    )


def first_stage_bits(bits: int) -> int:
    """Return the number of bits the first shuffle stage partitions by, given a target of ``2 ** bits`` shards."""
    return min(bits, FAN_OUT_BITS)


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def to_runs(columns: Arrays, partition_keys: np.ndarray, bits: int) -> pa.RecordBatch:
    """Serialize records into one compressed run per non-empty shard. ``partition_keys`` must be sorted ascending."""
    records = pa.record_batch(columns)
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    shard_ids = get_shard_ids(partition_keys, bits)
    runs = []
    for start, stop in pairwise(run_offsets(shard_ids).tolist()):
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), records.schema, options=options
        ) as writer:
            writer.write_batch(records[start:stop])
        runs.append({"shard": shard_ids[start], "run": sink.getvalue().to_pybytes()})
    return pa.RecordBatch.from_pylist(runs, _RUNS)


def from_runs(runs: pa.Table | pa.RecordBatch) -> Arrays:
    """Deserialize runs and concatenate their columns. Return an empty dict if there are no runs."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    parts = [
        pa.ipc.open_stream(run.as_buffer(), options=options).read_next_batch()
        for run in runs["run"].drop_null()
    ]
    return (
        {
            name: np.concatenate([part[name] for part in parts])
            for name in parts[0].schema.names
        }
        if parts
        else {}
    )


def map_shards(
    runs: DataFrame, bits: int, map_fn: Callable[[Arrays], pa.RecordBatch]
) -> DataFrame:
    """Repartition runs by shard and apply ``map_fn`` to each Arrow batch to produce new runs."""
    partitioned = runs.select("shard", "run").repartitionById(1 << bits, "shard")
    return partitioned.mapInArrow(
        lambda batches: (map_fn(from_runs(batch)) for batch in batches), RUNS_DDL
    )


def reshard_runs(
    runs: DataFrame, bits: int, partition_fn: Callable[[int, Arrays], pa.RecordBatch]
) -> DataFrame:
    """Reshard runs from :func:`first_stage_bits` to ``bits``. ``partition_fn`` splits records by a given bit count.

    Routing depends only on a record's partition key and source partition, so task retries are deterministic.
    """
    for current_bits, next_bits in pairwise(
        [*range(FAN_OUT_BITS, bits, FAN_OUT_BITS), bits]
    ):
        n_salts = 1 << (bits - current_bits)
        salted = runs.withColumn(
            "shard", col("shard") * n_salts + spark_partition_id() % n_salts
        )
        runs = map_shards(salted, bits, partial(partition_fn, next_bits))
    return runs
