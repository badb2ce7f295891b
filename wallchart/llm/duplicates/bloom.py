"""Two-pass Bloom filter that separates unique digests from duplicate candidates without shuffling the rows.

In the first pass, each task builds two Bloom filters, tracking the bits set at least once and at least twice. When
filters are merged, a bit counts as set twice if either side set it twice or both sides set it. In the second pass, a
digest is a duplicate candidate if all its bits were set twice, so there are no false negatives.

All bits of a digest fall in one 64-bit word (Putze, Sanders and Singler, 2007). Each task emits only the words it
updated, and each filter segment is merged by a separate task. The second pass runs entirely in the JVM.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wallchart.llm.batches import gathered
from wallchart.llm.ragged import Ragged, concat_ranges, run_offsets
from wallchart.runtime.scratch import materialize

# Number of 64-bit words per merge task (segment) and per row of the merged filter (block).
_SEGMENT, _BLOCK = 1 << 16, 1 << 8
_MOST_PROBES = 6
_BYTES_PER_MERGE = 1 << 24


@dataclass(frozen=True)
class BloomFilterConfig:
    """Bloom filter sizing. At 16 bits per row, the false positive rate is about 1 in 250.

    The filter is broadcast, so its size is capped at ``max_bytes``. Exceeding its capacity raises the false positive
    rate, so more unique rows are processed as duplicate candidates, but the final results do not change.
    """

    bits_per_row: int = 16
    max_bytes: int = 1 << 29

    def words(self, rows: int) -> int:
        """Return the number of 64-bit words to allocate for the given row count."""
        return max(1, min(rows * self.bits_per_row // 64, self.max_bytes // 8))

    def holds(self, rows: int) -> bool:
        """Return whether the given row count fits in ``max_bytes`` at the full ``bits_per_row``."""
        return rows * self.bits_per_row <= 8 * self.max_bytes

    def probes(self, rows: int) -> int:
        """Return the number of probes per digest that minimizes the false positive rate."""
        return max(
            1,
            min(
                round(math.log(2) * 64 * self.words(rows) / max(rows, 1)), _MOST_PROBES
            ),
        )


def _merge_masks(
    words: np.ndarray, once: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge masks pairwise and return the distinct ``words`` with their set-once and set-twice bitmasks."""
    order = np.argsort(words)
    words, once, twice = words[order], once[order], np.zeros_like(once)
    while len(run_lengths := np.diff(run_offsets(words))) < len(words):
        is_second = concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 1
        second_idx = np.flatnonzero(is_second)
        twice[second_idx - 1] |= (
            twice[second_idx] | once[second_idx - 1] & once[second_idx]
        )
        once[second_idx - 1] |= once[second_idx]
        words = words[~is_second]
        once = once[~is_second]
        twice = twice[~is_second]
    return words, once, twice


def _build_partial_filters(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in gathered(batches, _BYTES_PER_MERGE):
        words, once, twice = _merge_masks(
            *(column.to_numpy() for column in batch.columns)
        )
        segments, positions = np.divmod(words, _SEGMENT)
        bounds = run_offsets(segments)
        packed = [
            Ragged(arr, bounds).to_binary().cast(pa.binary())
            for arr in (positions.astype("u2"), once, twice)
        ]
        yield pa.record_batch(
            [segments[bounds[:-1]], *packed], ["segment", "places", "once", "twice"]
        )


def _merge_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once, twice = np.zeros((2, _SEGMENT), np.int64)
    for batch in batches:
        for partial in batch.to_pylist():
            positions = np.frombuffer(partial["places"], "u2")
            partial_once = np.frombuffer(partial["once"], np.int64)
            twice[positions] |= (
                np.frombuffer(partial["twice"], np.int64)
                | once[positions] & partial_once
            )
            once[positions] |= partial_once
    bounds = np.arange(0, _SEGMENT + 1, _BLOCK)
    block_ids = (partial["segment"] * _SEGMENT + bounds[:-1]) // _BLOCK
    yield pa.record_batch(
        [block_ids, Ragged(twice, bounds).to_lists()], ["_block", "_twice"]
    )


def _probe_mask(digest: Column, num_probes: int) -> Column:
    probe_hash = xxhash64(lit("bits"), digest)
    one = lit(1).cast("long")
    bit_positions = [
        shiftright(probe_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(num_probes)
    ]
    return reduce(
        lambda mask, pos: mask.bitwiseOR(call_function("shiftleft", one, pos)),
        bit_positions,
        lit(0),
    )


def split_duplicate_candidates(
    rows: DataFrame,
    digest: str,
    size: BloomFilterConfig = BloomFilterConfig(),
    heavy: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` by their non-null ``digest`` into definitely unique rows and duplicate candidates.

    ``rows`` is read more than once, so it must be deterministic.

    Set ``heavy`` when rows are much more expensive to shuffle than their digests. If they would exceed the filter's
    capacity, only the digests are shuffled and counted, and the filter is sized for and built from the duplicates.
    """
    digests_df, count = rows, rows.count()
    if heavy and not size.holds(count):
        duplicates_df = materialize(
            rows.groupBy(digest).count().where("count > 1").select(digest)
        )
        digests_df = duplicates_df.union(duplicates_df)
        count = duplicates_df.count()
    word = pmod(xxhash64(digest), lit(size.words(count)))
    mask = _probe_mask(col(digest), size.probes(count))
    partials_df = digests_df.select(word, mask).mapInArrow(
        _build_partial_filters, "segment long, places binary, once binary, twice binary"
    )
    bloom_df = materialize(
        partials_df.groupBy("segment").applyInArrow(
            _merge_segment, "_block long, _twice array<long>"
        )
    )

    keyed_df = rows.withColumn("_block", call_function("div", word, lit(_BLOCK)))
    joined_df = keyed_df.join(broadcast(bloom_df), "_block", "left")
    is_candidate = (
        col("_twice")[(word % _BLOCK).cast("int")].bitwiseAND(mask).eqNullSafe(mask)
    )
    return joined_df.where(~is_candidate).select(*rows.columns), joined_df.where(
        is_candidate
    ).select(*rows.columns)
