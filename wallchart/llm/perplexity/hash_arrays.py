"""Model storage: one Arrow file of sorted keys and their statistics per n-gram order and hash range."""

from dataclasses import dataclass
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wallchart.llm.perplexity.ngrams import STAT_COLUMNS
from wallchart.llm.ragged import run_offsets

Arrays = dict[str, np.ndarray]


def get_shard_ids(keys: np.ndarray, bits: int) -> np.ndarray:
    """Return each key's shard ID, taken from its leading bits."""
    return (keys >> 1 >> (63 - bits)).view(np.int64)


def look_up(arrays: Arrays, keys: np.ndarray) -> np.ndarray:
    """Binary-search the sorted ``key`` array and return one row of ``STAT_COLUMNS`` per key, or zeros if missing."""
    stats = np.zeros((len(keys), len(STAT_COLUMNS)), np.int64)
    if len(stored_keys := arrays.get("key", ())):
        positions = np.searchsorted(stored_keys, keys)
        matched_idx = np.flatnonzero(stored_keys.take(positions, mode="clip") == keys)
        for col_idx, name in enumerate(STAT_COLUMNS):
            if name in arrays:
                stats[matched_idx, col_idx] = arrays[name][positions[matched_idx]]
    return stats


@dataclass(frozen=True)
class HashArrays:
    """Shard files under the ``folder`` URI, partitioned by the leading ``shard_bits`` bits of the key."""

    folder: str
    shard_bits: int

    @property
    def mounted(self) -> bool:
        """Whether the folder is on a mounted file system, so that its files can be memory-mapped."""
        return self.folder.startswith("file:")

    def _locate(self, order: int, shard: int) -> tuple[fs.FileSystem, str]:
        uri = f"{self.folder}/order-{order}-shard-{shard}.arrow"
        return (
            (fs.LocalFileSystem(), uri.removeprefix("file:"))
            if self.mounted
            else fs.FileSystem.from_uri(uri)
        )

    def write(self, order: int, shard: int, arrays: Arrays) -> int:
        """Write a shard atomically and return its size in bytes. Retries are idempotent."""
        file_system, path = self._locate(order, shard)
        batch = pa.record_batch(arrays)
        temp_path = f"{path}.{uuid4().hex}.draft"
        with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_file(
            sink, batch.schema
        ) as writer:
            writer.write_batch(batch)
        file_system.move(temp_path, path)
        return batch.nbytes

    def open(self, order: int, shard: int) -> Arrays:
        """Memory-map a shard so that workers on the same host share its pages. Remote shards are read into memory."""
        file_system, path = self._locate(order, shard)
        with (
            pa.memory_map(path) if self.mounted else file_system.open_input_file(path)
        ) as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        return {name: batch[name].to_numpy() for name in batch.schema.names}


class ShardReader:
    """Looks up keys by binary search, caching the ``max_open`` most recently opened shards."""

    def __init__(self, files: HashArrays, max_open: int):
        self._files, self._max_open = files, max_open
        self._open: dict[tuple[int, int], Arrays] = {}

    def _shard(self, order: int, shard: int) -> Arrays:
        if (order, shard) not in self._open:
            if len(self._open) == self._max_open:
                del self._open[next(iter(self._open))]
            self._open[order, shard] = self._files.open(order, shard)
        return self._open[order, shard]

    def figures(self, order: int, keys: np.ndarray) -> np.ndarray:
        """Return one row of ``STAT_COLUMNS`` per key, or zeros for unseen n-grams. Keys must be sorted ascending."""
        shard_ids = get_shard_ids(keys, self._files.shard_bits)
        stats = np.zeros((len(keys), len(STAT_COLUMNS)), np.int64)
        for start, stop in pairwise(run_offsets(shard_ids).tolist()):
            stats[start:stop] = look_up(
                self._shard(order, int(shard_ids[start])), keys[start:stop]
            )
        return stats
