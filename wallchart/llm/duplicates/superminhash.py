"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each set element permutes the signature positions and generates the candidate value ``rank + uniform`` for the position
at each rank; each position keeps its minimum. As with MinHash, two sets match at a position with probability equal to
their Jaccard similarity, but the estimate has lower variance because an element ranks first at only one position.
Values from later ranks are always larger, so a set can terminate early once all its positions are filled.
"""

import numpy as np
import pyarrow as pa

from wallchart.llm.batches import pieces
from wallchart.llm.hashing import GOLDEN_GAMMA, extend, hash_shingles, hash_words, mix64
from wallchart.llm.ragged import Ragged

_EMPTY = np.iinfo(np.uint64).max
# Each element in a batch needs its own permutation, so cap the batch size to bound memory for texts of any length.
_ELEMENTS_PER_BATCH = 1 << 15


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the distinct word shingle hashes of each text, in ascending order."""
    shingles = hash_shingles(hash_words(texts), width)
    for row in range(shingles.n_rows):
        shingles.row(row).sort()
    is_first = np.ones(len(shingles.values) + 1, bool)
    is_first[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first[shingles.offsets] = True
    return shingles.where(is_first[:-1])


def _update_signatures(
    signatures: np.ndarray, elements: np.ndarray, set_ids: np.ndarray
) -> None:
    """Update ``signatures`` in place with a vectorized Fisher-Yates shuffle, dropping finished sets after each rank."""
    size = signatures.shape[1]
    permutations = np.tile(
        np.arange(size, dtype=np.min_scalar_type(size - 1)), len(elements)
    )
    offsets = np.arange(len(elements)) * size
    flat_signatures = signatures.reshape(-1)
    for rank in range(size):
        elements = elements + GOLDEN_GAMMA
        random_bits = mix64(elements)
        swap_idx = (
            offsets + rank + ((random_bits >> 32) * (size - rank) >> 32).view(np.int64)
        )
        positions = permutations[swap_idx]
        permutations[swap_idx] = permutations[offsets + rank]
        np.minimum.at(
            flat_signatures,
            set_ids * size + positions,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        can_improve = signatures[set_ids[0] : set_ids[-1] + 1].max(axis=1) >> 32 > rank
        if not (is_active := can_improve[set_ids - set_ids[0]]).all():
            elements = elements[is_active]
            set_ids = set_ids[is_active]
            offsets = offsets[is_active]
            if not len(elements):
                return


def compute_signatures(sets: Ragged, size: int) -> np.ndarray:
    """Return ``size`` values per set, each with the rank in the high 32 bits and the uniform part in the low 32."""
    signatures = np.full((sets.n_rows, size), _EMPTY, np.uint64)
    # Batch sets of similar size together, since they need about the same number of ranks.
    size_order = np.argsort(sets.lengths)
    sets = sets.take(size_order)
    set_ids = sets.owners()
    for row_slice in pieces(sets.lengths, _ELEMENTS_PER_BATCH // 2):
        for start in range(
            sets.offsets[row_slice.start],
            sets.offsets[row_slice.stop],
            _ELEMENTS_PER_BATCH,
        ):
            batch_slice = slice(
                start, min(start + _ELEMENTS_PER_BATCH, sets.offsets[row_slice.stop])
            )
            _update_signatures(
                signatures, sets.values[batch_slice], set_ids[batch_slice]
            )
    return signatures[np.argsort(size_order)]


def band_keys(sets: Ragged, num_bands: int, band_rows: int) -> np.ndarray:
    """Hash each set's signature into one key per band of ``band_rows`` values. Keys never collide across bands."""
    keys = np.arange(1, num_bands + 1, dtype=np.uint64)
    for values in (
        compute_signatures(sets, num_bands * band_rows)
        .reshape(-1, band_rows, num_bands)
        .transpose(1, 0, 2)
    ):
        keys = extend(keys, values)
    return keys
