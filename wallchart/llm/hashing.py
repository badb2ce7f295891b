"""Vectorized 64-bit hashing of words and word sequences over batches of texts, plus an index for hash lookups."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Words are hashed eight bytes at a time; above this length, one xxhash call per word is faster.
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def extend(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Combine each running sequence hash with its next item."""
    return mix64(hashes * GOLDEN_GAMMA + items)


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    u64_view = np.ndarray(len(data), "<u8", padded, strides=1)
    hashes = extend(
        lengths.astype(np.uint64), u64_view[starts] & _LOW_BYTES[np.minimum(lengths, 8)]
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = extend(
            hashes[pending],
            u64_view[starts[pending] + offset] & _LOW_BYTES[np.minimum(remaining, 8)],
        )
        pending = pending[remaining > 8]
    for idx in pending:
        hashes[idx] = xxhash.xxh3_64_intdigest(
            data[starts[idx] : starts[idx] + lengths[idx]]
        )
    return hashes


def hash_runs(texts: Ragged, in_word: np.ndarray) -> Ragged:
    """Hash the maximal runs of bytes marked ``in_word`` in each text."""
    continues_run = np.zeros(len(in_word) + 1, bool)
    continues_run[1:-1] = in_word[:-1] & in_word[1:]
    continues_run[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_run[:-1])
    ends = np.flatnonzero(in_word & ~continues_run[1:])
    return Ragged(
        _hash_spans(texts.values, starts, ends - starts + 1),
        np.searchsorted(starts, texts.offsets),
    )


def hash_words(texts: pa.Array) -> Ragged:
    """Hash the words of each text, after lowercasing A-Z and splitting on ASCII whitespace."""
    lowercased = Ragged.of_bytes(pc.ascii_lower(texts))
    data = lowercased.values
    return hash_runs(
        lowercased, (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    )


def hash_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's sliding windows of ``width`` words. A shorter text with at least one word yields one shingle."""
    shingle_counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    word_counts = np.repeat(words.lengths, shingle_counts)
    hashes = words.values[starts]
    for offset in range(1, width):
        hashes = extend(
            hashes,
            words.values.take(starts + offset, mode="clip") * (word_counts > offset),
        )
    return Ragged(hashes, lengths_to_offsets(shingle_counts))


class HashIndex(NamedTuple):
    """Index over sorted, uniformly distributed 64-bit hashes. A hash's leading bits select where its scan starts."""

    keys: np.ndarray
    directory: np.ndarray
    shift: int

    @classmethod
    def of(cls, sorted_hashes: np.ndarray) -> Self:
        """Build an index from distinct hashes sorted in ascending order."""
        prefix_bits = len(sorted_hashes).bit_length() + 1
        directory = np.searchsorted(
            sorted_hashes,
            np.arange(1 << prefix_bits, dtype=np.uint64) << (64 - prefix_bits),
        )
        return cls(
            np.append(sorted_hashes, _LOW_BYTES[8]),
            directory.astype(np.int32),
            64 - prefix_bits,
        )

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the position of each hash, or the number of indexed hashes if it is not found."""
        positions = self.directory[(hashes >> self.shift).view(np.int64)].astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys[positions] < hashes)
        while len(pending):
            positions[pending] += 1
            pending = pending[self.keys[positions[pending]] < hashes[pending]]
        return np.where(self.keys[positions] == hashes, positions, len(self.keys) - 1)
