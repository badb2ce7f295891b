"""Online detection of squares (a word sequence immediately repeated) using dyadic catchers (Kosolobov, 2014).

Each completed block of 1, 2, 4, ... words gets a catcher that searches for its next occurrences. For a block of B
words, the catcher compares it with the text's suffix at lags 2B - 1 to 4B - 2, so two catchers per block size are
active at a time. The first half of any square with such a period contains a full block, so no square is missed.

A match starts a candidate run with that lag as its period, which is extended until the first mismatch. Once it spans
two periods, each additional word completes another square, and these squares form a single run.
Words can be appended individually or in batches; batches are processed with vectorized NumPy operations.
"""

from collections.abc import Callable
from typing import NamedTuple, Self

import numpy as np

# Prime moduli and bases for two polynomial hashes. The combined collision probability is about 1 in 2^62.
_PRIMES = np.array([[2**31 - 1], [2**31 - 19]])
_BASES = np.array([[1_103_515_245], [1_566_083_941]])


class PeriodicRuns(NamedTuple):
    """Runs stored as parallel arrays. Within ``[start, end)``, words ``period`` positions apart are equal."""

    start: np.ndarray
    end: np.ndarray
    period: np.ndarray

    @classmethod
    def concat(cls, parts: list[Self]) -> Self:
        """Concatenate the runs from all parts."""
        return cls(*np.concatenate([np.zeros((3, 0), np.int64), *parts], axis=1))

    def take(self, indexer: np.ndarray) -> Self:
        """Select runs by boolean mask or index array."""
        return PeriodicRuns(*(column[indexer] for column in self))

    def merged(self) -> Self:
        """Deduplicate runs with the same span, dropping those whose period is a multiple of the smallest."""
        sorted_runs = self.take(np.lexsort(self[::-1]))
        is_group_start = np.ones(len(sorted_runs.start), bool)
        is_group_start[1:] = (np.diff(sorted_runs.start) != 0) | (
            np.diff(sorted_runs.end) != 0
        )
        min_period = sorted_runs.period[is_group_start][np.cumsum(is_group_start) - 1]
        return sorted_runs.take(is_group_start | (sorted_runs.period % min_period != 0))


class _PrefixHashIndex:
    """An append-only word buffer with prefix hashes for comparing any two spans in constant time."""

    def __init__(self) -> None:
        self.size = 0
        self.words = np.zeros(1, np.int32)
        self._sums = np.zeros((2, 1), np.int32)
        self._powers = np.ones((2, 1), np.int32)

    def extend(self, words: np.ndarray) -> None:
        start, self.size = self.size, self.size + len(words)
        while len(self.words) <= self.size:
            next_powers = (
                self._powers * (self._powers[:, -1:] * _BASES % _PRIMES) % _PRIMES
            )
            self._powers = np.hstack([self._powers, next_powers.astype(np.int32)])
            self.words, self._sums = np.hstack([self.words] * 2), np.hstack(
                [self._sums] * 2
            )
        self.words[start : self.size] = words
        terms = self._powers[:, start : self.size] * words.astype(np.int64) % _PRIMES
        self._sums[:, start + 1 : self.size + 1] = (
            self._sums[:, start, None] + terms.cumsum(axis=1)
        ) % _PRIMES

    def repeats(
        self, start: np.ndarray, end: np.ndarray, period: np.ndarray
    ) -> np.ndarray:
        """Return whether each span ``[start, end)`` matches the span ``period`` words earlier."""
        span_hash = self._sums.take(end, axis=1) - self._sums.take(start, axis=1)
        lagged_hash = self._sums.take(end - period, axis=1) - self._sums.take(
            start - period, axis=1
        )
        return ~(
            (
                lagged_hash.astype(np.int64) * self._powers.take(period, axis=1)
                - span_hash
            )
            % _PRIMES
        ).any(axis=0)


def _search_max_lengths(
    limits: np.ndarray, predicate: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Find the maximum length up to each limit satisfying ``predicate(indices, lengths)``, by exponential search."""
    low, high = np.zeros_like(limits), limits.copy()
    while len(idx := np.flatnonzero(low < high)):
        probes = np.minimum(2 * low[idx] + 1, (low[idx] + high[idx] + 1) // 2)
        matches = predicate(idx, probes)
        low[idx[matches]], high[idx[~matches]] = probes[matches], probes[~matches] - 1
    return low


class OnlineRunDetector:
    """Detects runs with periods up to ``max_period`` in a word stream, emitting each with its smallest period."""

    def __init__(self, max_period: int):
        self._block_sizes = [
            1 << level for level in range((max_period + 1).bit_length() - 1)
        ]
        self._longest_period = max_period
        self._text = _PrefixHashIndex()
        self._comparisons = PeriodicRuns.concat([])

    def append(self, words: np.ndarray) -> PeriodicRuns:
        """Append 31-bit word ids and return the runs of at least two periods that they terminate."""
        prev_size = self._text.size
        self._text.extend(words)
        candidates = [
            self._catch(size, lag, prev_size)
            for size in self._block_sizes
            for lag in (2 * size - 1, 3 * size - 1)
        ]
        extended = self._advance(
            PeriodicRuns.concat([self._comparisons, *candidates])
        ).merged()
        is_active = extended.end == self._text.size
        self._comparisons = extended.take(is_active)
        return extended.take(
            ~is_active & (extended.end - extended.start >= 2 * extended.period)
        )

    def _catch(self, block_size: int, lag: int, prev_size: int) -> PeriodicRuns:
        """Find candidate runs where the new words match a block at a period in ``[lag, lag + block_size)``."""
        text = self._text
        min_end = max(prev_size + 1, lag + block_size)
        if min_end > text.size:
            return PeriodicRuns.concat([])
        block_ends = np.arange(
            (min_end - lag) // block_size * block_size, text.size - lag + 1, block_size
        )
        window_lengths = np.diff(
            np.maximum(block_ends + lag, min_end), append=text.size + 1
        )
        expected_words = np.repeat(text.words[block_ends - 1], window_lengths)
        end = min_end + np.flatnonzero(
            expected_words == text.words[min_end - 1 : text.size]
        )
        matches = PeriodicRuns(end - block_size, end, lag + (end - lag) % block_size)
        matches = matches.take(
            text.repeats(*matches) & (matches.period <= self._longest_period)
        )

        # If the preceding block also matches, its catcher has already started this candidate run.
        max_lookback = np.minimum(matches.start - matches.period, block_size)
        is_new = (max_lookback < block_size) | ~text.repeats(
            matches.start - max_lookback, matches.start, matches.period
        )
        start, end, period = matches.take(is_new)
        lookback = _search_max_lengths(
            max_lookback[is_new],
            lambda idx, length: text.repeats(
                start[idx] - length, start[idx], period[idx]
            ),
        )
        return PeriodicRuns(start - lookback - period, end, period)

    def _advance(self, candidates: PeriodicRuns) -> PeriodicRuns:
        text, (start, end, period) = self._text, candidates
        extension = _search_max_lengths(
            text.size - end,
            lambda idx, length: text.repeats(end[idx], end[idx] + length, period[idx]),
        )
        return PeriodicRuns(start, end + extension, period)
