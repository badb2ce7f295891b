"""Vectorised byte-pair encoding (BPE) merges over batches of symbol sequences."""

import heapq
from collections.abc import Mapping
from functools import cache

import numpy as np

from wallchart.llm.hashing import GOLDEN_GAMMA, HashIndex
from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges

_NO_RANK = (1 << 31) - 1
# Lockstep merging takes one pass per merge, so it is quadratic in sequence length. Longer sequences use a heap.
LOCKSTEP_LENGTH = 256


def _hash_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.uint64) << 32 | right.astype(np.uint64)) * GOLDEN_GAMMA


class BpeMerger:
    """Applies merge rules, ``(left, right) -> (rank, merged)``, lowest rank first. Ties go to the leftmost pair."""

    def __init__(self, rules: Mapping[tuple[int, int], tuple[int, int]]):
        left, right, ranks, merged = (
            np.array([pair + rule for pair, rule in rules.items()], np.int64)
            .reshape(-1, 4)
            .T
        )
        keys = _hash_pairs(left, right)
        order = np.argsort(keys)
        self._index = HashIndex.of(keys[order])
        # Pack the rank into the upper 32 bits. The lower 32 bits will hold the position as a tie-breaker.
        self._priorities = np.append(ranks[order], _NO_RANK) << 32
        self._merged = merged[order].astype(np.int32)

    def merge(self, sequences: Ragged) -> Ragged:
        """Merge each sequence until no rule applies and return the remaining symbols."""
        symbols = sequences.values.astype(np.int32)
        starts = sequences.offsets[:-1]
        lengths = sequences.lengths
        is_short = (lengths > 1) & (lengths <= LOCKSTEP_LENGTH)
        self._merge_in_lockstep(
            symbols,
            concat_ranges(starts[is_short], lengths[is_short]),
            lengths[is_short],
        )
        for row in np.flatnonzero(lengths > LOCKSTEP_LENGTH):
            symbols[starts[row] : starts[row] + lengths[row]] = self._merge_by_heap(
                sequences.row(row).tolist()
            )
        return Ragged(symbols, sequences.offsets).where(symbols >= 0)

    def _merge_in_lockstep(
        self, symbols: np.ndarray, active: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge the best pair of every unfinished sequence on each pass, in place. Removed symbols are set to -1.

        ``active`` holds the positions of the remaining symbols, and ``rule_ids`` the rule merging each with the next.
        """
        no_rule = len(self._merged)
        rule_ids = self._index.find(
            _hash_pairs(symbols[active], symbols[np.roll(active, -1)])
        )
        offsets = lengths_to_offsets(lengths)
        while len(lengths):
            rule_ids[offsets[1:] - 1] = no_rule
            best = np.minimum.reduceat(
                self._priorities[rule_ids] + np.arange(len(active)), offsets[:-1]
            )
            can_merge = best >> 32 != _NO_RANK
            merge_idx = best[can_merge] & 0xFFFFFFFF
            symbols[active[merge_idx]], symbols[active[merge_idx + 1]] = (
                self._merged[rule_ids[merge_idx]],
                -1,
            )

            keep = np.repeat(can_merge, lengths)
            keep[merge_idx + 1] = False
            relative_idx = merge_idx - offsets[:-1][can_merge]
            active = active[keep]
            rule_ids = rule_ids[keep]
            lengths = lengths[can_merge] - 1
            offsets = lengths_to_offsets(lengths)
            for changed in (
                offsets[:-1] + relative_idx - 1,
                offsets[:-1] + relative_idx,
            ):
                next_positions = active.take(changed + 1, mode="clip")
                rule_ids[changed] = self._index.find(
                    _hash_pairs(symbols[active[changed]], symbols[next_positions])
                )

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge one long sequence in O(n log n) using a heap. Removed symbols are set to -1."""
        length = len(symbols)
        symbols = [*symbols, -1]
        prev_idx = list(range(-1, length))
        next_idx = list(range(1, length + 2))
        heap: list[tuple[int, int, tuple[int, int]]] = []

        @cache
        def find_rule(left: int, right: int) -> tuple[int, int] | None:
            key = np.uint64((left << 32 | right) * int(GOLDEN_GAMMA) % 2**64)
            idx = self._index.keys[:-1].searchsorted(key)
            found = (
                right >= 0 and idx < len(self._merged) and self._index.keys[idx] == key
            )
            return (
                (int(self._priorities[idx]), int(self._merged[idx])) if found else None
            )

        def push_candidate(left: int) -> None:
            if left >= 0 and (
                rule := find_rule(*(pair := (symbols[left], symbols[next_idx[left]])))
            ):
                heapq.heappush(heap, (rule[0], left, pair))

        for left in range(length):
            push_candidate(left)
        while heap:
            _, left, pair = heapq.heappop(heap)
            right = next_idx[left]
            if (symbols[left], symbols[right]) == pair:
                symbols[left], symbols[right] = find_rule(*pair)[1], -1
                next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
                push_candidate(prev_idx[left])
                push_candidate(left)
        return symbols[:length]
