"""A BM25 inverted index with batched passage search using block-max WAND (Ding and Suel, 2011).

All posting lists are split into blocks at the same item boundaries, and each block stores its maximum weight
(Dimopoulos, Nepomnyachiy and Suel, 2013). A passage's most frequent terms are non-essential: they cannot reach the
threshold alone, so their long posting lists are only probed where an essential term has a block. Search prunes blocks
whose summed maxima are below the threshold and advances WAND cursors through the rest. Every item that reaches the
threshold is returned; there is no top-k limit.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from wallchart.llm.batches import pieces
from wallchart.llm.hashing import HashIndex
from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges, run_offsets

K1, B = 1.2, 0.75

# With eight items per block, a cursor's remaining postings fit in a one-byte bitmask.
_BLOCK_SIZE = 8
_LOWEST_SET_BIT = np.array([(bits & -bits).bit_length() - 1 for bits in range(256)])
_WORK_PER_STEP = 1 << 17
# Bounds and scores sum the same values in different orders, so comparisons allow for floating-point error.
_THRESHOLD_TOLERANCE_FACTOR = 1 - 1e-9
# Fraction of the threshold that non-essential terms may contribute. Higher values scan fewer lists but probe more often.
_PROBED_FRACTION = 0.6


class Hits(NamedTuple):
    """Search results as parallel arrays of passage indices, item indices and BM25 scores."""

    passages: np.ndarray
    items: np.ndarray
    scores: np.ndarray


def inverse_document_frequency(doc_freqs: np.ndarray, n_items: int) -> np.ndarray:
    """Compute the BM25 IDF of each term from its document frequency."""
    return np.log1p((n_items - doc_freqs + 0.5) / (doc_freqs + 0.5))


def _min_window_score(terms: list[int], weights: list[float], width: int) -> float:
    """Return the minimum score of any ``width`` consecutive terms of an item, scored against that item."""
    starts = range(max(len(terms) - width, 0) + 1)
    return min(
        sum(dict(zip(terms[i : i + width], weights[i : i + width])).values())
        for i in starts
    )


class BlockMaxIndex:
    """An inverted index over items, given as hashed terms with one IDF per term. Items must be non-empty.

    An item's threshold is its minimum score over all runs of ``run_terms`` terms, so a passage containing any such run
    is guaranteed to retrieve it. Weights are normalised by that threshold, making it 1 for every item.
    """

    def __init__(
        self,
        items: Ragged,
        idf: np.ndarray,
        average_length: float,
        run_terms: int | np.ndarray,
    ):
        vocabulary, terms = np.unique(items.values, return_inverse=True)
        self._vocabulary = HashIndex.of(vocabulary)
        self.n_terms = len(vocabulary)
        self._n_blocks = -(-items.n_rows // _BLOCK_SIZE)
        postings, first_indices, posting_indices, term_freqs = np.unique(
            terms * self._n_blocks * _BLOCK_SIZE + items.owners(),
            return_index=True,
            return_inverse=True,
            return_counts=True,
        )
        item_indices = postings % (self._n_blocks * _BLOCK_SIZE)
        saturation = (
            term_freqs
            * (K1 + 1)
            / (
                term_freqs
                + K1 * (1 - B + B * items.lengths[item_indices] / average_length)
            )
        )
        weights = idf[first_indices] * saturation
        by_item = [
            Ragged(values, items.offsets).to_lists()
            for values in (terms, weights[posting_indices])
        ]
        window_args = zip(*by_item, np.broadcast_to(run_terms, items.n_rows))
        self.thresholds = np.array(
            [
                _min_window_score(ids.as_py(), term_weights.as_py(), width)
                for ids, term_weights, width in window_args
            ]
        )
        self._weights = weights / self.thresholds[item_indices]

        self._block_starts = run_offsets(postings // _BLOCK_SIZE)[:-1]
        self._block_keys = postings[self._block_starts] // _BLOCK_SIZE
        self._block_maxima = np.maximum.reduceat(self._weights, self._block_starts)
        self._block_members = np.bitwise_or.reduceat(
            1 << item_indices % _BLOCK_SIZE, self._block_starts
        )

        # Assign term IDs by ascending upper bound. The last ID is for out-of-vocabulary terms and has no blocks.
        term_blocks = np.searchsorted(
            self._block_keys // self._n_blocks, np.arange(self.n_terms + 1)
        )
        bounds = np.maximum.reduceat(self._block_maxima, term_blocks[:-1])
        order = np.argsort(bounds, kind="stable")
        self._numbers = np.append(np.argsort(order), self.n_terms).astype(np.int32)
        self._bounds = np.append(bounds[order], 0)
        self._first_block = term_blocks[order]
        self._block_counts, self._first_key = (
            np.diff(term_blocks)[order],
            order * self._n_blocks,
        )

    def terms(self, term_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID for each hash, or ``n_terms`` if it is out of vocabulary."""
        return self._numbers[self._vocabulary.find(term_hashes)]

    def search(self, passages: np.ndarray) -> Hits:
        """Return all items that reach their threshold for each row of term IDs. Duplicate terms count once."""
        passages = np.sort(passages, axis=1)
        is_scored = passages < self.n_terms
        is_scored[:, 1:] &= passages[:, 1:] != passages[:, :-1]
        cumulative_bounds = np.cumsum(self._bounds[passages] * is_scored, axis=1)
        is_nonessential = is_scored & (cumulative_bounds < _PROBED_FRACTION)
        nonessential, essential = (
            Ragged(passages[mask], lengths_to_offsets(mask.sum(axis=1)))
            for mask in (is_nonessential, is_scored & ~is_nonessential)
        )
        nonessential_bounds = (cumulative_bounds * is_nonessential).max(axis=1)
        block_counts = self._block_counts[essential.values]
        blocks_per_passage = Ragged(block_counts, essential.offsets).sums()

        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for batch in pieces(blocks_per_passage, _WORK_PER_STEP):
            term_slice = slice(
                essential.offsets[batch.start], essential.offsets[batch.stop]
            )
            blocks = concat_ranges(
                self._first_block[essential.values[term_slice]],
                block_counts[term_slice],
            )
            block_passages = np.repeat(
                np.arange(batch.start, batch.stop), blocks_per_passage[batch]
            )
            results += self._wand(
                *self._live_blocks(
                    block_passages, blocks, nonessential, nonessential_bounds
                )
            )
        hit_keys, normalised_scores = map(np.concatenate, zip(*results))
        passage_indices, item_indices = np.divmod(
            hit_keys, self._n_blocks * _BLOCK_SIZE
        )
        return Hits(
            passage_indices,
            item_indices,
            normalised_scores * self.thresholds[item_indices],
        )

    def _live_blocks(
        self,
        block_passages: np.ndarray,
        blocks: np.ndarray,
        nonessential: Ragged,
        nonessential_bounds: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (passage, item range) cells that can reach the threshold, with all their posting blocks."""
        cells = (
            block_passages * self._n_blocks + self._block_keys[blocks] % self._n_blocks
        )
        unique_cells, cell_indices = np.unique(cells, return_inverse=True)
        is_candidate = (
            np.bincount(cell_indices, self._block_maxima[blocks])
            + nonessential_bounds[unique_cells // self._n_blocks]
            >= _THRESHOLD_TOLERANCE_FACTOR
        )

        terms = nonessential.take(unique_cells[is_candidate] // self._n_blocks)
        probed_cells = np.repeat(unique_cells[is_candidate], terms.lengths)
        keys = self._first_key[terms.values] + probed_cells % self._n_blocks
        probed_blocks = np.searchsorted(self._block_keys, keys)
        exists = self._block_keys.take(probed_blocks, mode="clip") == keys
        return np.append(
            cells[is_candidate[cell_indices]], probed_cells[exists]
        ), np.append(blocks[is_candidate[cell_indices]], probed_blocks[exists])

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run WAND vectorised across all cells, with one cursor per posting block.

        The pivot is the first item at which the cursors' cumulative block maxima reach the threshold; no earlier item
        can match. All cursors skip to the pivot and advance once it is fully scored. A cell is done when it has no pivot.
        """
        cells, cell_indices = np.unique(cells, return_inverse=True)
        remaining_bits = self._block_members[blocks]
        while len(blocks):
            bounds = np.bincount(
                cell_indices * _BLOCK_SIZE + _LOWEST_SET_BIT[remaining_bits],
                self._block_maxima[blocks],
                len(cells) * _BLOCK_SIZE,
            )
            pivots = (
                bounds.reshape(-1, _BLOCK_SIZE).cumsum(axis=1)
                < _THRESHOLD_TOLERANCE_FACTOR
            ).sum(axis=1)
            pivot_bits = (1 << pivots)[cell_indices]
            at_pivot = np.flatnonzero(remaining_bits & pivot_bits)
            postings = self._block_starts[blocks[at_pivot]] + np.bitwise_count(
                self._block_members[blocks[at_pivot]] & pivot_bits[at_pivot] - 1
            )
            normalised_scores = np.bincount(
                cell_indices[at_pivot], self._weights[postings], len(cells)
            )
            is_hit = normalised_scores >= _THRESHOLD_TOLERANCE_FACTOR
            yield cells[is_hit] * _BLOCK_SIZE + pivots[is_hit], normalised_scores[
                is_hit
            ]

            remaining_bits = remaining_bits & -2 * pivot_bits
            active_cursors = np.flatnonzero(remaining_bits)
            has_pivot = pivots < _BLOCK_SIZE
            cell_indices = (np.cumsum(has_pivot) - 1)[cell_indices[active_cursors]]
            blocks = blocks[active_cursors]
            remaining_bits = remaining_bits[active_cursors]
            cells = cells[has_pivot]
