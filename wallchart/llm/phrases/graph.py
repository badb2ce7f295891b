"""Build the weighted de Bruijn graph of a corpus's longest phrases.

For phrases of up to five words, each node is a 4-gram and each 5-gram is an edge from its prefix to its suffix,
weighted by frequency. Every clause (the text between punctuation marks or line breaks) is a walk through the graph.
Each batch of texts produces its own graph with non-branching paths compacted, which stores one word per edge instead of
five. The corpus graph is the sum of the batch graphs.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wallchart.llm.batches import pieces
from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wallchart.llm.words import Words
from wallchart.runtime.scratch import materialize

BYTES_AT_ONCE = 1 << 22
# Longer non-branching paths are split across multiple rows.
_EDGES_PER_ROW = 256
_ENDS_CLAUSE = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))


class _Clauses(NamedTuple):
    """The lowercased words of each clause, and its language as an index into ``languages``."""

    words: Words
    language: np.ndarray
    languages: pa.Array

    @classmethod
    def of(cls, texts: pa.RecordBatch) -> Self:
        data, offsets = Ragged.of_bytes(pc.ascii_lower(texts["text"]))
        delimiter_offsets = np.flatnonzero(_ENDS_CLAUSE[data])
        cleaned = data.copy()
        cleaned[delimiter_offsets] = ord(" ")
        bounds = np.sort(np.concatenate([offsets, delimiter_offsets]))
        text_indices = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
        words = Words.of(Ragged(cleaned, bounds).to_binary())
        languages = texts["lang"].dictionary_encode()
        return cls(
            words, languages.indices.to_numpy()[text_indices], languages.dictionary
        )


def _deduplicate_spans(
    clauses: _Clauses, clause_ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Dictionary-encode word spans in first-seen order. Return the span IDs and each ID's first index and count."""
    word_ids = clauses.words.numbers.values
    width = lengths.max(initial=0)
    keys = np.empty((len(starts), width + 1), np.int32)
    keys[:, width] = clauses.language[clause_ids]
    for offset in range(width):
        keys[:, offset] = np.where(
            offset < lengths, word_ids.take(starts + offset, mode="clip"), -1
        )
    rows = Ragged(keys.ravel(), np.arange(len(starts) + 1) * (width + 1))
    span_ids = rows.to_binary().dictionary_encode().indices.to_numpy()
    return (
        span_ids,
        np.flatnonzero(np.diff(np.maximum.accumulate(span_ids), prepend=-1)),
        np.bincount(span_ids),
    )


def _sliding_windows(
    clauses: _Clauses, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the clause ID, start offset and length of every window of ``width`` consecutive words."""
    word_ids = clauses.words.numbers
    counts = np.maximum(word_ids.lengths - width + 1, 0)
    starts = concat_ranges(word_ids.offsets[:-1], counts)
    return (
        np.repeat(np.arange(word_ids.n_rows), counts),
        starts,
        np.full(len(starts), width),
    )


def _build_graph_columns(
    clauses: _Clauses,
    clause_ids: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    weights: np.ndarray,
) -> dict:
    spans = Ragged(
        clauses.words.numbers.values[concat_ranges(starts, lengths)],
        lengths_to_offsets(lengths),
    )
    languages = clauses.languages.take(clauses.language[clause_ids])
    return {
        "lang": languages,
        "words": clauses.words.spell(spans),
        "length": lengths,
        "weight": weights,
    }


def _compact_paths(clauses: _Clauses, max_length: int) -> pa.RecordBatch:
    """Merge edges into paths wherever all of a node's flow enters through one edge and leaves through one edge.

    The two edges of such a node always occur together, so each path can be read from its first occurrence in the text.
    """
    nodes = _sliding_windows(clauses, max_length - 1)
    node_ids, _, node_flows = _deduplicate_spans(clauses, *nodes)
    clause_ids, starts, _ = edges = _sliding_windows(clauses, max_length)
    _, first_indices, weights = _deduplicate_spans(clauses, *edges)
    clause_ids = clause_ids[first_indices]
    starts = starts[first_indices]

    source_flows = node_flows[node_ids[np.searchsorted(nodes[1], starts)]]
    extends_path = np.zeros(len(starts), bool)
    extends_path[1:] = (
        (np.diff(starts) == 1)
        & (source_flows[1:] == weights[1:])
        & (source_flows[1:] == weights[:-1])
    )
    extends_path[::_EDGES_PER_ROW] = False
    path_heads = np.flatnonzero(~extends_path)
    lengths = np.diff(path_heads, append=len(starts)) + max_length - 1
    return pa.record_batch(
        _build_graph_columns(
            clauses,
            clause_ids[path_heads],
            starts[path_heads],
            lengths,
            weights[path_heads],
        )
    )


def _count_clause_ends(clauses: _Clauses, max_length: int) -> pa.RecordBatch:
    """Count the clauses that end in each node. A clause shorter than a node is used whole as its clause end."""
    word_ids = clauses.words.numbers
    clause_ids = np.flatnonzero(word_ids.lengths)
    lengths = np.minimum(word_ids.lengths[clause_ids], max_length - 1)
    starts = word_ids.offsets[clause_ids + 1] - lengths
    _, first_indices, weights = _deduplicate_spans(clauses, clause_ids, starts, lengths)
    return pa.record_batch(
        _build_graph_columns(
            clauses,
            clause_ids[first_indices],
            starts[first_indices],
            lengths[first_indices],
            weights,
        )
    )


def build_graph(texts: DataFrame, max_length: int) -> DataFrame:
    """Materialize the graph of non-null ``lang, text`` rows as ``lang, words, length, weight``.

    A row with at least ``max_length`` words is a path whose edges all have the row's weight. A shorter row is a clause
    end. Duplicate rows may occur, and their weights are additive.
    """

    def build_batch_graphs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(
                pc.binary_length(batch["text"]).to_numpy(), BYTES_AT_ONCE
            ):
                clauses = _Clauses.of(batch[chunk])
                yield _compact_paths(clauses, max_length)
                yield _count_clause_ends(clauses, max_length)

    return materialize(
        texts.mapInArrow(
            build_batch_graphs, "lang string, words string, length long, weight long"
        )
    )
