"""SentencePiece normalisation that tracks the source offset of every normalised byte."""

from typing import NamedTuple, Self

import numpy as np

from wallchart.llm.ragged import Ragged, lengths_to_offsets, concat_ranges
from wallchart.llm.tokens import utf8

SPACE_MARK = "▁"
_SPACE = ord(" ")


class AlignedTexts(NamedTuple):
    """Normalised texts. ``sources`` (one per byte) and ``ends`` (one per text) are offsets into the original bytes."""

    texts: Ragged
    sources: np.ndarray
    ends: np.ndarray

    def where(self, mask: np.ndarray) -> Self:
        """Filter the bytes and their source offsets by a boolean mask."""
        return AlignedTexts(self.texts.where(mask), self.sources[mask], self.ends)


class CharacterMap:
    """A model's precompiled normalisation rules: a byte-level double-array trie, then NUL-terminated replacements."""

    def __init__(self, compiled: bytes):
        trie_size = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled, "<u4", trie_size // 4, 4).astype(np.int64)
        # Each unit packs a label, an end-of-rule flag and the offset of its children. Leaf units hold a value.
        self._labels = units & 0x800000FF
        self._ends_rule = units & 0x100 != 0
        self._children = np.arange(len(units)) ^ (units >> 10 << ((units & 0x200) >> 6))
        self._values = units & 0x7FFFFFFF
        self._replacements = np.frombuffer(compiled, np.uint8, offset=4 + trie_size)
        self._terminators = np.flatnonzero(self._replacements == 0)

    def _longest_rules(self, texts: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Search the trie from all characters at once. Return the longest match's length and replacement offset per byte."""
        data = texts.values
        lengths = np.zeros(len(data), np.int64)
        replacements = np.zeros(len(data), np.int64)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[texts.offsets] = True
        starts = np.flatnonzero(~utf8.is_continuation(data))
        nodes, depth = np.zeros_like(starts), 0
        while len(starts):
            byte = data[starts + depth]
            nodes = self._children[nodes] ^ byte
            depth = depth + 1
            exists = self._labels[nodes] == byte
            matched = exists & self._ends_rule[nodes]
            lengths[starts[matched]] = depth
            replacements[starts[matched]] = self._values[self._children[nodes[matched]]]
            can_extend = exists & ~is_boundary[starts + depth]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
        return lengths, replacements

    def rewrite(self, original: AlignedTexts) -> AlignedTexts:
        """Apply the longest matching rules from left to right, leaving unmatched characters unchanged."""
        data, offsets = original.texts
        lengths, replacements = self._longest_rules(original.texts)
        match_starts, last_match_end = [], 0
        for start in np.flatnonzero(lengths).tolist():
            if start >= last_match_end:
                match_starts.append(start)
                last_match_end = start + lengths[start]
        match_starts = np.array(match_starts, np.int64)
        repl_offsets = replacements[match_starts]

        read_offsets = np.arange(len(data))
        widths = np.ones(len(data), np.int64)
        widths[concat_ranges(match_starts, lengths[match_starts])] = 0
        widths[match_starts] = (
            self._terminators[np.searchsorted(self._terminators, repl_offsets)]
            - repl_offsets
        )
        read_offsets[match_starts] = len(data) + repl_offsets
        rewritten = np.concatenate([data, self._replacements])[
            concat_ranges(read_offsets, widths)
        ]
        sources = np.repeat(original.sources, widths)
        return AlignedTexts(
            Ragged(rewritten, lengths_to_offsets(widths)[offsets]),
            sources,
            original.ends,
        )


def _collapse_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Remove leading spaces and collapse consecutive spaces into one."""
    is_space = aligned.texts.values == _SPACE
    follows_space = np.append(True, is_space)
    follows_space[aligned.texts.offsets] = True
    return aligned.where(~(is_space & follows_space[:-1]))


def _marks_to_spaces(aligned: AlignedTexts) -> AlignedTexts:
    """Replace each literal ``SPACE_MARK`` with a space, since the model does not distinguish them."""
    data, offsets = aligned.texts
    first, second, third = SPACE_MARK.encode()
    mark_starts = np.flatnonzero(data == first)
    mark_starts = mark_starts[
        (data[mark_starts + 1] == second) & (data[mark_starts + 2] == third)
    ]
    if not len(mark_starts):
        return aligned
    data, keep = data.copy(), np.ones(len(data), bool)
    data[mark_starts], keep[mark_starts + 1], keep[mark_starts + 2] = (
        _SPACE,
        False,
        False,
    )
    return aligned._replace(texts=Ragged(data, offsets)).where(keep)


def _trim_trailing_spaces(aligned: AlignedTexts) -> AlignedTexts:
    data, offsets = aligned.texts
    non_space_ends = np.append(0, np.flatnonzero(data != _SPACE) + 1)
    stops = np.maximum(
        non_space_ends[np.searchsorted(non_space_ends, offsets[1:], "right") - 1],
        offsets[:-1],
    )
    needs_trim = stops < offsets[1:]
    ends = aligned.ends.copy()
    keep = np.ones(len(data), bool)
    ends[needs_trim] = aligned.sources[stops[needs_trim]]
    keep[concat_ranges(stops, offsets[1:] - stops)] = False
    return aligned._replace(ends=ends).where(keep)


def _prefix_space(
    aligned: AlignedTexts, needs_prefix: np.ndarray, sources: np.ndarray
) -> AlignedTexts:
    data, offsets = aligned.texts
    insert_positions = offsets[:-1][needs_prefix]
    texts = Ragged(
        np.insert(data, insert_positions, _SPACE),
        offsets + lengths_to_offsets(needs_prefix),
    )
    return AlignedTexts(
        texts, np.insert(aligned.sources, insert_positions, sources), aligned.ends
    )


class Normalizer(NamedTuple):
    """Applies a model's normalisation. Spaces are not escaped; the vocabulary's space marks are read as spaces instead."""

    character_map: CharacterMap | None
    dummy_prefix: bool
    squeeze_spaces: bool

    def apply(self, texts: Ragged) -> AlignedTexts:
        """Normalise UTF-8 texts. Each output byte maps to the start of the character or rule match that produced it."""
        byte_positions = np.arange(len(texts.values), dtype=np.int32)
        aligned = AlignedTexts(
            texts,
            utf8.character_starts(texts.values, byte_positions),
            texts.offsets[1:],
        )
        if self.character_map:
            aligned = self.character_map.rewrite(aligned)
        if self.squeeze_spaces:
            aligned = _trim_trailing_spaces(_marks_to_spaces(_collapse_spaces(aligned)))
            non_empty = aligned.texts.lengths > 0
            source_starts = aligned.sources[aligned.texts.offsets[:-1][non_empty]]
        else:
            aligned = _marks_to_spaces(aligned)
            non_empty = texts.lengths > 0
            source_starts = texts.offsets[:-1][non_empty]
        return (
            _prefix_space(aligned, non_empty, source_starts)
            if self.dummy_prefix
            else aligned
        )
