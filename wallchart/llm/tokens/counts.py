"""Exact byte-level BPE token counts, computed by rank-synchronous merging of ragged arrays.

Each batch is split into pre-tokens, which are deduplicated and merged with vectorized operations. A text's token count
is the number of symbols left in its pre-tokens after merging. There is no shuffle; only the vocabulary is broadcast.
"""

import json
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wallchart.llm.batches import CHUNK_SIZE, add_computed_columns, share
from wallchart.llm.columns import sanitize_text
from wallchart.llm.ragged import Ragged, deduplicate_strings
from wallchart.llm.tokens import utf8
from wallchart.llm.tokens.merging import BpeMerger

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# English contraction suffixes that form a single pre-token with the preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _character_classes() -> np.ndarray:
    """Build a character class lookup table by code point. Arrow and ``tokenizers`` use the same Unicode version."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    data = np.frombuffer(
        code_points.tobytes().decode("utf-32-le", "replace").encode(), np.uint8
    )
    starts = np.flatnonzero(~utf8.is_continuation(data))
    characters = (
        Ragged(data, np.append(starts, len(data))).to_binary().cast(pa.large_string())
    )
    classes = np.full(len(characters), _OTHER, np.uint8)
    for char_class, predicate in (
        (_LETTER, pc.utf8_is_alpha),
        (_NUMBER, pc.utf8_is_numeric),
        (_SPACE, pc.utf8_is_space),
    ):
        classes[predicate(characters).to_numpy(zero_copy_only=False)] = char_class
    # Arrow treats the four ASCII separator control characters as whitespace; Unicode does not.
    classes[0x1C:0x20] = _OTHER
    return classes


def _byte_alphabet() -> list[str]:
    """Map bytes to vocabulary characters: visible Latin-1 maps to itself, and other bytes to U+0100 onward."""
    placeholders = iter(range(0x100, 0x200))
    return [
        chr(
            byte if chr(byte).isprintable() and byte != ord(" ") else next(placeholders)
        )
        for byte in range(256)
    ]


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = [
        spec["normalizer"],
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE vocabularies, without a normalizer, are supported."
        )


class TokenCounter:
    """Counts byte-level BPE tokens using lookup arrays compiled from a ``tokenizer.json`` file."""

    def __init__(self, vocabulary_path: str):
        spec = json.loads(Path(vocabulary_path).read_bytes())
        _require_plain_byte_level(spec)
        vocab = spec["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in spec["model"]["merges"]
        )
        self._merger = BpeMerger(
            {
                (vocab[a], vocab[b]): (rank, vocab[a + b])
                for rank, (a, b) in enumerate(pairs)
            }
        )
        self._byte_ids = np.array(
            [vocab[character] for character in _byte_alphabet()], np.int32
        )
        self._classes = _character_classes()
        special_tokens = sorted(
            (token["content"] for token in spec["added_tokens"]), key=len, reverse=True
        )
        self._special_pattern = "|".join(rf"\Q{token}\E" for token in special_tokens)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count for each text."""
        if not self._special_pattern:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special_pattern)
        counts = Ragged(self._count_ordinary(parts.flatten()), parts.offsets.to_numpy())
        return counts.sums() + counts.lengths - 1

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data = Ragged.of_bytes(texts)
        pre_token_offsets = self._pre_token_offsets(data)
        distinct, inverse_indices = deduplicate_strings(
            Ragged(data.values, pre_token_offsets)
        )
        token_counts = self._merger.merge(
            Ragged(self._byte_ids[distinct.values], distinct.offsets)
        ).lengths
        return Ragged(
            token_counts[inverse_indices],
            np.searchsorted(pre_token_offsets, data.offsets),
        ).sums()

    def _pre_token_offsets(self, texts: Ragged) -> np.ndarray:
        """Return offsets that split texts into contractions and runs of letters, digits, whitespace or other characters.

        The last whitespace character before a run is its own pre-token, except a plain space, which prefixes the run.
        """
        data = texts.values
        classes = utf8.lookup_by_code_point(self._classes, data)
        is_text_boundary = np.zeros(len(data) + 1, bool)
        is_text_boundary[texts.offsets] = True
        is_split = is_text_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        last_whitespace = np.flatnonzero(
            (classes == _SPACE) & is_split[1:] & ~is_text_boundary[1:]
        )
        is_split[utf8.character_starts(data, last_whitespace)] = True
        is_split[last_whitespace + 1] = data[last_whitespace] != ord(" ")

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for offset, byte in enumerate(suffix, 1):
                starts = starts[~is_text_boundary[starts + offset]]
                starts = starts[data[starts + offset] == byte]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_split)


def count_tokens(
    docs: DataFrame, vocabulary_path: str, text: str = "text"
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, matching the ``tokenizers`` library for the given vocabulary file.

    No special tokens are added, and any found in the text count as one token each. Both counts are 0 for null or empty
    text. Texts are never truncated. Duplicate rows get the same counts, and existing output columns are overwritten.
    Empty input returns an empty DataFrame.
    """
    counter = share(docs.sparkSession, TokenCounter(vocabulary_path))

    def count_batch(texts: pa.Array) -> list[np.ndarray]:
        return [Ragged.of_bytes(texts).lengths, counter.value.count(texts)]

    # Use larger chunks: they contain more duplicate words, and each distinct word is merged only once per chunk.
    return add_computed_columns(
        docs,
        sanitize_text(text),
        count_batch,
        "n_bytes long, n_tokens long",
        4 * CHUNK_SIZE,
    )
