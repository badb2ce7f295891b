"""SentencePiece encoding with offset mapping, and decoding.

Texts are normalised while tracking each byte's source offset, then tokenised with the model's merge rules. Each piece
is mapped back to a byte span of the original text, so labels such as redactions or loss masks can be aligned to tokens.
There is no shuffle; only the model is broadcast.
"""

from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact

from wallchart.llm.batches import CHUNK_SIZE, add_computed_columns, share
from wallchart.llm.columns import sanitize_text
from wallchart.llm.ragged import Ragged, deduplicate_strings, lengths_to_offsets
from wallchart.llm.tokens import utf8
from wallchart.llm.tokens.merging import BpeMerger
from wallchart.llm.tokens.model_file import PieceType, ModelFile, Piece, parse_model
from wallchart.llm.tokens.normalizer import SPACE_MARK, CharacterMap, Normalizer

_CODE_POINTS = 0x110000
# surrogateescape decodes each invalid byte to one of these surrogates. Map each to one replacement character.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "�")


def _get_surface_bytes(piece: Piece, model: ModelFile) -> bytes:
    match piece.kind:
        case PieceType.NORMAL:
            return piece.text.replace(SPACE_MARK, " ").encode()
        case PieceType.BYTE:
            return bytes([int(piece.text.strip("<>"), 16)])
        case PieceType.UNKNOWN:
            return model.unknown_surface
    return b""


def _decode_utf8(content: bytes) -> str:
    try:
        return content.decode()
    except UnicodeDecodeError:
        return content.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )


def _merger(pieces: list[Piece]) -> BpeMerger:
    """Build a merger that joins adjacent pieces whose concatenation is in the vocabulary, highest score first."""
    ids = {
        piece.text: piece_id
        for piece_id, piece in enumerate(pieces)
        if piece.kind == PieceType.NORMAL
    }
    ranks = {
        score: rank
        for rank, score in enumerate(
            sorted({piece.score for piece in pieces}, reverse=True)
        )
    }
    return BpeMerger(
        {
            (ids[text[:split]], ids[text[split:]]): (
                ranks[pieces[piece_id].score],
                piece_id,
            )
            for text, piece_id in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
    )


class PieceCodec:
    """Encodes and decodes text using a SentencePiece model compiled to lookup arrays."""

    def __init__(self, model_path: str):
        model = parse_model(Path(model_path).read_bytes())
        character_map = (
            CharacterMap(model.character_map) if model.character_map else None
        )
        self._normalizer = Normalizer(
            character_map, model.dummy_prefix, model.squeeze_spaces
        )
        self._merger = _merger(model.pieces)
        self._kinds = bytes(piece.kind for piece in model.pieces)
        surfaces = [_get_surface_bytes(piece, model) for piece in model.pieces]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._widths = np.array([len(surface) for surface in surfaces], np.int32)
        self._byte_ids = np.zeros(256, np.int32)
        self._character_ids = np.full(_CODE_POINTS, -1, np.int32)
        # A merge can only cross a character boundary if the byte pair at that boundary occurs in some piece.
        self._separable = np.tile(~utf8.is_continuation(np.arange(256)), 256)
        for piece_id, (kind, surface) in enumerate(zip(self._kinds, surfaces)):
            if kind == PieceType.BYTE:
                self._byte_ids[surface[0]] = piece_id
            elif kind == PieceType.NORMAL and len(characters := surface.decode()) == 1:
                self._character_ids[ord(characters)] = piece_id
            elif kind == PieceType.NORMAL:
                for left, right in pairwise(surface):
                    self._separable[left << 8 | right] = False

    def encode(self, texts: pa.Array) -> tuple[Ragged, Ragged, Ragged]:
        """Return each text's piece ids and their start and end UTF-8 byte offsets."""
        original = Ragged.of_bytes(texts)
        aligned = self._normalizer.apply(original)
        ids = self._segment(aligned.texts)
        starts = aligned.sources[lengths_to_offsets(self._widths[ids.values])[:-1]]
        ends = np.roll(starts, -1)
        non_empty = ids.lengths > 0
        ends[ids.offsets[1:][non_empty] - 1] = aligned.ends[non_empty]
        text_starts = np.repeat(original.offsets[:-1].astype(np.int32), ids.lengths)
        return (
            ids,
            Ragged(starts - text_starts, ids.offsets),
            Ragged(ends - text_starts, ids.offsets),
        )

    def _segment(self, texts: Ragged) -> Ragged:
        """Split at boundaries no merge can cross, including between words, and run BPE once per unique segment."""
        data = texts.values
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[texts.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        unique, inverse = deduplicate_strings(Ragged(data, boundaries))

        char_ids = utf8.lookup_by_code_point(self._character_ids, unique.values)
        is_unknown = char_ids < 0
        symbols = Ragged(
            np.where(is_unknown, self._byte_ids[unique.values], char_ids),
            unique.offsets,
        )
        segments = self._merger.merge(
            symbols.where(is_unknown | ~utf8.is_continuation(unique.values))
        ).take(inverse)
        return Ragged(
            segments.values,
            segments.offsets[np.searchsorted(boundaries, texts.offsets)],
        )

    def decode(self, ids: Ragged) -> list[str]:
        """Decode each row of ids to text. An out-of-vocabulary id raises ``IndexError``."""
        surfaces = Ragged.of_bytes(self._surfaces.take(ids.values))
        # Control pieces produce no output, but the bytes on either side must not combine into one character.
        control_offsets = Ragged(surfaces.offsets[:-1], ids.offsets).where(
            surfaces.lengths == 0
        )
        texts = []
        for row, (start, stop) in enumerate(
            pairwise(surfaces.offsets[ids.offsets].tolist())
        ):
            boundaries = np.maximum(
                [start, *control_offsets.row(row), stop],
                start + self._added_spaces(ids.row(row)),
            )
            texts.append(
                "".join(
                    _decode_utf8(surfaces.values[a:b].tobytes())
                    for a, b in pairwise(boundaries)
                )
            )
        return texts

    def _added_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that come from the normaliser rather than the original text."""
        _, dummy_prefix, squeeze_spaces = self._normalizer
        count = 0
        for piece_id in ids if dummy_prefix or squeeze_spaces else ():
            kind = self._kinds[piece_id]
            surface = self._surfaces[piece_id].as_py()
            count += kind == PieceType.NORMAL and surface.startswith(b" ")
            if surface and not (
                squeeze_spaces and kind == PieceType.NORMAL and surface == b" "
            ):
                break
        return count


def encode_pieces(
    docs: DataFrame, model_path: str, text_col: str = "text", decoded: bool = False
) -> DataFrame:
    """Add token ``ids`` and their source spans. Ids match the ``sentencepiece`` library's, without BOS or EOS.

    Piece ``i`` covers UTF-8 bytes ``starts[i]`` up to ``ends[i]`` of the text. When one character or normalisation rule
    produces several pieces, the last gets the span and the others get empty spans. ``decoded=True`` also decodes the
    ids into a ``decoded`` column in the same pass. Null or empty text yields empty arrays and an empty ``decoded``.
    Texts are never truncated. Ties between merges go to the leftmost pair. Duplicate rows get identical results,
    input columns that share a name with an output are overwritten, and an empty input yields an empty DataFrame.
    """
    codec = share(docs.sparkSession, PieceCodec(model_path))

    def encode_batch(texts: pa.Array) -> list:
        ids, starts, ends = codec.value.encode(texts)
        arrays = [ids.to_lists(), starts.to_lists(), ends.to_lists()]
        return [*arrays, codec.value.decode(ids)] if decoded else arrays

    schema = "ids array<int>, starts array<int>, ends array<int>" + (
        ", decoded string" if decoded else ""
    )
    # Use smaller chunks because encoding needs about 30 times the input size in memory.
    return add_computed_columns(
        docs, sanitize_text(text_col), encode_batch, schema, CHUNK_SIZE // 4
    )


def decode_pieces(df: DataFrame, model_path: str, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, matching ``sentencepiece``. Null ids are skipped and null arrays decode to an empty string."""
    codec = share(df.sparkSession, PieceCodec(model_path))
    return add_computed_columns(
        df,
        array_compact(ids_col),
        lambda id_lists: [codec.value.decode(Ragged.of_lists(id_lists))],
        "decoded string",
    )
