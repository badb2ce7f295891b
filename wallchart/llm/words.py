"""Dictionary encoding of the words in a batch of texts, for operators that need to decode them back to text."""

from typing import NamedTuple, Self

import pyarrow as pa
import pyarrow.compute as pc

from wallchart.llm.ragged import Ragged, lengths_to_offsets


class Words(NamedTuple):
    """Each text's words as indices into a ``vocabulary`` that is valid only for this batch."""

    numbers: Ragged
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace and dictionary-encode the words. Texts must not be null."""
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten()
        encoded = words.dictionary_encode()
        word_ids = Ragged(
            encoded.indices.to_numpy(),
            lengths_to_offsets(word_lists.value_lengths().to_numpy()),
        )
        return cls(
            word_ids.where(pc.binary_length(words).to_numpy() > 0), encoded.dictionary
        )

    def spell(self, word_ids: Ragged) -> pa.Array:
        """Decode each row of word ids to a space-separated string."""
        word_lists = pa.ListArray.from_arrays(
            pa.array(word_ids.offsets, pa.int32()),
            self.vocabulary.take(word_ids.values),
        )
        return pc.binary_join(word_lists, " ")
