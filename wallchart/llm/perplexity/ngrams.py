"""Extract n-grams of hashed words from text, and define the statistics stored for each n-gram."""

import numpy as np
import pyarrow as pa

from wallchart.llm.hashing import extend, hash_words, mix64
from wallchart.llm.ragged import concat_ranges

BEGIN, END = mix64(np.array([1, 2], np.uint64))

# N-gram statistics: the raw count and the Kneser-Ney adjusted count. Context statistics: the total count of the n-grams
# that extend this one, and how many of those have a count of one, two, and three or more.
STAT_COLUMNS = ("occurrences", "count", "total", "once", "twice", "often")


def ngrams(
    texts: pa.Array, order: int, with_begin: bool = False
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the n-grams ending at each token, as one array per word position, and the n-gram count per text.

    A text's tokens are its words followed by ``END``, left-padded with ``BEGIN`` as needed. ``with_begin`` also
    includes the n-gram that ends at the last ``BEGIN``.
    """
    words = hash_words(texts)
    starts = words.offsets[:-1] + np.arange(words.n_rows) * (order + 1) + order
    padded = np.full(len(words.values) + words.n_rows * (order + 1), BEGIN)
    padded[concat_ranges(starts, words.lengths)] = words.values
    padded[starts + words.lengths] = END
    counts = words.lengths + 1 + with_begin
    ngram_ends = concat_ranges(starts - with_begin, counts)
    return [padded[ngram_ends - offset] for offset in reversed(range(order))], counts


def suffix_keys(words: list[np.ndarray]) -> list[np.ndarray]:
    """Return the hash of every suffix, from the last word alone up to the full n-gram."""
    keys = [words[-1]]
    for word in reversed(words[:-1]):
        keys.append(extend(keys[-1], word))
    return keys
