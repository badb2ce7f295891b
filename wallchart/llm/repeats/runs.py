"""Detect periodic runs, such as generation loops, repeated menus and keyword stuffing, and collapse each to one period.

All texts in a batch share one run detector. A unique sentinel after each text prevents runs from crossing document
boundaries. No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wallchart.llm.batches import add_computed_columns
from wallchart.llm.columns import sanitize_text
from wallchart.llm.ragged import Ragged
from wallchart.llm.repeats.catchers import OnlineRunDetector, PeriodicRuns
from wallchart.llm.words import Words

_WORDS_PER_APPEND = 1 << 16
_OUTPUT_SCHEMA = (
    "runs array<struct<start: long, length: long, period: long>>, collapsed string"
)


def _find_batch_runs(
    texts: Ragged, min_repeats: int, min_words: int
) -> tuple[np.ndarray, PeriodicRuns]:
    """Return each run's row index and the runs, sorted by start and period, with batch-relative word offsets."""
    delimited = np.insert(texts.values, texts.offsets[1:], -1 - np.arange(texts.n_rows))
    detector = OnlineRunDetector(int(texts.lengths.max()) // min_repeats)
    run_chunks = []
    for offset in range(0, len(delimited), _WORDS_PER_APPEND):
        completed = detector.append(delimited[offset : offset + _WORDS_PER_APPEND])
        run_chunks.append(
            completed.take(
                completed.end - completed.start
                >= np.maximum(min_words, min_repeats * completed.period)
            )
        )
    runs = PeriodicRuns.concat(run_chunks)
    start, end, period = runs.take(np.lexsort([runs.period, runs.start]))
    row_indices = np.searchsorted(np.flatnonzero(delimited < 0), start)
    return row_indices, PeriodicRuns(start - row_indices, end - row_indices, period)


def _compute_run_columns(
    texts: pa.Array, min_repeats: int, min_words: int
) -> list[pa.Array]:
    words = Words.of(texts)
    row_indices, (start, end, period) = _find_batch_runs(
        words.numbers, min_repeats, min_words
    )
    fields = {
        "start": start - words.numbers.offsets[row_indices],
        "length": end - start,
        "period": period,
    }
    offsets = pa.array(
        np.searchsorted(row_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    runs = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )

    n_positions = len(words.numbers.values) + 1
    repeat_coverage = np.cumsum(
        np.bincount(start + period, minlength=n_positions)
        - np.bincount(end, minlength=n_positions)
    )
    return [runs, words.spell(words.numbers.where(repeat_coverage[:-1] == 0))]


def find_periodic_runs(
    docs: DataFrame, text: str = "text", min_repeats: int = 4, min_words: int = 6
) -> DataFrame:
    """Add each text's periodic ``runs`` and the ``collapsed`` text.

    Words are split on ASCII whitespace and indexed from 0. A run is a maximal periodic span of at least ``min_words``
    words that repeats its smallest ``period`` at least ``min_repeats`` times. Runs may overlap or nest, and are sorted
    by ``start``, then ``period``. ``collapsed`` drops the words after the first period of each run and joins the
    remaining words with single spaces.

    Null, empty or blank text has no runs and collapses to an empty string. There is no limit on text length or period.
    Duplicate rows get the same result, and existing ``runs`` or ``collapsed`` columns are overwritten. Empty input
    returns an empty DataFrame.
    """
    if min_repeats < 2:
        raise ValueError("A run holds its period at least twice.")
    return add_computed_columns(
        docs,
        sanitize_text(text),
        lambda texts: _compute_run_columns(texts, min_repeats, min_words),
        _OUTPUT_SCHEMA,
    )
