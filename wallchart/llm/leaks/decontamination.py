"""Benchmark decontamination: each document passage is run as a BM25 query against the benchmark items.

Terms are word bigrams because, unlike unigrams, their posting lists stay short in a large benchmark. Retrieved
candidates are verified by the exact word overlap between the surrounding text and the item's question and answer.
Case, punctuation, whitespace and Unicode form are ignored. The index is broadcast and the corpus is never shuffled.
"""

import logging
import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    explode_outer,
    length,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    when,
    xxhash64,
)

from wallchart.llm.batches import add_computed_columns, share
from wallchart.llm.columns import sanitize_text, unique_column_name
from wallchart.llm.hashing import HashIndex, extend, hash_runs, hash_shingles
from wallchart.llm.leaks.bm25 import BlockMaxIndex, Hits, inverse_document_frequency
from wallchart.llm.ragged import Ragged, concat_ranges
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup

log = logging.getLogger(__name__)

_LEAKS_TYPE = "array<struct<item_id: long, score: double, question_overlap: double, answer_overlap: double, longest_run: int>>"
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# Matches non-ASCII separators, and Chinese or Japanese characters, which are each treated as one word.
_STANDALONE_CHAR_PATTERN = re.compile(r"[^\x00-\x7f](?<![^\W぀-ヿ㐀-鿿])")
# In priority order, a question ends at an answer label, at the last question mark, or before the last sentence.
_QUESTION_PATTERNS = (
    r"(?is)^(.*\banswer\s*:)",
    r"(?s)^(.*[?？])",
    r"(?s)^(.*[.!]\s)(?=\s*+\S)",
)
_WORD_BYTES = 8
_HITS_PER_BATCH = 4096


@dataclass(frozen=True)
class MatchingConfig:
    """Leak detection thresholds and search settings.

    A document leaks an item if it contains ``run_words`` consecutive words of it, or if matching phrases of at least
    ``phrase_words`` words cover ``question_share`` of the question and ``shared_words`` words of the question and answer
    combined (or all of a shorter item). Passages overlap enough for any such run to fit within a single passage.
    """

    run_words: int = 13
    phrase_words: int = 4
    question_share: float = 0.6
    shared_words: int = 10
    passage_words: int = 32
    # Larger benchmarks are indexed in shards of about this size, and the corpus is scanned once per shard.
    max_index_words: int = 2_000_000


def _hash_terms(texts: pa.Array) -> Ragged:
    def normalize_text(text: str) -> str:
        if text.isascii():
            return text.lower()
        casefolded = unicodedata.normalize("NFKC", text).casefold()
        return _STANDALONE_CHAR_PATTERN.sub(
            lambda match: f" {match[0]} " if match[0].isalnum() else " ", casefolded
        )

    text_bytes = Ragged.of_bytes(
        pa.array(map(normalize_text, texts.to_pylist()), pa.large_string())
    )
    return hash_runs(text_bytes, _IS_WORD_BYTE.take(text_bytes.values))


def _hashes_from_arrow(lists: pa.Array) -> Ragged:
    values, offsets = Ragged.of_lists(lists)
    return Ragged(values.view(np.uint64), offsets)


def _hashes_to_arrow(hashes: Ragged) -> list[pa.Array]:
    return [Ragged(hashes.values.view(np.int64), hashes.offsets).to_lists()]


def _longest_match_ends(item: bytes, context: bytes) -> list[int]:
    """Return, for each word of the item, the exclusive end of the longest run from it that occurs in ``context``."""
    match_ends, end = [], 0
    for start in range(0, len(item), _WORD_BYTES):
        end = max(end, start)
        while end < len(item) and item[start : end + _WORD_BYTES] in context:
            end += _WORD_BYTES
        match_ends.append(end // _WORD_BYTES)
    return match_ends


def _count_covered_words(match_ends: list[int], span: range, phrase_words: int) -> int:
    """Count the words in ``span`` covered by a matching phrase. A span shorter than a phrase must match in full."""
    covered, covered_end = 0, span.start
    for start in span:
        end = min(match_ends[start], span.stop)
        if end - start >= min(phrase_words, len(span)):
            covered = covered + end - max(start, covered_end)
            covered_end = end
    return covered


class LeakFinder:
    """A BM25 index over one benchmark shard, with the items' word hashes for verifying candidates."""

    def __init__(
        self,
        items: pa.Table,
        term_stats: pa.Table,
        n_items: int,
        average_length: float,
        matching: MatchingConfig,
    ):
        self._items = _hashes_from_arrow(items["words"].combine_chunks())
        self._matching = matching
        bigrams = hash_shingles(self._items, 2)
        doc_freqs = term_stats["items"].to_numpy()[
            np.searchsorted(
                term_stats["term"].to_numpy(), bigrams.values.view(np.int64)
            )
        ]
        self._ids = items["item_id"].to_pylist()
        self._question_words = items["question_words"].to_numpy()
        idf = inverse_document_frequency(doc_freqs, n_items)
        # A leak contains a full run or at least two phrases. A short item split once still has half its words contiguous.
        min_bigrams = min(
            matching.run_words - 1,
            matching.shared_words - 1,
            2 * (matching.phrase_words - 1),
        )
        self._index = BlockMaxIndex(
            bigrams, idf, average_length, np.clip(bigrams.lengths // 2, 1, min_bigrams)
        )
        phrases = hash_shingles(bigrams, matching.phrase_words - 1)
        self._phrases = HashIndex.of(
            np.unique(extend(phrases.values, phrases.owners().view(np.uint64)))
        )

    def leaks(self, texts: pa.Array) -> list[list[dict]]:
        """Return each text's verified leaks, keeping the best match per item by longest run, then score."""
        words = _hash_terms(texts)
        matches_by_text = [defaultdict(list) for _ in range(len(texts))]
        for text_index, item_index, score, start, stop in self._retrieve(
            hash_shingles(words, 2)
        ):
            if overlaps := self._verify(item_index, words.row(text_index)[start:stop]):
                matches_by_text[text_index][item_index].append(
                    {"item_id": self._ids[item_index], "score": score, **overlaps}
                )
        return [
            [
                max(matches, key=itemgetter("longest_run", "score"))
                for matches in by_item.values()
            ]
            for by_item in matches_by_text
        ]

    def _retrieve(self, bigrams: Ragged) -> Iterator[tuple[int, int, float, int, int]]:
        """Return candidate spans as (text index, item index, best score, start word, stop word).

        Each matching passage is padded on both sides by the item's length, and overlapping spans are merged.
        """
        width = self._matching.passage_words - 1
        stride = self._matching.passage_words - self._matching.run_words + 1
        passage_counts = -(-np.maximum(bigrams.lengths - width, 0) // stride) + (
            bigrams.lengths > 0
        )
        text_indices = np.repeat(np.arange(bigrams.n_rows), passage_counts)
        passage_starts = (
            concat_ranges(np.zeros_like(passage_counts), passage_counts) * stride
        )
        positions = (bigrams.offsets[text_indices] + passage_starts)[
            :, None
        ] + np.arange(width)
        positions = np.minimum(positions, bigrams.offsets[text_indices + 1, None] - 1)
        hits = self._with_a_phrase(
            self._index.search(self._index.terms(bigrams.values)[positions]),
            bigrams,
            positions,
        )

        order = np.lexsort([hits.passages, hits.items])
        hit_texts = text_indices[hits.passages[order]]
        hit_items = hits.items[order]
        hit_starts = passage_starts[hits.passages[order]]
        margin = self._items.lengths[hit_items]
        start = np.maximum(hit_starts - margin, 0)
        stop = hit_starts + width + margin
        is_boundary = np.ones(len(order) + 1, bool)
        is_boundary[1:-1] = (
            (hit_texts[1:] != hit_texts[:-1])
            | (hit_items[1:] != hit_items[:-1])
            | (start[1:] > stop[:-1])
        )
        first_hits = np.flatnonzero(is_boundary[:-1])
        last_hits = np.flatnonzero(is_boundary[1:])
        best_scores = np.maximum.reduceat(hits.scores[order], first_hits)
        columns = (
            hit_texts[first_hits],
            hit_items[first_hits],
            best_scores,
            start[first_hits],
            stop[last_hits],
        )
        return zip(*(column.tolist() for column in columns))

    def _with_a_phrase(
        self, hits: Hits, bigrams: Ragged, positions: np.ndarray
    ) -> Hits:
        """Keep hits where the passage contains a phrase from the item, or the question is shorter than a phrase."""
        is_candidate = (
            np.take(self._question_words, hits.items) < self._matching.phrase_words
        )
        for start in range(0, len(is_candidate), _HITS_PER_BATCH):
            passages, items = (
                column[start : start + _HITS_PER_BATCH] for column in hits[:2]
            )
            passage_bigrams = Ragged(
                bigrams.values[positions[passages]].ravel(),
                np.arange(len(items) + 1) * positions.shape[1],
            )
            phrases = hash_shingles(passage_bigrams, self._matching.phrase_words - 1)
            phrase_indices = self._phrases.find(
                extend(
                    phrases.values, np.repeat(items, phrases.lengths).view(np.uint64)
                )
            )
            is_candidate[start : start + _HITS_PER_BATCH] |= (
                Ragged(
                    phrase_indices < len(self._phrases.keys) - 1, phrases.offsets
                ).sums()
                > 0
            )
        return Hits(*(column[is_candidate] for column in hits))

    def _verify(self, item_index: int, context: np.ndarray) -> dict | None:
        matching = self._matching
        match_ends = _longest_match_ends(
            self._items.row(item_index).tobytes(), context.tobytes()
        )
        longest_run = max(end - start for start, end in enumerate(match_ends))
        question = range(self._question_words[item_index])
        answer = range(self._question_words[item_index], len(match_ends))
        if longest_run < min(matching.phrase_words, len(question)):
            return None
        question_covered, answer_covered = (
            _count_covered_words(match_ends, span, matching.phrase_words)
            for span in (question, answer)
        )
        has_min_overlap = question_covered + answer_covered >= min(
            matching.shared_words, len(match_ends)
        )
        if longest_run < matching.run_words and not (
            has_min_overlap
            and question_covered >= matching.question_share * len(question)
        ):
            return None
        return {
            "question_overlap": question_covered / len(question) if question else None,
            "answer_overlap": answer_covered / len(answer) if answer else None,
            "longest_run": longest_run,
        }


def split_items(benchmark_df: DataFrame, text: str = "text") -> DataFrame:
    """Split each item's text into new ``question`` and ``answer`` columns.

    The answer is the text after an "Answer:" label or the last question mark, falling back to the last sentence of a
    multi-sentence text. Otherwise, the entire text is treated as the question.
    """
    full_text = sanitize_text(text)
    prefix = coalesce(
        *[
            nullif(regexp_extract(full_text, pattern, 1), lit(""))
            for pattern in _QUESTION_PATTERNS
        ],
        full_text,
    )
    question = regexp_replace(prefix, r"(?i)\banswer\s*:\z", "")
    return benchmark_df.withColumns(
        {"question": question, "answer": substr(full_text, length(prefix) + 1)}
    )


def _items(benchmark_df: DataFrame) -> DataFrame:
    items_df = benchmark_df.select(
        col("item_id").cast("long"), "question", "answer"
    ).distinct()
    for column in ("question", "answer"):
        items_df = add_computed_columns(
            items_df,
            sanitize_text(column),
            lambda texts: _hashes_to_arrow(_hash_terms(texts)),
            f"{column} array<long>",
        )
    return items_df.selectExpr(
        "item_id",
        "concat(question, answer) AS words",
        "size(question) AS question_words",
    )


def unsearched_items(
    benchmark_df: DataFrame, matching: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Return ``item_id, n_words`` for items shorter than a phrase, which are indistinguishable from ordinary prose."""
    items_df = _items(benchmark_df).select("item_id", size("words").alias("n_words"))
    return items_df.where(col("n_words") < matching.phrase_words)


def _build_finders(
    benchmark_df: DataFrame, matching: MatchingConfig
) -> Iterator[LeakFinder]:
    """Yield one finder per benchmark shard. Term statistics are global, so scores do not depend on sharding."""

    def hash_bigrams(words: pa.Array) -> list[pa.Array]:
        return _hashes_to_arrow(hash_shingles(_hashes_from_arrow(words), 2))

    all_items_df = materialize(_items(benchmark_df))
    searchable_size = when(size("words") >= matching.phrase_words, size("words"))
    n_total, n_items, n_words = all_items_df.agg(
        count("*"), count(searchable_size), coalesce(F.sum(searchable_size), lit(0))
    ).first()
    if n_total > n_items:
        log.warning(
            "%d benchmark items are too short to search for; unsearched_items lists them",
            n_total - n_items,
        )
    items_df = all_items_df.where(searchable_size.isNotNull())
    n_shards = -(-n_words // matching.max_index_words)
    for shard in range(n_shards):
        in_shard = pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard
        bigrams_df = add_computed_columns(
            items_df, col("words"), hash_bigrams, "pairs array<long>"
        )
        terms_df = bigrams_df.select(
            explode(array_distinct("pairs")).alias("term"), in_shard.alias("needed")
        )
        terms_df = terms_df.groupBy("term").agg(
            count("*").alias("items"), bool_or("needed").alias("needed")
        )
        term_stats = terms_df.where("needed").toArrow().sort_by("term")
        if len(term_stats):
            yield LeakFinder(
                items_df.where(in_shard).toArrow(),
                term_stats,
                n_items,
                n_words / n_items - 1,
                matching,
            )


def _annotate_leaks(
    docs_df: DataFrame, text: str, finder: Broadcast[LeakFinder], output_col: str
) -> DataFrame:
    return add_computed_columns(
        docs_df,
        sanitize_text(text),
        lambda texts: [finder.value.leaks(texts)],
        f"{output_col} {_LEAKS_TYPE}",
    )


def _add_hits(
    hits_df: DataFrame | None, docs_df: DataFrame, text: str, finder: LeakFinder
) -> DataFrame:
    """Append the hits for one benchmark shard, materializing only ``digest`` and ``found`` for contaminated texts."""
    broadcast_finder = share(docs_df.sparkSession, finder)
    annotated_df = _annotate_leaks(
        docs_df.select(sanitize_text(text).alias("text")),
        "text",
        broadcast_finder,
        "found",
    )
    new_hits_df = annotated_df.select(
        sha2("text", 256).alias("digest"), explode_outer("found").alias("found")
    ).dropna()
    hits_df = materialize(
        (
            new_hits_df.distinct()
            if hits_df is None
            else hits_df.union(new_hits_df.distinct())
        ),
        replacing=hits_df,
    )
    broadcast_finder.unpersist()
    return hits_df


def find_leaks(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Add ``contaminated`` and ``leaks`` columns, given a ``benchmark_df`` with ``item_id, question, answer``.

    ``leaks`` holds the best match for each leaked item (the first on ties), sorted by item ID. Each entry has the BM25
    ``score``, the matched fractions of the question and answer (null if that part is empty) and the ``longest_run`` of
    words. Texts are searched in full, but distant phrases are not combined. Null or empty texts have no leaks. Items
    are deduplicated, and a warning reports the number of :func:`unsearched_items`. Duplicate rows get the same result,
    existing columns with the output names are overwritten, and empty input gives empty output.
    """
    if not 2 <= matching.phrase_words <= matching.run_words <= matching.passage_words:
        raise ValueError(
            "A passage must be able to hold a run, a run a phrase, and a phrase two words."
        )
    hits_df = None
    last_finder = None
    leaks_col = unique_column_name(docs_df, "gathered")
    for finder in _build_finders(benchmark_df, matching):
        hits_df = last_finder and _add_hits(hits_df, docs_df, text, last_finder)
        last_finder = finder
    if last_finder:
        docs_df = _annotate_leaks(
            docs_df, text, share(docs_df.sparkSession, last_finder), leaks_col
        )
    else:
        docs_df = docs_df.withColumn(leaks_col, array().cast(_LEAKS_TYPE))
    if hits_df is not None:
        packed_df = docs_df.select(
            struct("*").alias("row"), sha2(sanitize_text(text), 256).alias("digest")
        )
        joined_df = join_lookup(
            packed_df,
            hits_df.groupBy("digest").agg(collect_list("found").alias("found")),
            ["digest"],
            "left",
        )
        merged_leaks = concat(
            col("row")[leaks_col], coalesce("found", array().cast(_LEAKS_TYPE))
        )
        docs_df = joined_df.select(
            col("row").withField(leaks_col, merged_leaks).alias("row")
        ).select("row.*")
    return docs_df.withColumns(
        {"contaminated": size(leaks_col) > 0, "leaks": sort_array(leaks_col)}
    ).drop(leaks_col)


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text: str = "text",
    matching: MatchingConfig = MatchingConfig(),
) -> DataFrame:
    """Return the uncontaminated rows with only their original columns."""
    annotated_df = find_leaks(
        docs_df.select(struct("*").alias("row")), benchmark_df, f"row.{text}", matching
    )
    return annotated_df.where("NOT contaminated").select("row.*")
