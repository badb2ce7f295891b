"""Text statistics used by the quality rules, computed in one Spark expression per document with no shuffle."""

from collections.abc import Callable
from string import ascii_lowercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_replace,
    right,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from wallchart.llm.columns import sanitize_text, with_struct_fields

# Enumerate character classes: Java matches listed characters with a table lookup, while ranges need a chain of calls.
_WHITESPACE_CHARS = r"\x20\x09\x0A\x0B\x0C\x0D"
_BLANK = f"[{_WHITESPACE_CHARS}]"
_SOLID = f"[^{_WHITESPACE_CHARS}]"
_SYMBOL_ONLY_WORD = rf"{_BLANK}(?![{ascii_lowercase}])[^{_WHITESPACE_CHARS}\p{{L}}\p{{N}}]++(?!{_SOLID})"
_SENTENCE_TERMINATORS = ".!?。！？।؟"
_REPEAT_NGRAM_SIZE = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate trigrams, which are found by sorting the trigram hashes."""

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        starts = F.filter(sorted_ngrams, is_duplicate)["start"]
        spans = transform(
            starts,
            lambda start: array(
                *[start + offset for offset in range(_REPEAT_NGRAM_SIZE)]
            ),
        )
        return size(array_distinct(flatten(spans)))

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes,
            lambda value, start: struct(value.alias("hash"), start.alias("start")),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates, _let(sort_array(ngrams), count_covered_words)
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - _REPEAT_NGRAM_SIZE)
    hashes = transform(
        starts,
        lambda start: xxhash64(
            *[words[start + offset] for offset in range(_REPEAT_NGRAM_SIZE)]
        ),
    )
    return when(
        size(words) > _REPEAT_NGRAM_SIZE, _let(hashes, count_from_hashes)
    ).otherwise(0)


def _keep_characters(char_class: str, text: Column) -> Column:
    """Remove all characters outside ``char_class``. The result's length counts matches without building an array."""
    return regexp_replace(text, f"[^{char_class}]+", "")


def _compute_signal_counts(
    text: Column,
    words: Column,
    lines: Column,
    non_lowercase: Column,
    punctuation: Column,
) -> Column:
    """Build the signal struct. ``non_lowercase`` is the text minus lowercase and whitespace, so rescans are cheap."""

    def ends_sentence(line: Column) -> Column:
        return right(rtrim(line), lit(3)).rlike(f"[{_SENTENCE_TERMINATORS}]")

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": length(_keep_characters("#*$%&|<>", punctuation)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_finished_lines": size(F.filter(lines, ends_sentence)),
        "n_bare_marks": regexp_count(text, lit(_SYMBOL_ONLY_WORD)),
        "n_punctuation": length(punctuation),
        "n_sentence_ends": length(_keep_characters(_SENTENCE_TERMINATORS, punctuation)),
        "n_capitals": length(_keep_characters(r"\p{Lu}", non_lowercase)),
        "n_digits": length(_keep_characters(r"\p{Nd}", non_lowercase)),
    }
    return struct(*[value.cast("long").alias(name) for name, value in counts.items()])


def with_signals(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add signal counts over the full text. Words are split on ASCII whitespace. Null or empty text gives all zeros.

    - ``n_words`` and ``word_chars``: the word count and the total number of code points in those words.
    - ``n_lines``: non-blank lines. Of these, ``n_dup_lines`` repeat an earlier one; ``n_finished_lines`` end a sentence.
    - ``n_repeat_words``: words covered by a duplicate trigram, including its first occurrence.
    - ``n_bare_marks``: words with no letters or digits, excluding the first word.
    - Characters: ``n_symbols`` (``#*$%&|<>``), ``n_punctuation``, ``n_sentence_ends``, ``n_capitals``, ``n_digits``.
    """
    sanitized = sanitize_text(text)
    text_parts = struct(
        sanitized.alias("text"),
        array_remove(split(sanitized, _BLANK), "").alias("words"),
        F.filter(split(sanitized, "\n"), lambda line: line.rlike(_SOLID)).alias(
            "lines"
        ),
        regexp_replace(
            regexp_replace(sanitized, f"[{ascii_lowercase}{_WHITESPACE_CHARS}]+", ""),
            r"\p{Ll}+",
            "",
        ).alias("marks"),
    )

    def compute_signals(parts: Column) -> Column:
        fields = [parts[name] for name in ("text", "words", "lines", "marks")]
        return _let(
            _keep_characters(r"\p{P}\p{S}", parts["marks"]),
            lambda punctuation: _compute_signal_counts(*fields, punctuation),
        )

    return with_struct_fields(docs, _let(text_parts, compute_signals))
