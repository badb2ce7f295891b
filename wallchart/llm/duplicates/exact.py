"""Exact deduplication of texts that are identical after removing all ASCII whitespace.

A two-pass Bloom filter selects the rows whose SHA-256 may be duplicated. Only those are shuffled, after map-side
aggregation reduces each task's copies of a text to one. All other rows bypass the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    min_by,
    regexp_replace,
    sha2,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from wallchart.llm.columns import sanitize_text
from wallchart.llm.duplicates.bloom import BloomFilterConfig, split_duplicate_candidates
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup


def _digest(text: str) -> Column:
    return unhex(
        sha2(regexp_replace(sanitize_text(text), r"[\x20\x09-\x0D]+", ""), 256)
    ).alias("digest")


def _dedup_priority(key: str, text: str) -> Column:
    """Build the sort key that ranks duplicates; the row with the lowest value is kept."""
    doc_id = col(key).cast("long")
    return struct(
        (-length(sanitize_text(text))).alias("shortness"),
        doc_id.isNull().alias("nameless"),
        doc_id.alias("id"),
    )


def exact_duplicate_groups(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Return only the integer ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each input row.

    In each group, the text with the most code points is ``kept``, with ties broken by the smallest key (nulls last).
    ``text_sha256`` is the digest of the full text with whitespace removed, so null, empty and blank texts all match.
    Identical rows each count towards ``group_size`` and get the same ``kept`` value. Other columns are ignored
    regardless of their names, and empty input produces empty output.
    """
    digests_df = materialize(
        docs.select(_digest(text), _dedup_priority(key, text).alias("claim"))
    )
    unique_df, candidates_df = split_duplicate_candidates(digests_df, "digest", size)
    groups_df = candidates_df.groupBy("digest").agg(
        F.min("claim").alias("best"), count("*").alias("group_size")
    )
    singletons_df = unique_df.withColumns(
        {"best": col("claim"), "group_size": lit(1).cast("long")}
    )
    return singletons_df.unionByName(
        join_lookup(candidates_df, groups_df, ["digest"])
    ).select(
        col("claim.id").alias(key),
        col("best.id").alias("keep_id"),
        "group_size",
        (col("claim") == col("best")).alias("kept"),
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    size: BloomFilterConfig = BloomFilterConfig(),
) -> DataFrame:
    """Return exactly one row per :func:`exact_duplicate_groups` group, with only the input columns.

    Ties on length and key are broken by a hash of the whole row. ``docs`` is re-read on each pass rather than
    materialized, so it must be deterministic.
    """
    packed_df = docs.select(
        _digest(text),
        _dedup_priority(key, text).alias("claim"),
        struct("*").alias("row"),
    )
    unique_df, candidates_df = split_duplicate_candidates(
        packed_df, "digest", size, heavy=True
    )
    best_row = min_by("row", struct("claim", xxhash64(to_json("row")))).alias("row")
    return unique_df.select("row.*").union(
        candidates_df.groupBy("digest").agg(best_row).select("row.*")
    )
