"""Corpus pipeline from raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the full output of the previous one. All stages except the last preserve the input columns, so
extra columns pass through regardless of their names. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from wallchart.llm.columns import unique_column_name
from wallchart.llm.duplicates.near_duplicates import drop_near_duplicates
from wallchart.llm.leaks.decontamination import drop_contaminated, split_items
from wallchart.llm.pii.detector import default_detector, redact_personal_data
from wallchart.llm.quality.rules import filter_by_quality
from wallchart.llm.queries import PIECE_MODEL, read, tokenizer_path
from wallchart.llm.tokens.pieces import encode_pieces
from wallchart.runtime.scratch import materialize

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return filter_by_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id. Rows without id or words stay."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null and empty texts are kept."""
    return drop_contaminated(docs, split_items(read(spark, sf_dir, "benchmark")))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by markers, and keep any ``n_chars`` the length of the text. No row is dropped."""
    redacted = redact_personal_data(docs, default_detector())
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ``ids``, byte offsets ``starts`` and ``ends``, ``n_tokens``, and a ``lossless`` round-trip flag.

    Existing columns with these five names are overwritten. Null or empty text produces no tokens.
    """
    temp_col = unique_column_name(docs, "their_decoded")
    encoded = encode_pieces(
        docs.withColumnRenamed("decoded", temp_col),
        tokenizer_path(PIECE_MODEL),
        decoded=True,
    )
    metrics = {
        "n_tokens": size("ids").cast("long"),
        "lossless": col("decoded") == coalesce("text", lit("")),
    }
    return (
        encoded.withColumns(metrics)
        .drop("decoded")
        .withColumnRenamed(temp_col, "decoded")
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", redact),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet for the next."""
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), replacing=docs)
    return docs
