"""Queries that run each corpus operator with production settings on a full table from a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    try_element_at,
)

from wallchart.llm.columns import sanitize_text
from wallchart.llm.duplicates.exact import exact_duplicate_groups
from wallchart.llm.duplicates.near_duplicates import near_duplicate_groups
from wallchart.llm.language import identify_language, train_language_model
from wallchart.llm.leaks.decontamination import find_leaks, split_items
from wallchart.llm.pages.main_text import extract_main_text
from wallchart.llm.perplexity.counting import train_kneser_ney
from wallchart.llm.perplexity.scoring import score_texts
from wallchart.llm.phrases.collocations import mine_collocations
from wallchart.llm.pii.detector import default_detector, find_personal_data
from wallchart.llm.pii.spans import CERTAIN_KINDS
from wallchart.llm.quality.rules import score_quality
from wallchart.llm.quality.signals import with_signals
from wallchart.llm.sharding import assign_shards, compute_placement, build_uniform_tree
from wallchart.llm.tokens.counts import count_tokens
from wallchart.llm.tokens.pieces import encode_pieces
from wallchart.sources.tables import table_path

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_VOCABULARY = "byte_bpe_50k.json"
CONTEXT_LENGTH = 512
NGRAM_ORDER = 2
SHARDS = 16


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(table_path(sf_dir, table))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _format_spans(spans: Column) -> Column:
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, listing the matched items and their overlap."""
    flagged = find_leaks(
        read(spark, sf_dir, "documents"), split_items(read(spark, sf_dir, "benchmark"))
    )
    return flagged.select(
        "doc_id", "contaminated", size("leaks").cast("long").alias("n_leaks"), "leaks"
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, plus per-kind counts and a hash of ``certain`` spans."""
    annotated = find_personal_data(read(spark, sf_dir, "documents"), default_detector())
    certain_spans = F.filter("spans", lambda span: span.certain)

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return annotated.select(
        "doc_id",
        *map(count_spans, CERTAIN_KINDS),
        sha2(_format_spans(certain_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's group of near duplicates, named by its smallest id, and whether it is the one kept."""
    return near_duplicate_groups(read(spark, sf_dir, "documents"))


def document_perplexities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Kneser-Ney model and a unigram baseline (``base_score``).

    One seventh of the documents are ``held_out`` from training to evaluate the model on unseen text.
    """
    docs = read(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(2, 7).alias("held_out")
    )
    model = train_kneser_ney(docs.where("NOT held_out"), NGRAM_ORDER)
    return score_texts(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A quarter are ``held_out`` from training to measure accuracy."""
    docs = read(spark, sf_dir, "documents").withColumn("held_out", _in_fold(2, 4))
    predictions = identify_language(
        docs, train_language_model(docs.where("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic signal counts, filter result, quality score and failed rules."""
    scored = score_quality(
        with_signals(read(spark, sf_dir, "documents").select("doc_id", "text")).drop(
            "text"
        )
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored.select(
        "doc_id", *count_cols, "base_failed", "kept", "quality", "objections"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, with hashes of the token ids and the decoded text."""
    encoded = encode_pieces(
        read(spark, sf_dir, "documents"), tokenizer_path(PIECE_MODEL), decoded=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        coalesce(try_element_at("ends", lit(-1)), lit(0))
        .cast("long")
        .alias("bytes_spanned"),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's size in bytes and byte-level BPE tokens, and whether it exceeds the context length."""
    counted = count_tokens(
        read(spark, sf_dir, "documents"), tokenizer_path(BYTE_VOCABULARY)
    )
    return counted.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_LENGTH).alias("over_limit"),
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's shard and slot among 16 shards, and its shard after adding a 17th in a new region.

    ``size`` is the UTF-8 byte length plus one separator byte. ``law`` records that placement depends only on the key.
    """
    docs = read(spark, sf_dir, "documents").select(
        "doc_id",
        (octet_length(sanitize_text("text")).cast("long") + 1).alias("size"),
        crc32(sanitize_text("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    rebalanced_shard = compute_placement(col("doc_id"), build_uniform_tree(SHARDS + 1))[
        "shard"
    ]
    sharded = assign_shards(docs, build_uniform_tree(SHARDS))
    return sharded.select(
        *docs.columns,
        "shard",
        "slot",
        rebalanced_shard.alias("grown_shard"),
        "region",
        "rack",
    )


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 2,000 phrases per language by association strength, with a minimum frequency of 100."""
    return mine_collocations(read(spark, sf_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents)
SELECT doc_id, first(doc_id) OVER (PARTITION BY text_sha256 ORDER BY n_chars DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests"""


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document kept from that group."""
    return exact_duplicate_groups(read(spark, sf_dir, "documents"))
