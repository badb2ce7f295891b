"""Collocations: frequent phrases, ranked by the ratio of observed to expected co-occurrence of their two parts."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from wallchart.llm.columns import sanitize_text
from wallchart.llm.phrases.flow import count_phrases
from wallchart.llm.phrases.graph import build_graph
from wallchart.runtime.scratch import frees_scratch
from wallchart.runtime.skew import join_lookup

# Number of hash buckets per language at each stage of the top-k ranking.
_SAMPLING_DIVISORS = (1 << 16, 1 << 8, 1)


@dataclass(frozen=True)
class MiningConfig:
    """Settings for collocation mining.

    Candidates have two to ``longest`` words and at least ``min_count`` occurrences; the best ``top`` are kept per
    language. A candidate is dropped as a fragment if a longer one contains it and has at least ``fragment_percent``
    percent of its count.
    """

    longest: int = 5
    min_count: int = 100
    fragment_percent: int = 100
    top: int = 2000


def association_score(
    joint: Column, total: Column, left: Column, right: Column
) -> Column:
    """Compute ``floor(1000 * joint * total / (left * right))`` exactly, even when the products exceed 64 bits."""
    joint, total, left, right = (
        count.cast("decimal(19, 0)") for count in (joint, total, left, right)
    )
    return call_function("div", joint * total * 1000, left * right)


def _drop_fragments(counts: DataFrame, fragment_percent: int) -> DataFrame:
    """Drop fragments of longer phrases. Checking one-word extensions suffices, as longer ones are no more frequent."""
    subphrase_expr = "stack(2, substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)) AS phrase"
    extension_counts = counts.where("length > 2").selectExpr(
        "lang", subphrase_expr, "count"
    )
    max_extension_counts = extension_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("held")
    )
    candidates = counts.where("length > 1").join(
        max_extension_counts, ["lang", "phrase"], "left"
    )
    return candidates.where(
        isnull("held") | (100 * col("held") < fragment_percent * col("count"))
    )


def _find_weakest_splits(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """Return ``lang, phrase, a`` with the ``l, r, n, score`` of each phrase's lowest-scoring split."""
    splits = phrases.selectExpr(
        "lang",
        "phrase",
        "length",
        "count AS a",
        "explode(sequence(1, length - 1)) AS cut",
    )
    part_exprs = {
        "l": "substring_index(phrase, ' ', cut)",
        "r": "substring_index(phrase, ' ', cut - length)",
    }
    for name, part_expr in part_exprs.items():
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
        splits = join_lookup(
            splits.withColumn("part", expr(part_expr)), part_counts, ["lang", "part"]
        )
    splits = join_lookup(
        splits, counts.where("length = 0").selectExpr("lang", "count AS n"), ["lang"]
    )
    scored = splits.withColumn("score", association_score(*map(col, "anlr")))
    weakest = scored.groupBy("lang", "phrase", "a", "n").agg(
        F.min(struct("score", "cut", "l", "r")).alias("at")
    )
    return weakest.select("lang", "phrase", "a", "at.l", "at.r", "n", "at.score")


def _best(scored: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` phrases per language. Hash buckets are ranked first, so no task sorts a whole language."""
    for n_buckets in _SAMPLING_DIVISORS:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        scored = scored.withColumn("rank", rank).where(col("rank") <= top_k)
    return scored.select(
        "lang", col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score"
    )


@frees_scratch
def mine_collocations(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    mining: MiningConfig = MiningConfig(),
) -> DataFrame:
    """Return each language's top collocations as ``lang, rank, phrase, a, l, r, n, score``, using exact counts.

    Text is ASCII-lowercased and split on spaces and tabs. Phrases never span ``.,;:!?`` or a line break. ``a`` is the
    phrase count, including overlaps, and ``n`` is the language's total word count. Each phrase is scored by its
    lowest-scoring split, with ties going to the earliest: ``l`` and ``r`` are the counts of the two parts, and
    ``score`` is ``1000 * a * n / (l * r)``, rounded down. Phrases are ranked by ``score`` descending, then ``a``
    descending, then byte order.

    Null texts are treated as empty and null languages as ``und``. Texts are never truncated, and duplicate rows are
    counted each time. Other columns are ignored, regardless of their names. The result is empty if the input is empty
    or no phrase is frequent enough.
    """
    if not 2 <= mining.longest < 256 or mining.min_count < 1:
        raise ValueError("A phrase has 2 to 255 words and occurs at least once.")
    language = when(isnull(lang), "und").otherwise(sanitize_text(lang))
    texts = docs.select(language.alias("lang"), sanitize_text(text).alias("text"))
    counts = count_phrases(
        build_graph(texts, mining.longest), mining.longest, mining.min_count
    )
    return _best(
        _find_weakest_splits(_drop_fragments(counts, mining.fragment_percent), counts),
        mining.top,
    )
