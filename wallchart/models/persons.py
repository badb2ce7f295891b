"""Entity resolution for tournament entries that have no shared person id.

1. Names are normalized to a key that ignores case, accents, punctuation and "Last, First" order.
2. A key is merged into a more frequent key one typo away, unless their results differ significantly. The shorter the
   name, the rarer the typo must be relative to the other spelling.
3. A name is split into several people if its results vary across entries by more than chance allows, or if it
   *clashes*, i.e. has multiple active entries in one tournament. Its entries are then assigned by playing strength. If
   clashing names overall have similar variance to other names, a single clash is treated as a duplicate registration.

Entries with a placeholder name such as "Guest" are never linked.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    levenshtein,
    lit,
    ln,
    struct,
)

from wallchart.models.form import PRIOR_GAMES, compute_entry_form
from wallchart.operators.names import with_deletion_hashes
from wallchart.operators.seats import ENTRY_KEYS, games
from wallchart.runtime.scratch import frees_scratch, materialize
from wallchart.runtime.skew import (
    group_size,
    join_lookup,
    add_window_measures,
    group_row_number,
    running_max,
)

# At this length, names that differ in one letter are as likely to be one person as two.
_NEUTRAL_NAME_LENGTH = 8
# One typo accounts for up to about this fraction of a person's entries; each further use is evidence of a distinct name.
_TYPO_RATE = 0.1
# How many standard errors apart two records must be to belong to different people.
_DISTINCT_PERSON_THRESHOLD = 3.5
# Two people sharing a name have about 1.5 times the variance of one person; this threshold is the midpoint.
_NAMESAKE_VARIANCE_RATIO = 1.25


def _form_aggregates() -> list[Column]:
    return [F.sum("games").alias("games"), F.sum("margin").alias("margin")]


def _typo_log_odds(
    frequency: Column, candidate_frequency: Column, name_length: Column
) -> Column:
    """Estimate the log odds that a spelling is a typo of a candidate, from its relative frequency and its length."""
    frequency_penalty = greatest(
        frequency - _TYPO_RATE * (frequency + candidate_frequency), lit(0)
    )
    return (
        ln(candidate_frequency / frequency)
        + 4 * ln(name_length / _NEUTRAL_NAME_LENGTH)
        - frequency_penalty
    )


def _find_spelling_corrections(entries: DataFrame) -> DataFrame:
    """Return ``key, corrected`` for misspelt keys. Only the most frequent spelling per deletion hash is a candidate."""
    spellings = materialize(
        entries.where("key IS NOT NULL")
        .groupBy("key")
        .agg(
            count("*").alias("uses"),
            F.min("player_id").alias("id"),
            *_form_aggregates(),
        )
    )
    variants = with_deletion_hashes(spellings).selectExpr(
        "id", "uses", "length(key) AS size", "rest"
    )
    priority = struct("uses", "id")
    # Spellings that share a hash differ by one character, so the alphabet size bounds each window partition,
    # however common the name.
    candidates = materialize(
        variants.repartition("rest")
        .withColumn("best", F.max(priority).over(Window.partitionBy("rest")))
        .where(col("best") > priority)
        .where(_typo_log_odds(col("uses"), col("best.uses"), col("size")) > 0)
        .groupBy("id")
        .agg(F.max("best")["id"].alias("target"))
    )
    # Exclude chained corrections, which could transitively link two distinct names.
    direct_corrections = candidates.join(
        candidates.selectExpr("id AS target"), "target", "left_anti"
    )
    spelling_stats = spellings.selectExpr(
        "id", "key", "margin / (games + 1) AS mean", "1 / (games + 1) AS variance"
    )
    return (
        spelling_stats.join(direct_corrections, "id")
        .join(
            spelling_stats.toDF(
                "target", "corrected", "target_mean", "target_variance"
            ),
            "target",
        )
        .where(
            expr("abs(mean - target_mean) / sqrt(variance + target_variance)")
            < _DISTINCT_PERSON_THRESHOLD
        )
        .where(levenshtein("key", "corrected", 2) > 0)
        .select("key", "corrected")
    )


def _compute_pooled_variance(key_stats: DataFrame) -> float:
    """Return the pooled variance of a game result around each name's mean, or 1 (a coin toss) if there is no data."""
    return key_stats.selectExpr(
        "coalesce((sum(scatter) + 1) / (sum(df) + 1), 1)"
    ).first()[0]


def _estimate_people_per_key(entries: DataFrame) -> DataFrame:
    """Return ``key, people`` for the keys inferred to be shared by more than one person."""
    active_entries = entries.where("games > 0 AND key IS NOT NULL")
    by_tournament = active_entries.groupBy("key", "tournament").agg(
        count("*").alias("entries"),
        expr("sum(margin * margin / games) AS squares"),
        *_form_aggregates(),
    )
    key_stats = by_tournament.groupBy("key").agg(
        expr("greatest(max(entries), 2) AS people"),
        expr("count_if(entries > 1) AS clashes"),
        expr("sum(squares) - pow(sum(margin), 2) / sum(games) AS scatter"),
        expr("sum(entries) - 1 AS df"),
    )
    key_stats = materialize(key_stats.where("df > 0"))
    baseline_variance, clash_variance = (
        _compute_pooled_variance(key_stats.where(col("clashes") == clashes))
        for clashes in (0, 1)
    )
    max_clashes = (
        0 if clash_variance > _NAMESAKE_VARIANCE_RATIO * baseline_variance else 1
    )
    # One person's scaled sum of squared deviations is chi-squared, so its cube root is approximately normal
    # (Wilson and Hilferty, 1931).
    z_score = expr(
        f"(cbrt(scatter / df / {baseline_variance}) - 1 + 2 / (9 * df)) / sqrt(2 / (9 * df))"
    )
    return key_stats.where(
        (col("clashes") > max_clashes) | (z_score > _DISTINCT_PERSON_THRESHOLD)
    ).select("key", "people")


def _split_by_strength(namesake_entries: DataFrame) -> DataFrame:
    """Split a shared name's entries into equal-sized strength buckets and return ``player_id, bearer``.

    ``bearer`` is the bucket number. Two entries that played in the same tournament never share a bucket.
    """
    sort_keys = ["strength", "player_id"]
    rated = namesake_entries.selectExpr(
        "*", f"margin / (games + {PRIOR_GAMES}) AS strength", "games > 0 AS played"
    )
    bucketed = add_window_measures(
        rated, ["key"], sort_keys, place=group_row_number(), entries=group_size()
    )
    bucketed = bucketed.withColumn(
        "band", expr("ceil(people * (place - 0.5D) / entries)")
    )
    partition_keys = ["key", "tournament", "played"]
    ranked = add_window_measures(
        bucketed,
        partition_keys,
        sort_keys,
        sized_like=rated,
        place=group_row_number(),
        entries=group_size(),
    )
    with_offsets = add_window_measures(
        ranked,
        partition_keys,
        sort_keys,
        sized_like=rated,
        lift=running_max(expr("band - place")),
    )
    return with_offsets.selectExpr(
        "player_id", "if(played, place + least(lift, people - entries), band) AS bearer"
    )


@frees_scratch
def link_persons(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each entry's ``person_id`` (the person's lowest player id), ``person_name``, ``entries`` and ``linked_by``.

    ``linked_by`` is 'name', 'typo', 'strength' where namesakes had to be disambiguated, or 'none' for a single entry.
    """
    entries = compute_entry_form(players, games(players, matches))
    entries = materialize(
        entries.join(_find_spelling_corrections(entries), "key", "left").selectExpr(
            *ENTRY_KEYS,
            "games",
            "margin",
            "coalesce(corrected, key) AS key",
            "corrected IS NOT NULL AS misspelt",
        )
    )
    assignments = _split_by_strength(
        materialize(join_lookup(entries, _estimate_people_per_key(entries), ["key"]))
    )
    members = materialize(
        entries.join(assignments, "player_id", "left").fillna(0, "bearer")
    )
    persons = members.groupBy("key", "bearer").agg(
        F.min("player_id").alias("first_id"), count("*").alias("size")
    )
    linked_by = """CASE WHEN coalesce(size, 1) = 1 THEN 'none' WHEN bearer > 0 THEN 'strength'
                        WHEN misspelt THEN 'typo' ELSE 'name' END AS linked_by"""
    return join_lookup(members, persons, ["key", "bearer"], "left").selectExpr(
        *ENTRY_KEYS,
        "coalesce(first_id, player_id) AS person_id",
        "key AS person_name",
        "coalesce(size, 1) AS entries",
        linked_by,
    )


def linkage_accuracy(linked: DataFrame, memberships: DataFrame) -> DataFrame:
    """Evaluate linkage methods against ``memberships`` (``player_id, member_id``), the ground truth for some entries.

    ``linked`` has ``method, player_id, person``. Returns the predicted, actual and true positive pair counts per method
    over the labelled entries, with ``precision`` and ``recall``. Pairs are counted from group sizes, never enumerated.
    """
    group_keys_expr = "stack(3, 'linked', person, NULL, 'true', NULL, member_id, 'right', person, member_id) AS (kind, who, card)"
    group_sizes = (
        linked.join(memberships, "player_id")
        .selectExpr("method", group_keys_expr)
        .groupBy("method", "kind", "who", "card")
        .count()
    )
    pair_count_template = (
        "sum(if(kind = '{0}', count * (count - 1) DIV 2, 0)) AS {0}_pairs"
    )
    totals = group_sizes.groupBy("method").agg(
        *[
            expr(pair_count_template.format(kind))
            for kind in ("linked", "true", "right")
        ]
    )
    metric_exprs = (
        "try_divide(right_pairs, linked_pairs) AS precision",
        "try_divide(right_pairs, true_pairs) AS recall",
    )
    return totals.selectExpr("*", *metric_exprs)
