"""Detect possible duplicate registrations by exact and fuzzy name matching within a tournament."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, levenshtein, xxhash64

from wallchart.functions.names import name_key
from wallchart.operators.standings import records
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import get_shuffle_partitions
from wallchart.runtime.skew import join_lookup


def namesakes(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Find duplicate names in each tournament and count how many of their entries have no matches."""
    entries = (
        records(players, matches)
        .withColumn("name_key", name_key("player_name"))
        .where("name_key != ''")
    )
    return (
        entries.groupBy("tournament", "name_key")
        .agg(
            count("*").alias("entries"),
            F.min("player_id").alias("first_id"),
            F.max("player_id").alias("last_id"),
            expr("count_if(total_matches = 0)").alias("unplayed_entries"),
        )
        .where("entries > 1")
    )


def with_deletion_hashes(name_keys: DataFrame) -> DataFrame:
    """Explode each ``key`` by character position (``gap``), hashing the key without that character into ``rest``.

    Position 0 deletes nothing. Two distinct keys have edit distance 1 if and only if they share a ``rest`` at the
    same position (a substitution) or with one position equal to 0 (an insertion).
    """
    positions = name_keys.withColumn("gap", expr("explode(sequence(0, length(key)))"))
    variants = positions.withColumn(
        "rest", expr("xxhash64(concat(left(key, gap - 1), substring(key, gap + 1)))")
    )
    # Hint a sort-merge join: Spark's size estimate ignores the explode, so it might broadcast these rows.
    return variants.hint("merge")


def _filter_by_shared_affix(name_keys: DataFrame) -> DataFrame:
    """Keep keys that share a prefix or suffix with another key, since one edit preserves half of the shorter key."""
    affixes = name_keys.withColumn(
        "shorter", expr("stack(2, length(key), length(key) - 1)")
    ).selectExpr(
        "id",
        """stack(2, xxhash64(tournament, shorter, 'head', left(key, int(shorter DIV 2))),
                    xxhash64(tournament, shorter, 'tail', right(key, int((shorter + 1) DIV 2)))) AS half""",
    )
    shared_affixes = join_lookup(
        affixes,
        affixes.groupBy("half").count().where("count > 1"),
        ["half"],
        "left_semi",
    )
    return name_keys.join(shared_affixes, "id", "left_semi")


def similar_names(players: DataFrame) -> DataFrame:
    """Find pairs of names in the same tournament with a Levenshtein distance of 1.

    Candidates come from a join on single-character deletion hashes, so only names that belong in the result are
    compared, regardless of tournament size.
    """
    name_keys = players.select("tournament", "id", name_key("name").alias("key")).where(
        "key != ''"
    )
    distinct_keys = materialize(
        name_keys.groupBy("tournament", "key").agg(F.min("id").alias("id"))
    )
    filtered_keys = _filter_by_shared_affix(distinct_keys).select(
        *distinct_keys.columns
    )
    candidate_keys = materialize(
        filtered_keys.repartition(get_shuffle_partitions(players.sparkSession), "id")
    )
    variants = with_deletion_hashes(candidate_keys).select(
        "id", "gap", xxhash64("tournament", "rest").alias("rest")
    )
    probes = variants.where("gap > 0").selectExpr(
        "id AS other_id", "rest", "explode(array(gap, 0)) AS gap"
    )
    candidate_pairs = (
        variants.join(probes, ["rest", "gap"])
        .where("id != other_id")
        .selectExpr("least(id, other_id) AS id1", "greatest(id, other_id) AS id2")
        .distinct()
    )
    key_pairs = candidate_pairs.join(
        candidate_keys.toDF("tournament", "key1", "id1"), "id1"
    ).join(candidate_keys.toDF("tournament", "key2", "id2"), ["tournament", "id2"])
    return key_pairs.where(levenshtein("key1", "key2", 1) == 1).select(
        "tournament", "id1", "id2", "key1", "key2"
    )
