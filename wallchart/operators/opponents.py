"""Opponent lists and head-to-head records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, expr, max_by

from wallchart.functions.outcomes import unordered_pair
from wallchart.operators.seats import ENTRY_KEYS, select_entrants, seats
from wallchart.runtime.skew import (
    join_lookup,
    collect_ordered_lists,
    aggregate_within_groups,
)


def played_opponents(
    entries: DataFrame, matches: DataFrame, narrow: bool = False
) -> DataFrame:
    """Add an ``opponents`` column to a DataFrame of ``tournament, player_id`` keys, registered or not.

    The array holds the distinct opponents in ascending order, then one null if the player has had a bye. It is empty
    for a player without matches and null if either key column is null. ``narrow`` pre-filters the match log to the
    given keys, which is faster when there are few of them.
    """
    all_seats = seats(matches)
    selected_seats = (
        join_lookup(all_seats, entries.select(*ENTRY_KEYS), ENTRY_KEYS, "left_semi")
        if narrow
        else all_seats
    )
    pairs = selected_seats.select(*ENTRY_KEYS, "opponent").distinct()
    opponent_lists = collect_ordered_lists(
        pairs, ENTRY_KEYS, "opponent", "opponent", "opponents", sized_like=all_seats
    )
    byes_last = expr("""
        CASE WHEN tournament IS NULL OR player_id IS NULL THEN NULL
             WHEN opponents IS NULL THEN array()
             WHEN opponents[0] IS NULL THEN array_append(slice(opponents, 2, size(opponents)), NULL)
             ELSE opponents END""")
    return entries.join(opponent_lists, ENTRY_KEYS, "left").withColumn(
        "opponents", byes_last
    )


def opponent_pairs(matches: DataFrame) -> DataFrame:
    """Return distinct ``tournament, player_id, opponent`` rows; a player's byes collapse into one null opponent.

    Each seat is scanned separately so that player filters can be pushed down to the file scan.
    """
    player1_seats = matches.selectExpr(
        "tournament", "player1 AS player_id", "player2 AS opponent"
    )
    all_seats = player1_seats.union(
        matches.where("player2 IS NOT NULL").select("tournament", "player2", "player1")
    )
    return aggregate_within_groups(
        all_seats, ["tournament"], lambda df: df.distinct(), sized_like=matches
    )


def build_opponent_lists(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Build opponent arrays for all players who are registered or have a match, allowing predicate pushdown."""
    registered = select_entrants(players).selectExpr(
        *ENTRY_KEYS, "NULL AS opponent", "false AS bye"
    )
    pairs = registered.union(
        opponent_pairs(matches).selectExpr(*ENTRY_KEYS, "opponent", "opponent IS NULL")
    )
    sorted_opponents = "sort_array(collect_set(opponent))"
    byes_last = expr(
        f"if(bool_or(bye), array_append({sorted_opponents}, NULL), {sorted_opponents})"
    )
    return pairs.groupBy(*ENTRY_KEYS).agg(byes_last.alias("opponents"))


def format_opponents(col_name: str = "opponents") -> Column:
    """Format an opponent array as a comma-separated string, such as ``3,17,bye``."""
    return array_join(col(col_name).cast("array<string>"), ",", "bye")


def head_to_head(matches: DataFrame) -> DataFrame:
    """Return the head-to-head record and latest winner for each pair of opponents in a tournament."""
    meetings = matches.where("player2 IS NOT NULL").select(
        "id", "tournament", "winner", *unordered_pair()
    )
    return meetings.groupBy("tournament", "low_id", "high_id").agg(
        count("*").alias("meetings"),
        expr("count_if(winner = low_id)").alias("low_wins"),
        expr("count_if(winner = high_id AND winner != low_id)").alias("high_wins"),
        expr("count_if(winner IS NULL)").alias("draws"),
        expr("count_if(winner NOT IN (low_id, high_id))").alias("uncredited"),
        max_by("winner", "id").alias("last_winner"),
        F.max("id").alias("last_meeting"),
    )
