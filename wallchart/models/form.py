"""Performance statistics for each tournament entry and for other entries with the same player name."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from wallchart.functions.names import person_key
from wallchart.operators.seats import ENTRY_KEYS, select_entrants, explode_game_sides
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup

# Smoothing prior: the number of drawn games added to a player's record so that small samples carry less weight.
PRIOR_GAMES = 6


def compute_entry_form(players: DataFrame, games: DataFrame) -> DataFrame:
    """Return each entry's person ``key``, number of ``games`` and ``margin`` (wins minus losses)."""
    by_player = explode_game_sides(games).groupBy("player_id")
    totals = by_player.agg(
        count("*").alias("games"), expr("sum(2 * score - 1) AS margin")
    )
    entries = select_entrants(players).select(
        *ENTRY_KEYS, person_key("player_name").alias("key")
    )
    return materialize(
        entries.join(totals, "player_id", "left").fillna(0, ["games", "margin"])
    )


def compute_career_form(players: DataFrame, games: DataFrame) -> DataFrame:
    """Extend :func:`compute_entry_form` with ``career_games`` and ``career_margin`` over other entries with the same key."""
    entries = compute_entry_form(players, games)
    career_totals = entries.groupBy("key").agg(
        F.sum("games").alias("all_games"), F.sum("margin").alias("all_margin")
    )
    return join_lookup(entries, career_totals, ["key"], "left").selectExpr(
        *entries.columns,
        "coalesce(all_games - games, 0) AS career_games",
        "coalesce(all_margin - margin, 0) AS career_margin",
    )
