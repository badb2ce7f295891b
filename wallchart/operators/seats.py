"""Per-player views of the match log.

Unpivoting a match into one row per seat replaces an OR join condition with a plain equi-join key. An operator's
``scope`` argument lists extra key columns that distinguish independent stores, such as ``site_id``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wallchart.functions.outcomes import unordered_pair
from wallchart.runtime.skew import join_lookup

ENTRY_KEYS = ["tournament", "player_id"]


def select_entrants(players: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the players as ``tournament, player_id, player_name``."""
    return players.selectExpr(
        *scope, "tournament", "id AS player_id", "name AS player_name"
    )


def seats(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per occupied seat: ``tournament, match_id, winner, player_id, opponent, won``.

    ``opponent`` is null for a bye.
    """
    stack_expr = "stack(2, player1, player2, nullif(player2, player1), player1) AS (player_id, opponent)"
    return (
        matches.selectExpr(*scope, "tournament", "id AS match_id", "winner", stack_expr)
        .where("player_id IS NOT NULL")
        .withColumn("won", expr("winner <=> player_id"))
    )


def filter_to_entrants(
    df: DataFrame, players: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Keep the rows whose ``player_id`` is registered in their ``tournament``; other matches never count."""
    return df.join(select_entrants(players, scope), [*scope, *ENTRY_KEYS], "left_semi")


def opponent_links(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return distinct ``tournament, player_id, opponent`` rows, excluding byes."""
    pairs = (
        matches.where("player2 IS NOT NULL")
        .select(*scope, "tournament", *unordered_pair())
        .distinct()
    )
    stack_expr = "stack(2, low_id, high_id, nullif(high_id, low_id), low_id) AS (player_id, opponent)"
    return pairs.selectExpr(*scope, "tournament", stack_expr).where(
        "player_id IS NOT NULL"
    )


def score_matches(matches: DataFrame) -> DataFrame:
    """Return two-player matches that were drawn or won by either player, with player 1's ``score``: 1, 0.5 or 0."""
    score_expr = (
        "CASE winner WHEN player1 THEN 1D WHEN player2 THEN 0D ELSE 0.5D END AS score"
    )
    valid_matches = matches.where(
        "player1 != player2 AND (winner IS NULL OR winner IN (player1, player2))"
    )
    return valid_matches.selectExpr(
        "tournament", "id AS match_id", "player1", "player2", score_expr
    )


def filter_entrant_matches(matches: DataFrame, entries: DataFrame) -> DataFrame:
    """Keep the matches whose two players are both among the ``entries`` of the match's tournament."""
    for player_col in ("player1", "player2"):
        entrant_keys = entries.selectExpr("tournament", f"player_id AS {player_col}")
        matches = join_lookup(
            matches, entrant_keys, ["tournament", player_col], "left_semi"
        )
    return matches


def games(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the matches usable for rating players: scored matches between two entrants of the tournament."""
    return filter_entrant_matches(score_matches(matches), select_entrants(players))


def explode_game_sides(scored_games: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot games to one row per player: ``tournament, match_id, player_id, opponent, score`` and ``extra_cols``."""
    stack_expr = "stack(2, player1, player2, score, player2, player1, 1 - score) AS (player_id, opponent, score)"
    return scored_games.selectExpr("tournament", "match_id", stack_expr, *extra_cols)


def orient_loser_first(scored_games: DataFrame) -> DataFrame:
    """Drop draws and reorder each game's players so that ``player1`` is the loser."""
    loser_first_exprs = [
        "if(score = 1, player2, player1) AS player1",
        "if(score = 1, player1, player2) AS player2",
        "0D AS score",
    ]
    return scored_games.where("score != 0.5").selectExpr(
        "tournament", "match_id", *loser_first_exprs
    )


def select_winner_loser_pairs(scored_games: DataFrame) -> DataFrame:
    """Return ``tournament, winner, loser`` for each decided game."""
    return orient_loser_first(scored_games).selectExpr(
        "tournament", "player2 AS winner", "player1 AS loser"
    )
