"""Data quality checks that an arbiter runs before posting a round, for issues that pass the constraints but distort play."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct

from wallchart.functions.outcomes import is_bye, unordered_pair
from wallchart.operators.opponents import head_to_head
from wallchart.operators.pairing import boards, seating
from wallchart.operators.standings import records


def irregular_matches(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return matches with a player from another tournament, a winner who did not play, or a bye with no winner."""
    for seat in ("player1", "player2"):
        registered_players = players.selectExpr(
            "tournament", f"id AS {seat}", f"true AS {seat}_registered"
        )
        matches = matches.join(registered_players, ["tournament", seat], "left")
    flagged = matches.selectExpr(
        "id AS match_id",
        "tournament",
        "player1 IS NOT NULL AND player1_registered IS NULL AS foreign_player1",
        "player2 IS NOT NULL AND player2_registered IS NULL AS foreign_player2",
        "winner IS NOT NULL AND NOT (winner <=> player1 OR winner <=> player2) AS outside_winner",
        "player2 IS NULL AND winner IS NULL AS unwon_bye",
    )
    return flagged.where(
        "foreign_player1 OR foreign_player2 OR outside_winner OR unwon_bye"
    )


def pairing_audit(standings_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the win gap, prior meeting count and last meeting for each two-player board of the next round."""
    games = boards(seating(standings_df), {"id": "player_id", "wins": "wins"}).where(
        "id2 IS NOT NULL"
    )
    with_history = games.select("*", *unordered_pair("id1", "id2")).join(
        head_to_head(matches), ["tournament", "low_id", "high_id"], "left"
    )
    return with_history.selectExpr(
        "tournament",
        "board",
        "id1",
        "id2",
        "wins1 - wins2 AS win_gap",
        "coalesce(meetings, 0) AS prior_meetings",
        "last_meeting",
    )


def round_readiness(standings_df: DataFrame) -> DataFrame:
    """Return each tournament's modal match count, how many players are behind or ahead, and whether all counts are equal."""
    histogram = standings_df.groupBy("tournament", "total_matches").agg(
        count("*").alias("players")
    )
    # Window partitions stay small: one row per distinct match count, and n distinct counts need about n * n / 4 matches.
    modal_matches = F.max(struct("players", "total_matches")).over(
        Window.partitionBy("tournament")
    )["total_matches"]
    return (
        histogram.withColumn("usual", modal_matches)
        .groupBy("tournament")
        .agg(
            F.sum("players").alias("total_players"),
            F.max("usual").alias("usual_matches"),
            F.expr("sum(if(total_matches < usual, players, 0))").alias(
                "players_behind"
            ),
            F.expr("sum(if(total_matches > usual, players, 0))").alias("players_ahead"),
            F.expr("sum(if(total_matches = 0, players, 0))").alias("players_unplayed"),
            (count("*") == 1).alias("ready"),
        )
    )


def bye_audit(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count byes and players with multiple or no byes per tournament, and flag when a bye is needed but nobody is eligible."""
    count_exprs = {
        "total_players": "count(*)",
        "byes": "sum(byes)",
        "repeat_takers": "count_if(byes > 1)",
        "eligible_players": "count_if(byes = 0)",
    }
    player_byes = records(players, matches.where(is_bye()))
    tournament_totals = player_byes.groupBy("tournament").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    )
    all_tournaments = (
        tournaments.selectExpr("id AS tournament")
        .join(tournament_totals, "tournament", "left")
        .fillna(0, list(count_exprs))
    )
    return all_tournaments.selectExpr(
        "*", "total_players % 2 = 1 AND eligible_players = 0 AS exhausted"
    )


def reconcile_reports(scheduled: DataFrame, reported: DataFrame) -> DataFrame:
    """Reconcile a round's scheduled boards with its reported matches, returning one row per pair in either input."""
    expected = scheduled.select("tournament", *unordered_pair("id1", "id2"), "board")
    # Outcome codes: 0 = draw, 1 = lower id won, 2 = higher id won.
    outcome_code = F.expr(
        "CASE WHEN winner IS NULL THEN 0 WHEN winner = least(player1, player2) THEN 1 ELSE 2 END"
    )
    received = reported.select(
        "tournament", *unordered_pair(), outcome_code.alias("verdict")
    )
    status = F.expr("""
        CASE WHEN max(board) IS NULL THEN 'unscheduled'
             WHEN count(verdict) = 0 THEN 'missing'
             WHEN min(verdict) != max(verdict) THEN 'conflicting'
             ELSE 'reported' END""")
    return (
        expected.unionByName(received, allowMissingColumns=True)
        .groupBy("tournament", "low_id", "high_id")
        .agg(
            F.max("board").alias("board"),
            count("verdict").alias("reports"),
            status.alias("status"),
        )
    )
