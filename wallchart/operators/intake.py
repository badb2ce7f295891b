"""Validation of requests before they are stored.

Each ``validate_*`` function returns its input with a ``reason`` column: the first rule that the row violates, or null.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from wallchart.functions.outcomes import outcome_columns
from wallchart.operators.tournaments import get_latest_tournament_id
from wallchart.runtime.skew import join_lookup


def once(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate an at-least-once feed by ``key``. Rows with the same key are assumed to be identical."""
    return feed.dropDuplicates([key])


def accepted(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.where("reason IS NULL").drop("reason")


def refused(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated.where("reason IS NOT NULL")


def flag_valid_references(
    df: DataFrame, foreign_key: str, parent_df: DataFrame
) -> DataFrame:
    """Add ``<foreign_key>_known``: whether the foreign key is null or matches one of the unique ids in ``parent_df``."""
    flag_column = f"{foreign_key}_known"
    joined = join_lookup(
        df,
        parent_df.selectExpr(f"id AS {foreign_key}", f"true AS {flag_column}"),
        [foreign_key],
        "left",
    )
    return joined.withColumn(
        flag_column, expr(f"{foreign_key} IS NULL OR {flag_column} IS NOT NULL")
    )


def _resolve_tournament(requests: DataFrame, tournaments: DataFrame) -> DataFrame:
    latest_id = lit(get_latest_tournament_id(tournaments)).cast("long")
    return flag_valid_references(
        requests.withColumn("tournament", coalesce("tournament", latest_id)),
        "tournament",
        tournaments,
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Validate that each tournament request has a non-null name. Empty and duplicate names are allowed."""
    return requests.selectExpr("*", "if(name IS NULL, 'null_name', NULL) AS reason")


def validate_registrations(
    registrations: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Validate that each registration has a name and an existing tournament, which defaults to the latest."""
    reason = """
        CASE WHEN name IS NULL THEN 'null_name'
             WHEN tournament IS NULL OR NOT tournament_known THEN 'unknown_tournament' END AS reason"""
    return _resolve_tournament(registrations, tournaments).selectExpr(
        *registrations.columns, reason
    )


def validate_reports(
    reports: DataFrame, tournaments: DataFrame, players: DataFrame
) -> DataFrame:
    """Validate that each report references one or two distinct existing players and an existing tournament.

    The tournament defaults to the latest. Rematches, repeat byes and players from other tournaments pass validation;
    the audits detect those.
    """
    reason = """
        CASE WHEN player1 IS NULL AND player2 IS NULL THEN 'no_players'
             WHEN player1 = player2 THEN 'self_play'
             WHEN tournament IS NULL OR NOT tournament_known THEN 'unknown_tournament'
             WHEN NOT (player1_known AND player2_known) THEN 'unknown_player' END AS reason"""
    # Semi-join to the referenced players first, so a small batch scans the players table instead of shuffling it.
    referenced_players = players.join(
        reports.selectExpr("stack(2, player1, player2) AS id").distinct(),
        "id",
        "left_semi",
    )
    flagged = flag_valid_references(
        flag_valid_references(
            _resolve_tournament(reports, tournaments), "player1", referenced_players
        ),
        "player2",
        referenced_players,
    )
    return flagged.selectExpr(*reports.columns, reason)


def resolve_outcomes(reports: DataFrame) -> DataFrame:
    """Convert reports to wins, draws and byes in the match log format. Reports with no players are dropped."""
    reports_with_players = reports.where("player1 IS NOT NULL OR player2 IS NOT NULL")
    return reports_with_players.withColumns(outcome_columns()).select(
        "report_id", "tournament", "player1", "player2", "winner"
    )


def reports_to_matches(reports: DataFrame) -> DataFrame:
    """Convert accepted reports to a standalone match log, using the report id as the match id."""
    return resolve_outcomes(reports).withColumnRenamed("report_id", "id")


def get_pending_matches(
    reports: DataFrame, tournaments: DataFrame, players: DataFrame
) -> DataFrame:
    """Return the matches that a raw report feed would add after deduplication and validation."""
    return reports_to_matches(
        accepted(validate_reports(once(reports, "report_id"), tournaments, players))
    )
