"""Look up the current tournament and count players per tournament."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from wallchart.errors import NoTournamentError


def get_latest_tournament_id(tournaments: DataFrame) -> int | None:
    """Return the largest tournament id, or None if there are no tournaments."""
    latest_row = tournaments.select("id").orderBy(desc("id")).first()
    return latest_row.id if latest_row else None


def current_tournament(tournaments: DataFrame) -> int:
    """Return the latest tournament id, the default for registrations and reports. Fails if no tournament exists."""
    latest_id = get_latest_tournament_id(tournaments)
    if latest_id is None:
        raise NoTournamentError()
    return latest_id


def require_tournament(tournaments: DataFrame) -> None:
    """Raise :class:`NoTournamentError` if no tournament exists."""
    if tournaments.isEmpty():
        raise NoTournamentError()


def count_players(tournaments: DataFrame, players: DataFrame) -> DataFrame:
    """Return ``tournament, name, total_players`` for every tournament, including those with no players."""
    player_counts = players.groupBy("tournament").agg(count("*").alias("total_players"))
    tournament_names = tournaments.selectExpr("id AS tournament", "name")
    return tournament_names.join(player_counts, "tournament", "left").fillna(
        0, "total_players"
    )
