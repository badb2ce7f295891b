"""Queries for next-round byes, seating and pairings."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators import pairing, rematches
from wallchart.operators.standings import field_standings, records, standings
from wallchart.plans.rounds import export_sheets, pair_next_round
from wallchart.queries.shared_sql import PAIRING_CTES, RANKING_CTES, build_pairing_ctes
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.runtime.scratch import materialize
from wallchart.sources.sheets import read_sheets
from wallchart.sources.tables import (
    get_current_tournament_id,
    load_tables,
    load_players_and_matches,
    make_match_reader,
)

SWISS_PAIRINGS_SQL = f"WITH {PAIRING_CTES} FROM boards"


def swiss_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the next round of every tournament. Those that have run out of byes are recorded in the store instead."""
    return pair_next_round(
        create_store_from_tables(spark, data_dir, "players", "match_records")
    )


CURRENT_PAIRINGS_SQL = f"WITH {PAIRING_CTES} FROM boards WHERE tournament = (SELECT max(id) FROM tournaments) ORDER BY board"


def current_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tournament's next-round pairings, ordered by board.

    Raises if there is no tournament or a required bye cannot be assigned.
    """
    (players,), current_id = load_tables(
        spark, data_dir, "players"
    ), get_current_tournament_id(spark, data_dir)
    standings_df = materialize(
        field_standings(players, make_match_reader(spark, data_dir), current_id)
    )
    return pairing.swiss_pairings(standings_df, on_exhausted="raise").orderBy("board")


SKIPPED_TOURNAMENTS_SQL = f"""WITH {PAIRING_CTES}
SELECT DISTINCT tournament, field_size AS total_players FROM ranked ANTI JOIN boards USING (tournament)"""


def skipped_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournaments that have run out of byes and cannot be paired until a player joins or leaves."""
    return pairing.exhausted_fields(records(*load_players_and_matches(spark, data_dir)))


NEXT_BYE_SQL = f"""WITH {PAIRING_CTES}
SELECT tournament, player_id, rank
FROM (SELECT DISTINCT tournament FROM ranked WHERE field_size % 2 = 1)
LEFT JOIN (FROM seated WHERE is_bye) USING (tournament)"""


def next_bye(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next bye recipient for each tournament with an odd player count, or null if nobody is eligible."""
    return pairing.next_bye(
        standings(*load_players_and_matches(spark, data_dir)).drop("player_name")
    )


SEATING_SQL = f"WITH {PAIRING_CTES} SELECT tournament, seat, player_id, player_name, is_bye FROM seated"


def seating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign seat numbers to each tournament's players in pairing order."""
    seated = pairing.seating(standings(*load_players_and_matches(spark, data_dir)))
    return seated.select("tournament", "seat", "player_id", "player_name", "is_bye")


ADJACENT_PAIRINGS_SQL = (
    f"WITH {RANKING_CTES}, {build_pairing_ctes(needs_candidate='false')} FROM boards"
)


def adjacent_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair players by adjacent rank, ignoring previous byes."""
    return pairing.adjacent_pairings(
        standings(*load_players_and_matches(spark, data_dir))
    )


BYE_LAST_PAIRINGS_SQL = (
    f"WITH {RANKING_CTES}, {build_pairing_ctes(needs_candidate='true')} FROM boards"
)


def bye_last_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair players with the bye candidate seated last, whether the player count is odd or even."""
    return pairing.bye_last_pairings(
        standings(*load_players_and_matches(spark, data_dir))
    )


def rematch_avoiding_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair the next round, avoiding rematches as long as a new opponent is available."""
    players, matches = load_players_and_matches(spark, data_dir)
    return rematches.rematch_avoiding_pairings(standings(players, matches), matches)


EXPORT_PAIRING_SHEETS_SQL = f"""WITH {PAIRING_CTES}
SELECT tournament, name AS tournament_name, board, id1, name1, id2, name2
FROM boards JOIN tournaments ON id = tournament"""


def export_pairing_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the next-round pairings as CSV sheets for venues, then read them back."""
    boards = pairing.swiss_pairings(
        standings(*load_players_and_matches(spark, data_dir))
    )
    export = export_sheets(
        boards,
        *load_tables(spark, data_dir, "tournaments"),
        new_output_folder(spark, "sheets"),
    )
    return read_sheets(spark, export)
