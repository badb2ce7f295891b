"""Queries for player counts, scores, tie-breaks and rankings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallchart.operators import opponents, tournaments
from wallchart.operators import standings as scoring
from wallchart.operators.seats import ENTRY_KEYS, select_entrants
from wallchart.plans.views import has_store_views
from wallchart.queries.shared_sql import RANKING_CTES
from wallchart.runtime.scratch import materialize
from wallchart.sources.tables import (
    get_current_tournament_id,
    load_tables,
    load_players_and_matches,
    make_match_reader,
)

CURRENT_TOURNAMENT_SQL = "SELECT max(id) AS id FROM tournaments"


def current_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest tournament's id, the default for registrations and reports. Raises if there is none."""
    (tournaments_df,) = load_tables(spark, data_dir, "tournaments")
    tournaments.require_tournament(tournaments_df)
    return tournaments_df.agg(F.max("id").alias("id"))


COUNT_PLAYERS_SQL = """
SELECT t.id AS tournament, count(p.id) AS total_players
FROM tournaments t LEFT JOIN players p ON p.tournament = t.id GROUP BY 1"""


def count_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players in each tournament."""
    return tournaments.count_players(
        *load_tables(spark, data_dir, "tournaments", "players")
    ).drop("name")


PLAYER_SCORES_SQL = f"""WITH {RANKING_CTES}
SELECT tournament, player_id, wins, total_matches FROM scored WHERE total_matches > 0"""


def player_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return win and match counts for players with at least one match, without the tie-break."""
    return scoring.player_scores(*load_players_and_matches(spark, data_dir))


OPPONENT_MATCH_WINS_SQL = (
    f"WITH {RANKING_CTES} SELECT tournament, player_id, omw FROM ranked"
)


def opponent_match_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's opponent match wins (OMW) tie-break: the total wins of their distinct opponents."""
    return scoring.opponent_match_wins(*load_players_and_matches(spark, data_dir))


STANDINGS_SQL = f"""WITH {RANKING_CTES}
SELECT tournament, player_id, player_name, wins, total_matches, omw FROM ranked ORDER BY tournament, rank"""


def standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all standings, sorted, and register them as the ``standings`` view unless a store-backed one exists."""
    standings_df = scoring.published(
        scoring.standings(*load_players_and_matches(spark, data_dir))
    )
    if not has_store_views(spark):
        standings_df.createOrReplaceTempView("standings")
    return standings_df


RANKINGS_SQL = f"WITH {RANKING_CTES} SELECT tournament, player_id, player_name, wins, total_matches, omw, rank FROM ranked"


def rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings with each player's rank in their tournament."""
    return scoring.rankings(
        scoring.standings(*load_players_and_matches(spark, data_dir)).drop("byes")
    )


PLAYER_STANDINGS_SQL = f"""WITH {RANKING_CTES}
SELECT rank AS place, player_id, player_name, wins, total_matches
FROM ranked WHERE tournament = (SELECT max(id) FROM tournaments) ORDER BY place"""


def player_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tournament's standings, ordered by place. Raises if there is no tournament."""
    (players,), current_id = load_tables(
        spark, data_dir, "players"
    ), get_current_tournament_id(spark, data_dir)
    return scoring.format_standings(
        scoring.field_standings(players, make_match_reader(spark, data_dir), current_id)
    )


PLAYER_STANDINGS_ALL_SQL = f"""WITH {RANKING_CTES}
SELECT row_number() OVER (ORDER BY tournament, rank) AS place, player_id, player_name, wins, total_matches
FROM ranked ORDER BY place"""


def player_standings_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standings of all tournaments, numbered consecutively with the oldest tournament first."""
    return scoring.format_standings(
        scoring.standings(*load_players_and_matches(spark, data_dir))
    )


_OPPONENT_LISTS_CTE = """
lists AS (
    SELECT tournament, player_id, string_agg(coalesce(other::VARCHAR, 'bye'), ',' ORDER BY other NULLS LAST) AS list
    FROM (SELECT tournament, player1 AS player_id, player2 AS other FROM match_records
          UNION SELECT tournament, player2, player1 FROM match_records)
    GROUP BY ALL)"""

PLAYED_OPPONENTS_SQL = f"""WITH {_OPPONENT_LISTS_CTE}
SELECT p.tournament, id AS player_id, coalesce(list, '') AS opponents
FROM players p LEFT JOIN lists ON lists.tournament = p.tournament AND player_id = id"""


def played_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's past opponents, including a marker if they have had a bye."""
    players, matches = load_players_and_matches(spark, data_dir)
    opponent_lists = opponents.played_opponents(
        select_entrants(players).select(*ENTRY_KEYS), matches
    )
    return opponent_lists.withColumn("opponents", opponents.format_opponents())


LOOKUP_OPPONENTS_SQL = f"""WITH {_OPPONENT_LISTS_CTE}
SELECT tournament, player_id, if(tournament IS NULL OR player_id IS NULL, NULL, coalesce(list, '')) AS opponents
FROM (SELECT DISTINCT tournament, player1 AS player_id FROM match_reports)
LEFT JOIN lists USING (tournament, player_id)"""


def lookup_opponents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the past opponents of each ``player1`` in the incoming reports."""
    matches, reports = load_tables(spark, data_dir, "match_records", "match_reports")
    keys = materialize(
        reports.selectExpr("tournament", "player1 AS player_id").distinct()
    )
    return opponents.played_opponents(keys, matches, narrow=True).withColumn(
        "opponents", opponents.format_opponents()
    )


HEAD_TO_HEAD_SQL = """
SELECT tournament, low_id, high_id, count(*) AS meetings,
       count(*) FILTER (winner = low_id) AS low_wins, count(*) FILTER (winner = high_id) AS high_wins,
       count(*) FILTER (winner IS NULL) AS draws, count(*) FILTER (winner NOT IN (low_id, high_id)) AS uncredited,
       last(winner ORDER BY id) AS last_winner
FROM (SELECT *, least(player1, player2) AS low_id, greatest(player1, player2) AS high_id FROM match_records)
WHERE player2 IS NOT NULL GROUP BY ALL"""


def head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the head-to-head record for each pair of players who have played each other."""
    return opponents.head_to_head(*load_tables(spark, data_dir, "match_records")).drop(
        "last_meeting"
    )
