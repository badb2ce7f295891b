"""Data quality checks on stored matches, player names and the next round."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators import audits, names
from wallchart.operators.intake import get_pending_matches
from wallchart.operators.pairing import swiss_pairings
from wallchart.operators.standings import records, standings
from wallchart.queries.shared_sql import (
    PAIRING_CTES,
    RANKING_CTES,
    REPORT_VALIDATION_CTES,
    name_key,
)
from wallchart.sources.tables import load_tables, load_players_and_matches

IRREGULAR_MATCHES_SQL = """
SELECT m.id AS match_id, m.tournament, a.id IS NULL AS foreign_player1,
       player2 IS NOT NULL AND b.id IS NULL AS foreign_player2,
       coalesce(winner != player1 AND winner IS DISTINCT FROM player2, false) AS outside_winner,
       player2 IS NULL AND winner IS NULL AS unwon_bye
FROM match_records m
LEFT JOIN players a ON a.id = player1 AND a.tournament = m.tournament
LEFT JOIN players b ON b.id = player2 AND b.tournament = m.tournament
WHERE foreign_player1 OR foreign_player2 OR outside_winner OR unwon_bye"""


def irregular_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored matches that pass validation but are probably not scored as the submitter intended."""
    return audits.irregular_matches(*load_players_and_matches(spark, data_dir))


PAIRING_AUDIT_SQL = f"""WITH {PAIRING_CTES}
SELECT boards.tournament, board, id1, id2, a.wins - b.wins AS win_gap,
       count(match_id) AS prior_meetings, max(match_id) AS last_meeting
FROM boards JOIN ranked a ON a.player_id = id1 JOIN ranked b ON b.player_id = id2
LEFT JOIN sat ON sat.player_id = id1 AND opponent = id2 GROUP BY ALL"""


def pairing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next round's pairings with each pair's win gap and prior meetings."""
    players, matches = load_players_and_matches(spark, data_dir)
    return audits.pairing_audit(
        standings(players, matches).drop("player_name"), matches
    )


ROUND_READINESS_SQL = f"""WITH {RANKING_CTES},
usual AS (
    SELECT tournament, first(total_matches ORDER BY n DESC, total_matches DESC) AS usual_matches
    FROM (SELECT tournament, total_matches, count(*) AS n FROM scored GROUP BY ALL) GROUP BY 1)
SELECT tournament, count(*) AS total_players, usual_matches,
       count(*) FILTER (total_matches < usual_matches) AS players_behind,
       count(*) FILTER (total_matches > usual_matches) AS players_ahead,
       count(*) FILTER (total_matches = 0) AS players_unplayed, min(total_matches) = max(total_matches) AS ready
FROM scored JOIN usual USING (tournament) GROUP BY tournament, usual_matches"""


def round_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per tournament whether all players have the same match count, and how many differ from the mode."""
    return audits.round_readiness(records(*load_players_and_matches(spark, data_dir)))


BYE_AUDIT_SQL = f"""WITH {RANKING_CTES}
SELECT id AS tournament, count(player_id) AS total_players, coalesce(sum(s.byes), 0)::BIGINT AS byes,
       count(*) FILTER (s.byes > 1) AS repeat_takers, count(*) FILTER (s.byes = 0) AS eligible_players,
       total_players % 2 = 1 AND eligible_players = 0 AS exhausted
FROM tournaments LEFT JOIN scored s ON s.tournament = id GROUP BY id"""


def bye_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each tournament against the one-bye-per-player rule and report whether its byes are exhausted."""
    return audits.bye_audit(
        *load_tables(spark, data_dir, "tournaments", "players", "match_records")
    )


RECONCILE_REPORTS_SQL = f"""WITH {PAIRING_CTES}, {REPORT_VALIDATION_CTES},
due AS (SELECT tournament, list_sort([id1, id2], 'ASC', 'NULLS LAST') AS pair, board FROM boards),
sent AS (
    SELECT tournament, list_sort([player1, player2], 'ASC', 'NULLS LAST') AS pair, count(*) AS n,
           count(DISTINCT [winner]) AS verdicts
    FROM accepted GROUP BY ALL)
SELECT tournament, pair[1] AS low_id, pair[2] AS high_id, board, coalesce(n, 0) AS reports,
       CASE WHEN board IS NULL THEN 'unscheduled' WHEN n IS NULL THEN 'missing'
            WHEN verdicts > 1 THEN 'conflicting' ELSE 'reported' END AS status
FROM due FULL JOIN sent USING (tournament, pair)"""


def reconcile_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reports with the round's pairings, marking each pair reported, missing, conflicting or unscheduled."""
    pending_matches = get_pending_matches(
        *load_tables(spark, data_dir, "match_reports", "tournaments", "players")
    )
    return audits.reconcile_reports(
        swiss_pairings(standings(*load_players_and_matches(spark, data_dir))),
        pending_matches,
    )


NAMESAKES_SQL = f"""WITH {RANKING_CTES}
SELECT tournament, {name_key('player_name')} AS name_key, count(*) AS entries, min(player_id) AS first_id,
       max(player_id) AS last_id, count(*) FILTER (total_matches = 0) AS unplayed_entries
FROM scored WHERE name_key != '' GROUP BY ALL HAVING entries > 1"""


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate names within a tournament. A duplicate registration makes an even player count odd."""
    return names.namesakes(*load_players_and_matches(spark, data_dir))


# DuckDB measures edit distance in bytes, so detect a single-character edit by matching the prefix and suffix around it.
SIMILAR_NAMES_SQL = f"""
WITH keys AS (SELECT tournament, {name_key('name')} AS key, min(id) AS id FROM players WHERE key != '' GROUP BY ALL),
cuts AS (
    SELECT *, left(key, i - 1) AS head, substring(key, i + skip) AS tail
    FROM (SELECT *, unnest(range(1, length(key) + 2)) AS i FROM (SELECT *, unnest([0, 1]) AS skip FROM keys)))
SELECT DISTINCT tournament, a.id AS id1, b.id AS id2, a.key AS key1, b.key AS key2
FROM cuts a JOIN cuts b USING (tournament, head, tail) WHERE a.id < b.id"""


def similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of names in the same tournament with an edit distance of one."""
    return names.similar_names(*load_tables(spark, data_dir, "players"))
