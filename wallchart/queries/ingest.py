"""Queries that ingest tournament requests, registrations and match reports."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, struct, when

from wallchart.operators import intake
from wallchart.operators.standings import PUBLISHED_COLUMNS
from wallchart.plans import ingest, rounds
from wallchart.queries.shared_sql import (
    RANKING_CTES,
    REPORTED_MATCH_CTES,
    REPORT_VALIDATION_CTES,
    NEW_TOURNAMENT_CTES,
    build_pairing_ctes,
    build_ranking_ctes,
    screened,
    build_registration_ctes,
)
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import Store
from wallchart.sources.tables import load_tables

RESOLVE_OUTCOMES_SQL = """
SELECT DISTINCT report_id, tournament, coalesce(r.player1, r.player2) AS player1,
       if(r.player1 IS NULL, NULL, r.player2) AS player2,
       if(is_draw AND r.player1 IS NOT NULL AND r.player2 IS NOT NULL, NULL, coalesce(r.player1, r.player2)) AS winner
FROM match_reports r WHERE r.player1 IS NOT NULL OR r.player2 IS NOT NULL"""


def resolve_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports and resolve each to a win, draw or bye, without validation."""
    return intake.resolve_outcomes(
        intake.once(*load_tables(spark, data_dir, "match_reports"), "report_id")
    )


REFUSED_REPORTS_SQL = f"""WITH {REPORT_VALIDATION_CTES}
SELECT report_id, tournament, player1, player2, reason FROM screened WHERE reason IS NOT NULL"""


def refused_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports that would be rejected and the reason for each, as a dry run for scorekeepers."""
    reports, tournaments, players = load_tables(
        spark, data_dir, "match_reports", "tournaments", "players"
    )
    deduplicated_reports = intake.once(
        reports.select("report_id", "tournament", "player1", "player2"), "report_id"
    )
    return intake.refused(
        intake.validate_reports(deduplicated_reports, tournaments, players)
    )


def load_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded lines into typed reports and return each line's parse status."""
    output_store = Store(spark, new_output_folder(spark, "uploads"))
    return ingest.load_report_lines(
        output_store, *load_tables(spark, data_dir, "report_lines")
    )


START_TOURNAMENTS_SQL = f"WITH {NEW_TOURNAMENT_CTES} FROM all_tournaments"


def start_tournaments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the requested tournaments and return all stored tournaments."""
    store = create_store_from_tables(spark, data_dir, "tournaments")
    ingest.start_tournaments(
        store, *load_tables(spark, data_dir, "tournament_requests")
    )
    return store.table("tournaments")


REGISTER_PLAYERS_SQL = (
    f"WITH {build_registration_ctes()} FROM players UNION ALL FROM new_players"
)


def register_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registrations and return all stored players."""
    store = create_store_from_tables(spark, data_dir, "tournaments", "players")
    ingest.register_players(store, *load_tables(spark, data_dir, "registrations"))
    return store.table("players")


REPORT_MATCHES_SQL = f"WITH {REPORTED_MATCH_CTES} FROM all_matches"


def report_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the match reports and return the full match log."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    ingest.report_matches(store, *load_tables(spark, data_dir, "match_reports"))
    return store.table("match_records")


WRITE_RECEIPTS_SQL = f"""WITH {NEW_TOURNAMENT_CTES}, {build_registration_ctes('all_tournaments')}, {screened('all_tournaments', 'all_players')},
judged AS (
    SELECT 'tournament_requests' AS feed, request_id AS source_id, NULL::BIGINT AS named,
           if(name IS NULL, 'null_name', NULL) AS reason, (SELECT max(id) FROM tournaments) AS last_id
    FROM tournament_requests
    UNION SELECT 'registrations', registration_id, coalesce(tournament, (SELECT max(id) FROM all_tournaments)),
                 CASE WHEN name IS NULL THEN 'null_name'
                      WHEN tournament NOT IN (SELECT id FROM all_tournaments) THEN 'unknown_tournament' END,
                 (SELECT max(id) FROM players)
    FROM registrations
    UNION SELECT 'match_reports', report_id, tournament, reason, (SELECT max(id) FROM match_records) FROM screened),
issued AS (
    SELECT *, coalesce(last_id, 0) + row_number() OVER (PARTITION BY feed ORDER BY source_id) AS new_id
    FROM judged WHERE reason IS NULL)
SELECT feed, source_id, true AS accepted, new_id, coalesce(named, new_id) AS tournament, reason FROM issued
UNION ALL SELECT feed, source_id, false, NULL, NULL, reason FROM judged WHERE reason IS NOT NULL"""


def write_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest requests, registrations and reports in that order, and return each row's new id or rejection reason."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    receipts = [
        handler(store, *load_tables(spark, data_dir, feed))
        .all()
        .select(lit(feed).alias("feed"), "*")
        for feed, handler in ingest.WRITE_HANDLERS.items()
    ]
    return reduce(DataFrame.union, receipts)


OPEN_TOURNAMENT_SQL = f"""WITH {NEW_TOURNAMENT_CTES}, {build_registration_ctes('all_tournaments')},
ranked AS (
    SELECT tournament, id AS player_id, name AS player_name, 0 AS wins, 0 AS byes, id AS rank,
           count(*) OVER (PARTITION BY tournament) AS field_size
    FROM new_players WHERE tournament IN (SELECT id FROM new_tournaments)),
{build_pairing_ctes()} FROM boards"""


def open_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the requested tournaments, register their players and return the first-round pairings."""
    store = create_store_from_tables(spark, data_dir, "tournaments", "players")
    return rounds.open_tournaments(
        store, *load_tables(spark, data_dir, "tournament_requests", "registrations")
    )


CLOSE_ROUND_SQL = f"WITH {REPORTED_MATCH_CTES}, {build_ranking_ctes(matches='all_matches')}, {build_pairing_ctes()} FROM boards"


def close_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the match reports, publish updated standings and return the next round's pairings."""
    return rounds.close_round(
        create_store_from_tables(spark, data_dir, *RECORD_TABLES),
        *load_tables(spark, data_dir, "match_reports"),
    )


UPSERT_STANDINGS_SQL = f"""WITH {REPORTED_MATCH_CTES}, {build_registration_ctes()},
earlier AS (WITH {RANKING_CTES} FROM ranked), later AS (WITH {build_ranking_ctes('all_players', 'all_matches')} FROM ranked)
SELECT b.tournament, player_id, b.player_name, b.wins, b.total_matches, b.omw,
       CASE WHEN a.wins IS NULL THEN 'inserted'
            WHEN (a.wins, a.total_matches, a.omw) = (b.wins, b.total_matches, b.omw) THEN 'unchanged'
            ELSE 'updated' END AS change
FROM later b LEFT JOIN earlier a USING (player_id)"""


def upsert_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the standings, upsert pending results and registrations, and return each row with its change type."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    metrics = struct("wins", "total_matches", "omw")
    initial_standings = rounds.stage_standings(store).select(
        "player_id", metrics.alias("before")
    )
    store.commit()
    rounds.upsert_standings(
        store, *load_tables(spark, data_dir, "match_reports", "registrations")
    )
    change_type = (
        when(isnull("before"), "inserted")
        .when(metrics == col("before"), "unchanged")
        .otherwise("updated")
    )
    return (
        store.table("standings")
        .join(initial_standings, "player_id", "left")
        .select(*PUBLISHED_COLUMNS, change_type.alias("change"))
    )
