"""Queries that run a streaming job over all available input and return its published output."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.queries.shared_sql import (
    REPORTED_MATCH_CTES,
    REPORT_VALIDATION_CTES,
    build_pairing_ctes,
    build_ranking_ctes,
    build_registration_ctes,
)
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import Store
from wallchart.sources.tables import stream_table, table_path
from wallchart.streaming import live, monitors


def _read_feed_stream(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return stream_table(spark, table_name, table_path(data_dir, table_name))


def _watch(
    spark: SparkSession, data_dir: str, monitor: monitors.Monitor, *extra_tables: str
) -> Store:
    root = create_store_from_tables(
        spark, data_dir, "tournaments", "players", *extra_tables
    ).root
    output = new_output_folder(spark, "monitor")
    monitors.watch_reports(
        _read_feed_stream(spark, data_dir, "match_reports"), root, output, monitor
    ).awaitTermination()
    return Store(spark, output)


LIVE_STANDINGS_SQL = f"""WITH {REPORTED_MATCH_CTES}, {build_ranking_ctes(matches='all_matches')}
SELECT tournament, player_id, player_name, wins, total_matches, omw FROM ranked"""


def live_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the standings from the match report stream."""
    root = create_store_from_tables(spark, data_dir, *RECORD_TABLES).root
    live.live_standings(
        _read_feed_stream(spark, data_dir, "match_reports"), root
    ).awaitTermination()
    return Store.open(spark, root).table("standings").drop("byes")


LIVE_PAIRINGS_SQL = f"""WITH {REPORTED_MATCH_CTES}, {build_ranking_ctes(matches='all_matches')}, {build_pairing_ctes()}
FROM boards WHERE tournament IN (SELECT tournament FROM accepted)"""


def live_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update next-round pairings for tournaments with accepted reports in the stream."""
    root = create_store_from_tables(spark, data_dir, *RECORD_TABLES).root
    live.live_pairings(
        _read_feed_stream(spark, data_dir, "match_reports"), root
    ).awaitTermination()
    return Store.open(spark, root).table("live_boards")


STREAM_REGISTRATIONS_SQL = f"""WITH {build_registration_ctes()}
SELECT t.id AS tournament, count(*) FILTER (is_new) AS new_players, count(is_new) AS total_players,
       total_players % 2 = 1 AS needs_bye
FROM tournaments t
LEFT JOIN (SELECT tournament, false AS is_new FROM players UNION ALL SELECT tournament, true FROM new_players) p
  ON p.tournament = t.id
GROUP BY t.id"""


def stream_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the registration stream, tracking each tournament's player count and whether it needs a bye."""
    root = create_store_from_tables(spark, data_dir, "tournaments", "players").root
    live.live_registrations(
        _read_feed_stream(spark, data_dir, "registrations"), root
    ).awaitTermination()
    return Store.open(spark, root).table("field_sizes")


STREAM_REPORT_INGEST_SQL = f"WITH {REPORT_VALIDATION_CTES} SELECT report_id AS id, tournament, player1, player2, winner FROM accepted"


def stream_report_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate streamed reports and write each accepted report to the match log exactly once."""
    return _watch(spark, data_dir, monitors.match_log).table("match_log")


def stream_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a receipt for each uploaded file with the processing results for its lines."""
    root = create_store_from_tables(spark, data_dir, "tournaments", "players").root
    output = new_output_folder(spark, "uploads")
    monitors.watch_uploads(
        _read_feed_stream(spark, data_dir, "report_lines"), root, output
    ).awaitTermination()
    return Store(spark, output).table("upload_receipts")


STREAM_HOURLY_RESULTS_SQL = f"""WITH {REPORT_VALIDATION_CTES}
SELECT tournament, date_trunc('hour', timezone('UTC', coalesce(played_at, received_at))) AS hour_start,
       count(*) FILTER (player2 IS NOT NULL AND winner IS NOT NULL) AS decided,
       count(*) FILTER (winner IS NULL) AS draws, count(*) FILTER (player2 IS NULL) AS byes,
       count(*) FILTER (received_at > played_at + INTERVAL 1 HOUR) AS late_reports
FROM accepted GROUP BY ALL"""


def stream_hourly_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count match results per tournament and hour."""
    return _watch(spark, data_dir, monitors.hourly_results).table("hourly_results")


STREAM_ROUND_SESSIONS_SQL = f"""WITH {REPORT_VALIDATION_CTES},
timed AS (SELECT *, timezone('UTC', coalesce(played_at, received_at)) AS t FROM accepted),
gaps AS (SELECT *, t > lag(t) OVER (PARTITION BY tournament ORDER BY t) + INTERVAL 30 MINUTE AS opens FROM timed),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY tournament ORDER BY t) AS session FROM gaps)
SELECT tournament, min(t) AS first_at, max(t) AS last_at, count(*) AS reports, count(*) FILTER (player2 IS NULL) AS byes
FROM numbered GROUP BY tournament, session"""


def stream_round_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each tournament's rounds by grouping results into session windows."""
    return _watch(spark, data_dir, monitors.round_sessions).table("round_sessions")


STREAM_DOUBLE_REPORTS_SQL = f"""WITH {REPORT_VALIDATION_CTES},
games AS (SELECT *, list_sort([player1, player2]) AS pair FROM accepted WHERE player2 IS NOT NULL)
SELECT a.report_id, tournament, min(b.report_id) AS first_report_id,
       first(a.winner IS DISTINCT FROM b.winner ORDER BY b.report_id) AS conflicting
FROM games a JOIN games b USING (tournament, pair)
WHERE b.report_id < a.report_id
  AND b.received_at BETWEEN a.received_at - INTERVAL 10 MINUTE AND a.received_at + INTERVAL 10 MINUTE
GROUP BY ALL"""


def stream_double_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely duplicate reports of the same game and flag those with conflicting results."""
    return _watch(spark, data_dir, monitors.double_reports).table("double_reports")


STREAM_REPEAT_BYES_SQL = f"""WITH {REPORT_VALIDATION_CTES},
sent AS (
    SELECT tournament, player1, count(*) AS n, max(report_id) AS id FROM accepted WHERE player2 IS NULL GROUP BY ALL),
kept AS (SELECT tournament, player1, count(*) AS n FROM match_records WHERE player2 IS NULL GROUP BY ALL)
SELECT tournament, player1 AS player_id, coalesce(kept.n, 0) AS stored_byes, sent.n AS reported_byes,
       id AS last_report_id
FROM sent LEFT JOIN kept USING (tournament, player1) WHERE stored_byes + reported_byes > 1"""


def stream_repeat_byes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return players who received a repeat bye in an incoming report."""
    return monitors.repeat_takers(
        _watch(spark, data_dir, monitors.repeat_byes, "match_records").table(
            "bye_counts"
        )
    )
