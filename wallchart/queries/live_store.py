"""Queries that read a store, through SQL or named queries, while it is being written to."""

from collections.abc import Callable, Iterator
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wallchart.errors import ByesExhaustedError, NoTournamentError
from wallchart.plans import ingest, maintenance
from wallchart.plans.views import StoreViews, register_store_views, stop_view_refresh
from wallchart.queries import audits, pairings, standings, summaries
from wallchart.queries.shared_sql import (
    RANKING_CTES,
    NEW_TOURNAMENT_CTES,
    build_pairing_ctes,
    build_ranking_ctes,
    reported,
    build_registration_ctes,
)
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.runtime.scratch import scratch_scope
from wallchart.runtime.session import run_concurrently, with_settings
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.answers import read_query_result, write_query_result
from wallchart.sources.store import Store
from wallchart.sources.tables import Source, load_tables, stream_table, table_path
from wallchart.streaming.recorder import record_reports

# Aggregate opponents before the join. Without GROUP BY, Spark would recompute the standings to fill in zero counts.
_STANDINGS_WITH_OPPONENTS_STATEMENT = """
SELECT s.*, coalesce(opponents, 0) AS opponent_count, coalesce(met > opponents, false) AS had_bye
FROM standings s LEFT JOIN LATERAL (
    SELECT count(opponent) AS opponents, count(*) AS met FROM opponents_of(s.player_id, s.tournament) GROUP BY true)"""

_NEXT_ROUND_STATEMENT = """
SELECT b.*, opponent IS NOT NULL AS rematch
FROM current_pairings b LEFT JOIN LATERAL opponents_of(b.id1, b.tournament) ON opponent = b.id2
ORDER BY board"""

# Look up each opponent pair once, then emit a row for each of the two who is registered in that tournament. Both joins
# use the same columns and join key, so Spark computes and shuffles the standings only once.
_TIE_BREAKS_STATEMENT = """
WITH low AS (
    SELECT met.*, s.tournament = met.tournament AS at_home, player_name, wins, omw
    FROM opponent_pairs met LEFT JOIN standings s ON s.player_id = met.player_id
    WHERE met.player_id <= opponent OR opponent IS NULL),
sides AS (
    SELECT low.tournament, stack(2,
        low.at_home, low.player_id, low.player_name, low.omw, opponent, high.player_name, high.wins,
        high.tournament = low.tournament AND opponent != low.player_id,
        opponent, high.player_name, high.omw, low.player_id, low.player_name, low.wins
    ) AS (listed, player_id, player_name, omw, opponent_id, opponent_name, opponent_wins)
    FROM low LEFT JOIN standings high ON high.player_id = opponent)
SELECT * EXCEPT (listed) FROM sides WHERE listed
ORDER BY tournament, player_id, opponent_id NULLS LAST"""

_APPENDED_RECORDS_STATEMENT = """
WITH results AS (
    SELECT 'match_reports' AS feed, * FROM applied_reports UNION ALL SELECT 'report_lines', * FROM applied_uploads),
appended AS (
    SELECT 'registrations' AS feed, registration_id AS source_id, id AS new_id, tournament, id AS player_id
    FROM applied_registrations
    UNION ALL SELECT feed, report_id, id, m.tournament, player1 FROM results JOIN match_records m USING (id))
SELECT a.*, wins, total_matches, omw FROM appended a JOIN standings s ON s.player_id = a.player_id"""


def _run_jobs_in_order(store: Store, data_dir: str, *jobs: Callable) -> Iterator[str]:
    """Run each job, passing its input feed if it has one, and yield its name when it completes."""
    feeds_by_handler = {
        handler: [feed] for feed, handler in ingest.WRITE_HANDLERS.items()
    }
    for job in jobs:
        job(store, *load_tables(store.spark, data_dir, *feeds_by_handler.get(job, [])))
        yield job.__name__


def _build_stage_standings_sql(
    stage: int, players_table: str, matches_table: str
) -> str:
    return f"""(WITH {build_ranking_ctes(players_table, matches_table)}
SELECT {stage}::BIGINT AS stage, tournament, player_id, player_name, wins, total_matches, omw,
       count(opponent) AS opponent_count, byes > 0 AS had_bye
FROM ranked LEFT JOIN met USING (player_id) GROUP BY ALL)"""


FOLLOW_STORE_IN_SQL_SQL = f"""WITH {build_registration_ctes()}, {reported('all_players')}, no_matches AS (FROM match_records LIMIT 0)
{_build_stage_standings_sql(1, 'players', 'match_records')} UNION ALL {_build_stage_standings_sql(2, 'all_players', 'match_records')}
UNION ALL {_build_stage_standings_sql(3, 'all_players', 'all_matches')} UNION ALL {_build_stage_standings_sql(4, 'all_players', 'no_matches')}"""


def follow_store_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same standings and opponents SQL statement against five store snapshots and union the results.

    The snapshots are the initial state and the states after registrations, reports, match deletion and player deletion.
    """
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    jobs = (
        ingest.register_players,
        ingest.report_matches,
        maintenance.delete_matches,
        maintenance.delete_players,
    )
    with register_store_views(store):
        snapshots = [spark.sql(_STANDINGS_WITH_OPPONENTS_STATEMENT)]
        snapshots += [
            spark.sql(_STANDINGS_WITH_OPPONENTS_STATEMENT)
            for _ in _run_jobs_in_order(store, data_dir, *jobs)
        ]
    return reduce(
        DataFrame.union,
        [
            df.selectExpr(f"{stage}L AS stage", "*")
            for stage, df in enumerate(snapshots, 1)
        ],
    )


def _get_current_tournament_metrics(spark: SparkSession, source: Source) -> dict:
    """Return the current tournament's id, player count and pairing metrics, or partial metrics with an ``error``."""
    metrics = {}
    try:
        current_id = metrics["current_id"] = (
            standings.current_tournament(spark, source).first().id
        )
        player_counts = standings.count_players(spark, source).where(
            col("tournament") == current_id
        )
        metrics["total_players"] = player_counts.first().total_players
        with scratch_scope(spark):
            boards = pairings.current_pairings(spark, source)
            pairing_summary = boards.selectExpr(
                "count(*) AS boards", "max(nvl2(id2, NULL, id1)) AS bye_player"
            )
            metrics |= pairing_summary.first().asDict()
    except NoTournamentError:
        metrics["error"] = "no_tournament"
    except ByesExhaustedError:
        metrics["error"] = "no_bye_player"
    return metrics


def _get_store_overview(store: Store) -> dict:
    """Return summary metrics for the store's latest snapshot, each computed by the corresponding user-facing query."""
    spark = store.spark
    source = Store.open(store.spark, store.root).as_source()
    exhausted_count, match_count, current_metrics = run_concurrently(
        spark,
        lambda: audits.bye_audit(spark, source).where("exhausted").count(),
        lambda: summaries.tournament_summary(spark, source)
        .agg(F.sum("total_matches"))
        .first()[0]
        or 0,
        lambda: _get_current_tournament_metrics(spark, source),
    )
    return {
        "exhausted_fields": exhausted_count,
        "stored_matches": match_count,
        **current_metrics,
    }


def _build_overview_sql(
    step: int, action: str, tournaments_table: str, matches_table: str
) -> str:
    return f"""(WITH {build_ranking_ctes('all_players', matches_table)}, {build_pairing_ctes()},
newest AS (SELECT max(id) AS tournament FROM {tournaments_table}), own AS (FROM boards SEMI JOIN newest USING (tournament)),
stuck AS (SELECT DISTINCT tournament FROM ranked ANTI JOIN boards USING (tournament))
SELECT {step}::BIGINT AS step, '{action}' AS action, tournament AS current_id,
       (SELECT count(*) FROM ranked WHERE ranked.tournament = newest.tournament) AS total_players,
       if(tournament IN (FROM stuck), NULL, (SELECT count(*) FROM own)) AS boards,
       (SELECT id1 FROM own WHERE id2 IS NULL) AS bye_player, (SELECT count(*) FROM stuck) AS exhausted_fields,
       (SELECT count(*) FROM {matches_table}) AS stored_matches,
       if(tournament IN (FROM stuck), 'no_bye_player', NULL) AS error
FROM newest)"""


QUERY_LIVE_STORE_SQL = f"""WITH {NEW_TOURNAMENT_CTES}, {build_registration_ctes()}, {reported('all_players')}
{_build_overview_sql(1, 'register_players', 'tournaments', 'match_records')}
UNION ALL {_build_overview_sql(2, 'report_matches', 'tournaments', 'all_matches')}
UNION ALL {_build_overview_sql(3, 'start_tournaments', 'all_tournaments', 'all_matches')}
UNION ALL SELECT 4, 'reset_store', NULL, NULL, NULL, NULL, 0, 0, 'no_tournament'"""


def query_live_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current tournament's metrics, store-wide totals and any ``error`` after each of four writes."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    jobs = (
        ingest.register_players,
        ingest.report_matches,
        ingest.start_tournaments,
        maintenance.reset_store,
    )
    steps = enumerate(_run_jobs_in_order(store, data_dir, *jobs), 1)
    overviews = [
        {"step": step, "action": action, **_get_store_overview(store)}
        for step, action in steps
    ]
    stop_view_refresh(spark)
    return spark.createDataFrame(
        overviews,
        """step long, action string, current_id long, total_players long, boards long, bye_player long,
           exhausted_fields long, stored_matches long, error string""",
    )


PAIRINGS_IN_SQL_SQL = f"""WITH {RANKING_CTES}, {build_pairing_ctes()}
SELECT boards.*, opponent IS NOT NULL AS rematch FROM boards LEFT JOIN met ON player_id = id1 AND opponent = id2
WHERE tournament = (SELECT max(id) FROM tournaments) ORDER BY board"""


def pairings_in_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL views for the current tournament's next pairings, with a ``rematch`` flag, in one lazy plan."""
    with register_store_views(
        create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    ) as views:
        return views.sql(_NEXT_ROUND_STATEMENT)


DELIVER_SQL_ANSWER_SQL = f"""WITH {RANKING_CTES}
SELECT row_number() OVER (ORDER BY s.tournament, s.player_id, opponent NULLS LAST) AS row_no,
       s.tournament, s.player_id, s.player_name, s.omw,
       opponent AS opponent_id, o.player_name AS opponent_name, o.wins AS opponent_wins
FROM ranked s JOIN (SELECT DISTINCT player_id, opponent FROM sat) USING (player_id)
LEFT JOIN ranked o ON o.player_id = opponent"""


def deliver_sql_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tie-break breakdown in SQL, write it to a directory and read it back, numbered by ``row_no``.

    Each player has one row per opponent, with that opponent's wins, plus one row with a null opponent for any byes.
    """
    output_dir = new_output_folder(spark, "answer")
    with register_store_views(
        create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    ) as views:
        write_query_result(views.sql(_TIE_BREAKS_STATEMENT), output_dir)
    return read_query_result(spark, output_dir)


def share_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write registrations, streamed reports and uploads concurrently, then query them through views opened beforehand.

    The three writers and the reader use separate sessions and share only the store path. Returns each appended row's
    ``feed``, ``source_id``, ``new_id`` and tournament, with the final standing of its player (``player1`` for a match).
    """
    initial_store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    root = initial_store.root
    last_player_id = initial_store.last_id("players")
    registration_session, stream_session, upload_session, reader_session = (
        with_settings(spark, {}) for _ in range(4)
    )
    reports = stream_table(
        stream_session, "match_reports", table_path(data_dir, "match_reports")
    )
    (registrations,), (lines,) = load_tables(
        registration_session, data_dir, "registrations"
    ), load_tables(upload_session, data_dir, "report_lines")
    with StoreViews(Store.open(reader_session, root)) as views:
        run_concurrently(
            spark,
            lambda: ingest.register_players(
                Store.open(registration_session, root), registrations
            ),
            lambda: record_reports(
                reports, root, last_player=last_player_id
            ).awaitTermination(),
            lambda: ingest.report_uploads(
                Store.open(upload_session, root), lines, last_player_id
            ),
        )
        return views.sql(_APPENDED_RECORDS_STATEMENT)
