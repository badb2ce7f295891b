"""Queries that reset, clear or export a store and report the outcome."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, lit, when

from wallchart.errors import PlayersInUseError
from wallchart.plans import maintenance
from wallchart.plans.dump import export_dump, read_dump
from wallchart.plans.views import register_store_views
from wallchart.queries.shared_sql import build_registration_ctes
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import Store
from wallchart.sources.tables import load_tables


def _compare_row_counts(
    before: dict[str, DataFrame], after: dict[str, DataFrame], store: Store
) -> DataFrame:
    reopened = Store.open(store.spark, store.root)
    next_id = coalesce(
        *[
            when(col("table_name") == name, reopened.last_id(name) + 1)
            for name in RECORD_TABLES
        ]
    )
    counts = maintenance.count_rows(before).toDF("table_name", "rows_before")
    counts = counts.join(
        maintenance.count_rows(after).toDF("table_name", "rows_after"), "table_name"
    )
    return counts.withColumn("next_id", next_id.cast("long"))


RESET_STORE_SQL = """
SELECT 'tournaments' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_after, 1::BIGINT AS next_id
FROM tournaments
UNION ALL SELECT 'players', count(*), 0, 1 FROM players
UNION ALL SELECT 'match_records', count(*), 0, 1 FROM match_records
UNION ALL SELECT 'standings', count(*), 0, NULL FROM players"""


def reset_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset a populated store and return before/after row counts per table and view, plus each table's next id."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    with register_store_views(store):
        before = {**store.records(), "standings": spark.table("standings")}
    with maintenance.reset_store(store):
        return _compare_row_counts(
            before, {**store.records(), "standings": spark.table("standings")}, store
        )


DELETE_MATCHES_SQL = """
SELECT 'tournaments' AS table_name, count(*) AS rows_before, count(*) AS rows_after, coalesce(max(id), 0) + 1 AS next_id
FROM tournaments
UNION ALL SELECT 'players', count(*), count(*), coalesce(max(id), 0) + 1 FROM players
UNION ALL SELECT 'match_records', count(*), 0, coalesce(max(id), 0) + 1 FROM match_records"""


def delete_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete all matches and return each table's before/after row counts and next id."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    before = store.records()
    maintenance.delete_matches(store)
    return _compare_row_counts(before, store.records(), store)


DELETE_PLAYERS_SQL = """
WITH sizes AS (
    SELECT (SELECT count(*) FROM tournaments) AS t, (SELECT count(*) FROM players) AS p,
           (SELECT count(*) FROM match_records) AS m,
           (SELECT count(*) FROM players
            WHERE id IN (SELECT unnest([player1, player2, winner]) FROM match_records)) AS named)
SELECT 1::BIGINT AS step, 'delete_players' AS action, named AS referenced_players, named > 0 AS refused,
       t AS tournament_rows, if(named > 0, p, 0) AS player_rows, m AS match_rows FROM sizes
UNION ALL SELECT 2, 'delete_matches', named, false, t, if(named > 0, p, 0), 0 FROM sizes
UNION ALL SELECT 3, 'delete_players', 0, false, t, 0, 0 FROM sizes"""


def _try_action(store: Store, step: int, action: Callable[[Store], None]) -> DataFrame:
    referenced_players = maintenance.referenced_players(store)
    refused = False
    try:
        action(store)
    except PlayersInUseError:
        refused = True
    tournaments, players, matches = (
        Store.open(store.spark, store.root).records().values()
    )
    tables_to_count = {
        "tournament_rows": tournaments,
        "player_rows": players,
        "match_rows": matches,
    }
    return referenced_players.select(
        lit(step).cast("long").alias("step"),
        lit(action.__name__).alias("action"),
        count("*").alias("referenced_players"),
        lit(refused).alias("refused"),
    ).withColumns(
        {name: df.select(count("*")).scalar() for name, df in tables_to_count.items()}
    )


def delete_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to delete all players, delete the matches that reference them, then retry. Return one row per step."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    actions = (
        maintenance.delete_players,
        maintenance.delete_matches,
        maintenance.delete_players,
    )
    return reduce(
        DataFrame.union,
        [_try_action(store, step, action) for step, action in enumerate(actions, 1)],
    )


CLEAR_AND_REGISTER_SQL = f"WITH {build_registration_ctes()} FROM new_players"


def clear_and_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start a new season from the pending registrations and return its players. Player ids are not reused."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    return maintenance.start_season(
        store, "next", *load_tables(spark, data_dir, "registrations")
    ).table("players")


EXPORT_DATABASE_DUMP_SQL = r"""
WITH named AS (
    SELECT *, row_number() OVER (PARTITION BY table_name ORDER BY id) AS n,
           name.replace('\', '\\').replace(chr(9), '\t').replace(chr(10), '\n').replace(chr(13), '\r') AS escaped
    FROM (SELECT 'tournaments' AS table_name, *, NULL AS tournament FROM tournaments
          UNION ALL SELECT 'players', * FROM players)),
t AS (FROM named WHERE table_name = 'tournaments'), p AS (FROM named WHERE table_name = 'players'),
m AS (SELECT *, row_number() OVER (ORDER BY id) AS n FROM match_records)
SELECT table_name, n AS id, id AS store_id, concat_ws(chr(9), n, escaped) AS line FROM t
UNION ALL SELECT 'players', p.n, p.id, concat_ws(chr(9), p.n, p.escaped, t.n) FROM p JOIN t ON t.id = p.tournament
UNION ALL SELECT 'matches', m.n, m.id,
                 concat_ws(chr(9), m.n, t.n, a.n, coalesce(b.n::VARCHAR, '\N'), coalesce(w.n::VARCHAR, '\N'))
FROM m JOIN t ON t.id = m.tournament JOIN p a ON a.id = player1
LEFT JOIN p b ON b.id = player2 LEFT JOIN p w ON w.id = winner"""


def export_database_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the records as bulk-load files for a database with 32-bit ids, then read the lines back."""
    destination = new_output_folder(spark, "dump")
    export_dump(create_store_from_tables(spark, data_dir, *RECORD_TABLES), destination)
    return read_dump(spark, destination)
