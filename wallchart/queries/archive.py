"""Queries that validate, restore and merge an archive."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators import integrity
from wallchart.plans import archive
from wallchart.queries.workspace import new_output_folder, create_store_from_tables
from wallchart.schemas import ARCHIVE_TABLES, RECORD_TABLES
from wallchart.sources.store import Store
from wallchart.sources.tables import load_archive

_ARCHIVE_ROWS_CTE = """
archived AS (
    SELECT 'archive_tournaments' AS table_name, * FROM archive_tournaments
    UNION ALL BY NAME SELECT 'archive_players' AS table_name, * FROM archive_players
    UNION ALL BY NAME SELECT 'archive_matches' AS table_name, * FROM archive_matches)"""

INTEGRITY_VIOLATIONS_SQL = f"""WITH {_ARCHIVE_ROWS_CTE},
known AS (SELECT id FROM archive_players WHERE id IS NOT NULL)
SELECT table_name, id AS row_id, 'id' AS column_name, 'duplicate_id' AS rule
FROM archived WHERE id IS NOT NULL GROUP BY table_name, id HAVING count(*) > 1
UNION ALL SELECT table_name, id, 'id', 'not_null' FROM archived WHERE id IS NULL
UNION ALL SELECT table_name, id, 'name', 'not_null' FROM archived WHERE name IS NULL AND table_name != 'archive_matches'
UNION ALL SELECT table_name, id, 'tournament', 'not_null' FROM archived
    WHERE tournament IS NULL AND table_name != 'archive_tournaments'
UNION ALL SELECT 'archive_matches', id, 'player1', 'not_null' FROM archive_matches WHERE player1 IS NULL
UNION ALL SELECT table_name, id, 'player2', 'self_play' FROM archived WHERE player1 = player2
UNION ALL SELECT table_name, a.id, 'tournament', 'foreign_key'
    FROM archived a ANTI JOIN archive_tournaments t ON t.id = tournament WHERE tournament IS NOT NULL
UNION ALL SELECT 'archive_matches', m.id, seat, 'foreign_key'
    FROM (UNPIVOT archive_matches ON player1, player2, winner INTO NAME seat VALUE player) m
    ANTI JOIN known ON known.id = player"""


def integrity_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per constraint violation in the archive."""
    return integrity.integrity_violations(load_archive(spark, data_dir), ARCHIVE_TABLES)


TRIAGED_CTE = f"""{_ARCHIVE_ROWS_CTE},
checked AS (
    SELECT *,
           CASE WHEN id IS NULL OR if(table_name = 'archive_matches', player1 IS NULL, name IS NULL)
                     OR (tournament IS NULL AND table_name != 'archive_tournaments') THEN 'not_null'
                WHEN count(*) OVER (PARTITION BY table_name, id) > 1 THEN 'duplicate_id'
                WHEN player1 = player2 THEN 'self_play' END AS fault
    FROM (SELECT DISTINCT * FROM archived)),
events AS (SELECT id FROM checked WHERE table_name = 'archive_tournaments' AND fault IS NULL),
people AS (
    SELECT id FROM checked WHERE table_name = 'archive_players' AND fault IS NULL AND tournament IN (FROM events)),
triaged AS (
    SELECT * EXCLUDE (fault),
           coalesce(fault, if((tournament IS NULL OR tournament IN (FROM events))
                              AND (player1 IS NULL OR player1 IN (FROM people))
                              AND (player2 IS NULL OR player2 IN (FROM people))
                              AND (winner IS NULL OR winner IN (FROM people)), 'loaded', 'foreign_key')) AS status
    FROM checked)"""

RESTORE_ARCHIVE_SQL = f"WITH {TRIAGED_CTE} FROM triaged"


def restore_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archive's valid rows to a new store and return the loaded and rejected rows with their status."""
    store = Store(spark, new_output_folder(spark, "store"))
    archive.restore_archive(store, load_archive(spark, data_dir), label=data_dir)
    loaded_rows = integrity.stack_tables(store.records(), ARCHIVE_TABLES).selectExpr(
        "*", "'loaded' AS status"
    )
    return loaded_rows.unionByName(store.table("refused_archive_rows"))


MERGE_ARCHIVE_SQL = f"""WITH {TRIAGED_CTE},
targets(table_name, target, last_id) AS (
    SELECT 'archive_tournaments', 'tournaments', max(id) FROM tournaments
    UNION ALL SELECT 'archive_players', 'players', max(id) FROM players
    UNION ALL SELECT 'archive_matches', 'match_records', max(id) FROM match_records),
moved AS (
    SELECT *, coalesce(last_id, 0) + row_number() OVER (PARTITION BY target ORDER BY id) AS new_id
    FROM triaged JOIN targets USING (table_name) WHERE status = 'loaded'),
moved_events AS (FROM moved WHERE target = 'tournaments'), moved_people AS (FROM moved WHERE target = 'players')
SELECT m.target AS table_name, m.new_id AS id, m.id AS archive_id, m.name, t.new_id AS tournament,
       a.new_id AS player1, b.new_id AS player2, w.new_id AS winner
FROM moved m LEFT JOIN moved_events t ON t.id = m.tournament LEFT JOIN moved_people a ON a.id = m.player1
LEFT JOIN moved_people b ON b.id = m.player2 LEFT JOIN moved_people w ON w.id = m.winner"""


def merge_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the archive's valid rows to the store and return them with their new and original ids."""
    store = create_store_from_tables(spark, data_dir, *RECORD_TABLES)
    pre_merge_marks = {name: store.mark(name) for name in RECORD_TABLES}
    archive.merge_archive(store, load_archive(spark, data_dir), label=data_dir)
    added_rows = integrity.stack_tables(
        {name: store.added_since(name, pre_merge_marks[name]) for name in RECORD_TABLES}
    )
    return (
        store.table("archive_ids")
        .drop("archive")
        .join(added_rows, ["table_name", "id"])
    )
