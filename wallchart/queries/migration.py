"""Queries that import a database dump into a store and reconcile it with another copy of the records."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators.comparison import compare_records
from wallchart.plans import archive, dump
from wallchart.queries.archive import TRIAGED_CTE
from wallchart.queries.shared_sql import build_ranking_ctes
from wallchart.queries.workspace import new_output_folder
from wallchart.runtime.session import run_concurrently
from wallchart.sources.store import Store
from wallchart.sources.tables import load_tables, load_archive

_IMPORT_CTES = rf"""
split AS (
    SELECT line_id, table_name, string_split(line_text, chr(9)) AS f,
           CASE table_name WHEN 'tournaments' THEN [f[1]] WHEN 'players' THEN [f[1], f[3]] ELSE f END AS numbers,
           if(table_name = 'matches', NULL, nullif(f[2], '\N')) AS spelled
    FROM dump_lines),
readable AS (
    SELECT line_id, table_name, list_transform(numbers, lambda x: try_cast(x AS BIGINT)) AS n,
           array_to_string(list_transform(
               regexp_extract_all(spelled, '(?s)\\.|[^\\]*'),
               lambda x: if(x[1] = '\', chr([92, 8, 12, 10, 13, 9, 11][strpos('\bfnrtv', x[2])]), x)), '') AS name
    FROM split
    WHERE len(f) = CASE table_name WHEN 'tournaments' THEN 2 WHEN 'players' THEN 3 WHEN 'matches' THEN 5 END
      AND list_bool_and(list_transform(
              numbers,
              lambda x: x = '\N' OR (regexp_full_match(x, '-?[0-9]+') AND try_cast(x AS INTEGER) IS NOT NULL)))
      AND regexp_full_match(coalesce(spelled, ''), '([^\\\r\n]|\\[\\bfnrtv])*')),
decoded AS (
    SELECT line_id, table_name, n[1] AS id, name, n[2] AS tournament, n[3] AS player1, n[4] AS player2, n[5] AS winner
    FROM readable),
imported AS (
    WITH archive_tournaments AS (SELECT id, name FROM decoded WHERE table_name = 'tournaments'),
    archive_players AS (SELECT id, name, tournament FROM decoded WHERE table_name = 'players'),
    archive_matches AS (SELECT id, tournament, player1, player2, winner FROM decoded WHERE table_name = 'matches'),
    {TRIAGED_CTE} SELECT * REPLACE (replace(table_name, 'archive_', '') AS table_name) FROM triaged)"""

IMPORT_DATABASE_DUMP_SQL = f"""WITH {_IMPORT_CTES}
SELECT line_id, l.table_name, d.* EXCLUDE (line_id, table_name), coalesce(status, 'malformed') AS status
FROM dump_lines l LEFT JOIN decoded d USING (line_id)
LEFT JOIN imported i ON (i.table_name, i.id, i.name, i.tournament, i.player1, i.player2, i.winner)
   IS NOT DISTINCT FROM (d.table_name, d.id, d.name, d.tournament, d.player1, d.player2, d.winner)"""


def _import_dump_lines(lines: DataFrame, label: str) -> Store:
    store = Store(lines.sparkSession, new_output_folder(lines.sparkSession, "store"))
    dump.import_dump(store, lines, label).close()
    return store


def import_database_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the valid rows of a database dump into a new store and return each line's parsed values and status."""
    (lines,) = load_tables(spark, data_dir, "dump_lines")
    return dump.build_import_report(_import_dump_lines(lines, data_dir), lines)


def _build_unpivot_sql(triaged_cte: str) -> str:
    """Build SQL that unpivots a store's loaded rows and standings to ``table_name, id, column_name, value``."""
    return f"""(WITH loaded AS (SELECT * EXCLUDE (status) FROM {triaged_cte} WHERE status = 'loaded'),
field AS (FROM loaded WHERE table_name = 'players'), log AS (FROM loaded WHERE table_name = 'matches'),
{build_ranking_ctes('field', 'log')},
every_row AS (
    FROM loaded UNION ALL BY NAME
    SELECT 'standings' AS table_name, player_id AS id, tournament, player_name, wins, total_matches, omw FROM ranked)
FROM (SELECT table_name, id, COLUMNS(* EXCLUDE (table_name, id))::VARCHAR FROM every_row)
UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (table_name, id)))))"""


COMPARE_STORES_SQL = f"""WITH {_IMPORT_CTES},
restored AS (WITH {TRIAGED_CTE} SELECT * REPLACE (replace(table_name, 'archive_', '') AS table_name) FROM triaged)
SELECT table_name, id,
       CASE WHEN count(b.id) = 0 THEN 'only_archive' WHEN count(a.id) = 0 THEN 'only_dump' ELSE 'changed' END
           AS difference,
       if(difference = 'changed', string_agg(column_name, ',' ORDER BY column_name), NULL) AS changed_columns
FROM {_build_unpivot_sql('restored')} a FULL JOIN {_build_unpivot_sql('imported')} b USING (table_name, id, column_name)
WHERE a.value IS DISTINCT FROM b.value GROUP BY 1, 2"""


def compare_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records and standings that differ between the archive and the database dump, using valid rows only."""
    archive_store = Store(spark, new_output_folder(spark, "store"))
    dump_store, _ = run_concurrently(
        spark,
        lambda: _import_dump_lines(
            *load_tables(spark, data_dir, "dump_lines"), data_dir
        ),
        lambda: archive.restore_archive(
            archive_store, load_archive(spark, data_dir), data_dir
        ),
    )
    return compare_records(
        archive_store.records(), dump_store.records(), ("archive", "dump")
    )
