"""Export and import records as tab-separated bulk-load files for a relational database with 32-bit ids.

    <dump>/tournaments, players, matches   text files without headers, one row per line
    <dump>/id_map                          Parquet: table_name, store_id, id
    <dump>/next_ids.json                   next value of each database id sequence; written last

An export renumbers rows from 1 in stored id order, which preserves all rankings and pairings. An import keeps the
source ids and requires only the text files.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, substring_index

from wallchart.errors import StoreError
from wallchart.functions.bulk_text import escape_field, line
from wallchart.operators.dump_lines import (
    VALUE_COLUMNS,
    decode_lines,
    split_decoded_records,
)
from wallchart.operators.integrity import REFERENCES, loadable, stack_tables, triage
from wallchart.plans.archive import populate_store
from wallchart.plans.transactions import transact
from wallchart.plans.views import StoreViews, register_store_views
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize, scratch_scope
from wallchart.runtime.skew import join_lookup, number_rows
from wallchart.schemas import DATABASE_TABLE_NAMES, SCHEMAS
from wallchart.sources.store import Store

MAX_ID = 2**31 - 1


def _encode_line(columns: list[str]) -> Column:
    return line(
        [
            (
                escape_field(col(column))
                if column == "name"
                else col(column).cast("string")
            )
            for column in columns
        ]
    )


def export_dump(store: Store, destination: str) -> None:
    """Export the store's current state to the new folder ``destination``. Fails before writing if ids would overflow."""
    records = store.records()
    row_counts = {
        DATABASE_TABLE_NAMES[name]: df.count() for name, df in records.items()
    }
    if oversized_tables := [
        name for name, row_count in row_counts.items() if row_count > MAX_ID
    ]:
        raise StoreError(
            f"There are too many {' and '.join(oversized_tables)} for 32-bit ids."
        )
    if files.exists(store.spark, destination):
        raise StoreError(
            f"There is something at {destination} already; export into a new folder."
        )

    id_maps: dict[str, DataFrame] = {}
    with scratch_scope(store.spark):
        for name, df in records.items():
            df, _ = number_rows(
                df.withColumnRenamed("id", "store_id"), ["store_id"], "id"
            )
            id_maps[name] = df.select("store_id", "id")
            for parent, foreign_keys in REFERENCES[name].items():
                for column in foreign_keys:
                    df = join_lookup(
                        df, id_maps[parent].toDF(column, "new_id"), [column], "left"
                    )
                    df = df.drop(column).withColumnRenamed("new_id", column)
            df.select(_encode_line(SCHEMAS[name].names)).write.text(
                f"{destination}/{DATABASE_TABLE_NAMES[name]}", lineSep="\n"
            )
        labeled_id_maps = [
            id_map.select(lit(DATABASE_TABLE_NAMES[name]).alias("table_name"), "*")
            for name, id_map in id_maps.items()
        ]
        reduce(DataFrame.union, labeled_id_maps).write.parquet(f"{destination}/id_map")
    next_ids = {name: row_count + 1 for name, row_count in row_counts.items()}
    files.create_text(store.spark, f"{destination}/next_ids.json", json.dumps(next_ids))


def _read_table_files(spark: SparkSession, folder: str, *more: str) -> DataFrame:
    tables = [
        spark.read.text(f"{folder}/{name}", lineSep="\n").selectExpr(
            f"'{name}' AS table_name", "value", *more
        )
        for name in DATABASE_TABLE_NAMES.values()
    ]
    return reduce(DataFrame.union, tables)


def read_dump(spark: SparkSession, destination: str) -> DataFrame:
    """Return ``table_name, id, store_id, line`` for every line of an exported dump."""
    lines = _read_table_files(spark, destination).withColumn(
        "id", substring_index("value", "\t", 1).cast("long")
    )
    mapped = lines.join(
        spark.read.parquet(f"{destination}/id_map"), ["table_name", "id"]
    )
    return mapped.selectExpr("table_name", "id", "store_id", "value AS line")


def read_dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dump with one file or folder per table as ``line_id, table_name, line_text``, numbered in read order."""
    position_exprs = (
        "_metadata.file_name",
        "_metadata.file_block_start",
        "monotonically_increasing_id() AS read_as",
    )
    sort_columns = ["table_name", "file_name", "file_block_start", "read_as"]
    numbered, _ = number_rows(
        materialize(_read_table_files(spark, folder, *position_exprs)),
        sort_columns,
        "line_id",
    )
    return numbered.selectExpr("line_id", "table_name", "value AS line_text")


def _stage_import(store: Store, lines: DataFrame, label: str) -> None:
    if store.notes.get("dump") == label:
        return
    if not store.is_unused():
        raise StoreError(
            f"The store at {store.root} is in use; import the dump into a new one."
        )
    decoded = materialize(decode_lines(lines))
    validated = triage(split_decoded_records(decoded))
    populate_store(store, {name: loadable(df) for name, df in validated.items()})

    # Using a struct as the join key makes the comparison null-safe.
    join_key = struct("table_name", *VALUE_COLUMNS).alias("row")
    violations = (
        stack_tables(validated, list(DATABASE_TABLE_NAMES.values()))
        .where("status != 'loaded'")
        .select(join_key, "status")
    )
    invalid_lines = join_lookup(
        decoded.where("readable").select(*lines.columns, join_key), violations, ["row"]
    ).drop("row")
    malformed_lines = decoded.where("NOT readable").select(
        *lines.columns, lit("malformed").alias("status")
    )
    store.replace("refused_dump_lines", invalid_lines.unionByName(malformed_lines))
    store.notes["dump"] = label


def import_dump(store: Store, lines: DataFrame, label: str) -> StoreViews:
    """Load ``line_id, table_name, line_text`` rows into an empty store and register its SQL views.

    The load is skipped if ``label`` was already imported. Ids are preserved, and lines that decode to the same row
    are deduplicated. Malformed lines, and those whose row violates a constraint or depends on one that does, are
    quarantined in ``refused_dump_lines`` with their text and ``status``.
    """
    transact(store, lambda store: _stage_import(store, lines, label), reads=SCHEMAS)
    return register_store_views(store)


def build_import_report(store: Store, lines: DataFrame) -> DataFrame:
    """Return ``line_id, table_name``, the decoded values and the import ``status`` for each line."""
    quarantined = store.table("refused_dump_lines").select("line_id", "status")
    with_status = (
        decode_lines(lines)
        .join(quarantined, "line_id", "left")
        .fillna("loaded", "status")
    )
    return with_status.select("line_id", "table_name", *VALUE_COLUMNS, "status")
