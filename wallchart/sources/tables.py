"""Batch and streaming Parquet readers with explicit schemas."""

import re
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wallchart.errors import NoTournamentError, StoreError
from wallchart.runtime import files
from wallchart.runtime.pruning import Ranges, in_ranges
from wallchart.runtime.session import with_settings
from wallchart.schemas import ARCHIVE_TABLES, RECORD_TABLES, SCHEMAS
from wallchart.sources.warehouse import Warehouse

# A data folder, or a mapping from table name to paths, such as a Warehouse or the result of Store.as_source().
Source = str | Mapping[str, Sequence[str]]

_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in a data folder. It may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def table_paths(source: Source, name: str) -> Sequence[str]:
    """Return the files and folders that make up a table."""
    if isinstance(source, str):
        return [table_path(source, name)]
    if name not in source:
        raise StoreError(
            f"This query reads {name}, but a store offers only {', '.join(source)}."
        )
    return source[name]


def read_table(spark: SparkSession, name: str, *paths: str) -> DataFrame:
    """Read ``paths`` with the schema of table ``name``. Without paths, return an empty DataFrame with that schema."""
    schema = SCHEMAS[name]
    if paths:
        return spark.read.schema(schema).parquet(*paths)
    null_columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_columns).where("false")


def load_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read the named tables."""

    def load_table(name: str) -> DataFrame:
        if name == "players" and isinstance(source, Warehouse):
            return source.players(spark)
        return read_table(spark, name, *table_paths(source, name))

    return list(map(load_table, names))


def get_current_tournament_id(spark: SparkSession, source: Source) -> int:
    """Return the id of the latest tournament, which must exist. Uses footer statistics for files written by Spark."""
    paths = table_paths(source, "tournaments")
    has_statistics = all(files.exists(spark, f"{path}/_SUCCESS") for path in paths)
    session = (
        with_settings(spark, _AGGREGATE_PUSHDOWN_SETTINGS) if has_statistics else spark
    )
    (tournament_id,) = (
        read_table(session, "tournaments", *paths).agg(F.max("id")).first()
    )
    if tournament_id is None:
        raise NoTournamentError()
    return tournament_id


def make_match_reader(
    spark: SparkSession, source: Source
) -> Callable[[Ranges], DataFrame]:
    """Return a function that reads matches by tournament id ranges, pruning as much as the source allows."""
    if isinstance(source, Warehouse):
        return lambda tournament_ranges: source.matches_in(spark, tournament_ranges)
    (matches,) = load_tables(spark, source, "match_records")
    return lambda tournament_ranges: matches.where(
        in_ranges("tournament", tournament_ranges)
    )


def load_players_and_matches(spark: SparkSession, source: Source) -> list[DataFrame]:
    """Read the ``players`` and ``match_records`` tables."""
    return load_tables(spark, source, "players", "match_records")


def load_archive(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three archive tables in a folder, keyed by the name of the corresponding record table."""
    return dict(zip(RECORD_TABLES, load_tables(spark, folder, *ARCHIVE_TABLES)))


def stream_table(
    spark: SparkSession, name: str, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``path`` as a stream. It may be a landing folder or a single file."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder, whereas a glob can also match a single file.
    return reader.parquet(re.sub(r"\.parquet$", ".{parquet}", path))
