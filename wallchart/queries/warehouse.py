"""Queries that write the records to a warehouse and compute standings from it."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.queries import standings
from wallchart.queries.workspace import new_output_folder
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.tables import Source, load_tables
from wallchart.sources.warehouse import Warehouse


def _build_warehouse(spark: SparkSession, source: Source) -> Warehouse:
    tables = dict(zip(RECORD_TABLES, load_tables(spark, source, *RECORD_TABLES)))
    return Warehouse.write(tables, new_output_folder(spark, "warehouse"))


WAREHOUSE_STANDINGS_SQL = standings.STANDINGS_SQL


def warehouse_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all standings from a new warehouse. The bucketed players table is joined without being shuffled."""
    return standings.standings(spark, _build_warehouse(spark, data_dir))


WAREHOUSE_PLAYER_STANDINGS_SQL = standings.PLAYER_STANDINGS_SQL


def warehouse_player_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the current tournament's standings from a new warehouse.

    Partition pruning limits the scan to this tournament and any others that its players' opponents are registered in.
    """
    return standings.player_standings(spark, _build_warehouse(spark, data_dir))
