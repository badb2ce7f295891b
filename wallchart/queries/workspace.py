"""Output stores for queries that write, so the source data folder is never modified."""

import logging

from pyspark.sql import SparkSession

from wallchart.runtime.scratch import new_folder
from wallchart.sources.store import Store
from wallchart.sources.tables import Source, table_paths

log = logging.getLogger(__name__)


def new_output_folder(spark: SparkSession, label: str) -> str:
    """Log and return a new path under ``spark.checkpoint.dir``. Output is retained so quarantines can be inspected."""
    folder = new_folder(spark, label)
    log.info("Writing the %s to %s", label, folder)
    return folder


def create_store_from_tables(
    spark: SparkSession, data_dir: Source, *table_names: str
) -> Store:
    """Create a store that references the given tables in the data folder without copying them."""
    return Store.adopt(
        spark,
        new_output_folder(spark, "store"),
        {name: table_paths(data_dir, name) for name in table_names},
    )
