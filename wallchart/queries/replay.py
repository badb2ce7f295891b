"""Queries that replay call logs from other sites."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators.replay import reconstruct_pairings, replay
from wallchart.operators.standings import standings
from wallchart.plans.archive import rebuild_sites
from wallchart.queries.workspace import new_output_folder
from wallchart.runtime.scratch import materialize
from wallchart.sources.store import Store
from wallchart.sources.tables import load_tables


def replay_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged call's result (an id or count) or its rejection reason."""
    return replay(*load_tables(spark, data_dir, "call_log")).select(
        "call_id", "site_id", "result", "reason"
    )


def replay_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each site's records from its call log and return the final standings."""
    store = Store(spark, new_output_folder(spark, "sites"))
    rebuild_sites(store, *load_tables(spark, data_dir, "call_log"))
    return standings(
        store.table("site_players"), store.table("site_matches"), scope=["site_id"]
    ).drop("byes")


def replay_pairings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the pairings as of each logged pairing call, for resolving disputes about past rounds."""
    return reconstruct_pairings(
        materialize(replay(*load_tables(spark, data_dir, "call_log")))
    )
