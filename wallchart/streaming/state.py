"""Lookup tables that keep a streaming batch's cost proportional to its size, regardless of the amount of history.

A batch looks up rows by a few ids. Each lookup reads a narrow table that is stored sorted by that id, with the
batch's id ranges pushed down to the scan, so that Parquet skips the rest.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wallchart.operators.intake import validate_reports
from wallchart.operators.tournaments import get_latest_tournament_id
from wallchart.plans.ingest import Feed, filter_unprocessed
from wallchart.runtime.pruning import near
from wallchart.runtime.session import run_concurrently
from wallchart.sources.store import Store


def sync_extract(
    source: Store,
    source_table: str,
    own: Store,
    target_table: str,
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> bool:
    """Incrementally sync ``target_table`` with the transformed rows of ``source_table``. Return True if updated."""
    offset = source.mark(source_table)
    if own.notes.get(target_table) == offset:
        return False
    if (
        target_table in own.notes
        and (new_rows := source.added_since(source_table, own.notes[target_table]))
        is not None
    ):
        own.append_for_lookup(target_table, transform(new_rows))
    else:
        own.withdraw(target_table)
        own.replace(target_table, transform(source.table(source_table)), ranged=True)
    own.notes[target_table] = offset
    return True


def sync_known_ids(main_store: Store, own: Store, players: bool = True) -> None:
    """Sync a stream's lookup tables of tournaments, and optionally players, with the main store."""
    if sync_extract(main_store, "tournaments", own, "known_tournaments"):
        own.notes["current_tournament"] = get_latest_tournament_id(
            own.table("known_tournaments")
        )
    if players:
        sync_extract(main_store, "players", own, "known_players")


def tournaments_for(own: Store, batch: DataFrame) -> DataFrame:
    """Return stored tournament ids, including at least the current one and those referenced by the batch."""
    is_current = col("id") == own.notes["current_tournament"]
    return own.table("known_tournaments").where(
        near("id", batch.select("tournament")) | is_current
    )


def players_for(own: Store, reports: DataFrame) -> DataFrame:
    """Return stored player ids, including at least those referenced by the reports."""
    return own.rows_near(
        "known_players", reports.selectExpr("stack(2, player1, player2)")
    )


def validate_new_reports(own: Store, feed: Feed, batch: DataFrame) -> DataFrame:
    """Return the batch's unprocessed reports, each with its rejection reason, if any."""
    lookups = (
        lambda: filter_unprocessed(own, feed, batch),
        lambda: tournaments_for(own, batch),
        lambda: players_for(own, batch),
    )
    return validate_reports(*run_concurrently(own.spark, *lookups))
