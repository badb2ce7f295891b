"""Jobs that update standings, generate pairings and advance tournament rounds."""

from uuid import uuid4

from pyspark.sql import DataFrame

from wallchart.operators.incremental import (
    compute_standings_updates,
    build_initial_standings,
)
from wallchart.operators.pairing import exhausted_fields, swiss_pairings
from wallchart.operators.standings import standings
from wallchart.plans import ingest
from wallchart.plans.transactions import transact
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import run_concurrently
from wallchart.sources.sheets import write_sheets
from wallchart.sources.store import Store


def stage_standings(store: Store) -> DataFrame:
    """Refresh the stored ``standings`` from the record tables without committing, and return the rows written.

    If changes since the last refresh were append-only, only new and affected players are upserted.
    """
    previous_checkpoint = store.notes.get("standings")
    current_checkpoint = store.notes["standings"] = {
        name: store.mark(name) for name in ("players", "match_records")
    }
    if previous_checkpoint == current_checkpoint:
        return store.table("standings").limit(0)
    if not previous_checkpoint or not store.has_grown_from(previous_checkpoint):
        return store.replace(
            "standings", standings(store.table("players"), store.table("match_records"))
        )

    initial_standings = build_initial_standings(
        store.added_since("players", previous_checkpoint["players"])
    )
    updates = compute_standings_updates(
        lambda ids: store.rows_near("standings", ids).union(initial_standings),
        store.as_of("match_records", previous_checkpoint["match_records"]),
        store.added_since("match_records", previous_checkpoint["match_records"]),
    )
    if previous_checkpoint["players"] != current_checkpoint["players"]:
        updates = materialize(updates)
        updates = updates.unionByName(
            initial_standings.join(updates, "player_id", "left_anti")
        )
    return store.merge("standings", updates, ["player_id"])


def upsert_standings(
    store: Store, reports: DataFrame, registrations: DataFrame
) -> None:
    """Ingest match reports, then registrations, and upsert the resulting changes into ``standings``."""

    def publish(store: Store) -> None:
        stage_standings(store)
        store.gather()

    ingest.report_matches(store, reports)
    ingest.register_players(store, registrations)
    transact(store, publish)


def pair_next_round(store: Store) -> DataFrame:
    """Publish ``standings``, ``boards`` and ``skipped_tournaments`` (those with no byes left) from one snapshot."""

    def publish(store: Store) -> DataFrame:
        stage_standings(store)
        standings_df = store.table("standings")
        boards, _ = run_concurrently(
            store.spark,
            lambda: store.replace("boards", swiss_pairings(standings_df)),
            lambda: store.replace(
                "skipped_tournaments", exhausted_fields(standings_df)
            ),
        )
        store.gather()
        return boards

    return transact(store, publish)


def close_round(store: Store, reports: DataFrame) -> DataFrame:
    """Record a round's results, pair the next round, and return the new boards."""
    ingest.report_matches(store, reports)
    return pair_next_round(store)


def open_tournaments(
    store: Store, requests: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Start tournaments, register players, and publish the ``first_round_boards`` of the requested tournaments."""

    def register_and_pair(store: Store) -> DataFrame:
        ingest.stage_registrations(store, registrations)
        applied_requests = store.table("applied_requests").join(
            requests.select("request_id").distinct(), "request_id"
        )
        entrants = store.table("players").join(
            applied_requests.selectExpr("id AS tournament"), "tournament", "left_semi"
        )
        pairings = swiss_pairings(build_initial_standings(materialize(entrants)))
        boards = store.merge("first_round_boards", pairings, ["tournament"])
        store.gather()
        return boards

    ingest.start_tournaments(store, requests)
    return transact(store, register_and_pair, reads=ingest.REGISTRATIONS.verdicts)


def export_sheets(boards: DataFrame, tournaments: DataFrame, destination: str) -> str:
    """Export boards as CSV sheets to a new versioned folder under ``destination``, and return its path.

    The new version replaces the previous one only once fully written, so readers never see a mix of versions.
    """
    export_store = Store(boards.sparkSession, destination)
    export_store.notes["sheets"] = (
        f"sheets/{export_store.version + 1:06d}-{uuid4().hex[:8]}"
    )
    write_sheets(boards, tournaments, get_current_sheets_path(export_store))
    export_store.commit()
    return get_current_sheets_path(export_store)


def get_current_sheets_path(export_store: Store) -> str:
    """Return the path to the current version of the exported sheets."""
    return f"{export_store.root}/{export_store.notes['sheets']}"
