"""Bulk ingestion of tournament requests, player registrations and match results.

Each input row is validated once. It is either stored under the next available id and recorded in a ledger table, or
quarantined with a rejection reason. Resubmitted rows are deduplicated against those two tables. Any number of these
jobs may write to a store concurrently.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from wallchart.functions.outcomes import outcome_columns
from wallchart.operators import intake
from wallchart.operators.tournaments import require_tournament
from wallchart.operators.uploads import deduplicate_reports, parse_lines
from wallchart.plans.transactions import transact
from wallchart.runtime.pruning import near
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import run_concurrently
from wallchart.runtime.skew import number_rows_where
from wallchart.sources.store import Store


class Feed(NamedTuple):
    """Configuration for an input feed: its key column and its ledger, quarantine and target record tables."""

    key: str
    ledger: str
    quarantine: str
    records: str | None = None

    @property
    def verdicts(self) -> tuple[str, str]:
        """The names of the ledger and quarantine tables, which together cover every processed row."""
        return self.ledger, self.quarantine


REQUESTS = Feed("request_id", "applied_requests", "refused_requests", "tournaments")
REGISTRATIONS = Feed(
    "registration_id", "applied_registrations", "refused_registrations", "players"
)
REPORTS = Feed("report_id", "applied_reports", "refused_reports", "match_records")
# Uploaded files assign report ids independently, so they need a separate ledger.
UPLOADS = Feed("report_id", "applied_uploads", "refused_uploads", "match_records")


class Receipts(NamedTuple):
    """Per-row outcomes of a write, including rows already processed in an earlier submission."""

    store: Store
    feed: Feed
    sent: DataFrame

    def _entered_in(self, table_name: str) -> DataFrame:
        ids = self.sent.select(self.feed.key)
        return self.store.rows_near(table_name, ids).join(
            ids.distinct(), self.feed.key, "left_semi"
        )

    def accepted(self) -> DataFrame:
        """Return each accepted row's source id, assigned ``id`` and ``tournament``."""
        ledger_rows = self._entered_in(self.feed.ledger)
        return (
            ledger_rows.withColumn("tournament", col("id"))
            if self.feed is REQUESTS
            else ledger_rows
        )

    def refused(self) -> DataFrame:
        """Return the rejected rows, each with its ``reason``."""
        return self._entered_in(self.feed.quarantine)

    def all(self) -> DataFrame:
        """Return ``source_id, accepted, new_id, tournament, reason`` for each distinct submitted id."""
        source_id_expr = f"{self.feed.key} AS source_id"
        accepted = self.accepted().selectExpr(
            source_id_expr, "true AS accepted", "id AS new_id", "tournament"
        )
        rejected = self.refused().selectExpr(
            source_id_expr, "false AS accepted", "reason"
        )
        return accepted.unionByName(rejected, allowMissingColumns=True)


def filter_unprocessed(store: Store, feed: Feed, rows: DataFrame) -> DataFrame:
    """Deduplicate rows by the feed key and drop those the store has already processed."""
    if feed.ledger not in store.folders and feed.quarantine not in store.folders:
        return intake.once(rows, feed.key)
    batch_ids = rows.select(feed.key)
    processed_ids = (
        store.table(feed.ledger)
        .select(feed.key)
        .union(store.table(feed.quarantine).select(feed.key))
    )
    # Find the duplicate ids first, so a small batch needs only a pruned scan of the ledger instead of a shuffle.
    duplicate_ids = processed_ids.where(near(feed.key, batch_ids)).join(
        batch_ids.distinct(), feed.key, "left_semi"
    )
    return materialize(
        intake.once(rows, feed.key).join(duplicate_ids, feed.key, "left_anti")
    )


def stage_validated(store: Store, feed: Feed, validated: DataFrame) -> None:
    """Append accepted rows with the next available ids and quarantine rejected rows. The caller must commit."""
    last_id = store.last_id(feed.records)
    numbered, accepted_count, rejected_count = number_rows_where(
        validated, isnull("reason"), [feed.key], "id", after=last_id
    )

    def quarantine_rejected() -> None:
        if rejected_count:
            store.append(feed.quarantine, intake.refused(numbered))

    def append_accepted() -> None:
        if accepted_count:
            accepted = intake.accepted(numbered)
            resolved = (
                accepted.withColumns(outcome_columns())
                if feed.records == "match_records"
                else accepted
            )
            store.append(feed.records, resolved, feed.ledger)
            store.save_last_id(feed.records, last_id + accepted_count)

    run_concurrently(store.spark, quarantine_rejected, append_accepted)


def _write(
    store: Store, feed: Feed, rows: DataFrame, stage: Callable[[Store], None]
) -> Receipts:
    transact(store, stage, reads=feed.verdicts)
    return Receipts(store.frozen(), feed, rows)


def start_tournaments(store: Store, requests: DataFrame) -> Receipts:
    """Create the requested tournaments with consecutive ids in request order; the last becomes the current one."""

    def stage(store: Store) -> None:
        stage_validated(
            store,
            REQUESTS,
            intake.validate_requests(filter_unprocessed(store, REQUESTS, requests)),
        )

    return _write(store, REQUESTS, requests, stage)


def stage_registrations(store: Store, registrations: DataFrame) -> None:
    """Validate and stage new registrations as in :func:`register_players`. The caller must commit."""
    unprocessed = filter_unprocessed(store, REGISTRATIONS, registrations)
    stage_validated(
        store,
        REGISTRATIONS,
        intake.validate_registrations(unprocessed, store.table("tournaments")),
    )


def register_players(store: Store, registrations: DataFrame) -> Receipts:
    """Register players with consecutive ids in registration order. Fails if no tournament exists."""

    def stage(store: Store) -> None:
        require_tournament(store.table("tournaments"))
        stage_registrations(store, registrations)

    return _write(store, REGISTRATIONS, registrations, stage)


def filter_players_as_of(players: DataFrame, last_player: int | None) -> DataFrame:
    """Return players with ids up to the high-water mark ``last_player``, or all players if it is None."""
    return players if last_player is None else players.where(col("id") <= last_player)


def _stage_reports(
    store: Store, feed: Feed, reports: DataFrame, last_player: int | None
) -> None:
    tournaments = store.table("tournaments")
    players = filter_players_as_of(store.table("players"), last_player)
    require_tournament(tournaments)
    stage_validated(
        store,
        feed,
        intake.validate_reports(
            filter_unprocessed(store, feed, reports), tournaments, players
        ),
    )


def report_matches(
    store: Store, reports: DataFrame, last_player: int | None = None
) -> Receipts:
    """Record reports as wins, draws and byes with consecutive ids in report order. Fails if no tournament exists.

    Player ids above ``last_player`` are treated as unknown, so a mistyped id cannot match a concurrent registration.
    """
    return _write(
        store,
        REPORTS,
        reports,
        lambda store: _stage_reports(store, REPORTS, reports, last_player),
    )


def _quarantine_malformed_lines(store: Store, parsed: DataFrame) -> None:
    malformed = parsed.where("status = 'malformed'").withColumnRenamed(
        "status", "reason"
    )
    store.merge(
        "refused_lines",
        malformed,
        ["file_name"],
        keys=parsed.select("file_name").distinct(),
    )


def report_uploads(
    store: Store, lines: DataFrame, last_player: int | None = None
) -> Receipts:
    """Ingest complete uploaded files as in :func:`report_matches`, keeping the first line for each report id.

    Malformed lines go to ``refused_lines`` and rejected reports to ``refused_uploads``, in the same commit.
    """
    parsed = materialize(parse_lines(lines))
    reports = materialize(deduplicate_reports(parsed.where("status = 'ok'")))

    def stage(store: Store) -> None:
        _stage_reports(store, UPLOADS, reports, last_player)
        _quarantine_malformed_lines(store, parsed)

    return _write(store, UPLOADS, reports, stage)


# The write handler for each feed, in dependency order.
WRITE_HANDLERS = {
    "tournament_requests": start_tournaments,
    "registrations": register_players,
    "match_reports": report_matches,
}


def load_report_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Write an upload's parsed lines to ``uploaded_reports`` and its malformed lines to ``refused_lines``.

    Returns every line with its status. Reloading a file replaces its previous lines and leaves other files unchanged.
    """
    parsed = materialize(parse_lines(lines))

    def stage(store: Store) -> None:
        file_names = parsed.select("file_name").distinct()
        store.merge(
            "uploaded_reports",
            parsed.where("status = 'ok'"),
            ["file_name"],
            keys=file_names,
        )
        _quarantine_malformed_lines(store, parsed)
        store.gather()

    transact(store, stage)
    return parsed.drop("line_text")
