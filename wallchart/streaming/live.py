"""Streaming jobs that write to the main store and keep its derived tables up to date."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wallchart.operators.intake import validate_registrations
from wallchart.operators.pairing import swiss_pairings
from wallchart.plans.ingest import (
    REGISTRATIONS,
    REPORTS,
    stage_validated,
    filter_unprocessed,
)
from wallchart.runtime.pruning import near
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import run_concurrently
from wallchart.runtime.skew import join_lookup
from wallchart.sources.store import Store
from wallchart.streaming.recorder import record_reports
from wallchart.streaming.runner import follow
from wallchart.streaming.scoreboard import Scoreboard, PostUpdateHook
from wallchart.streaming.state import sync_extract, sync_known_ids, tournaments_for


def _publish_boards(store: Store, changed: DataFrame | None) -> None:
    """Recompute ``live_boards`` for reporting tournaments whose standings changed, or all if ``changed`` is None.

    This includes tournaments whose tie-breaks change because of a guest player. If a tournament has run out of byes,
    its pairings are deleted.
    """

    def find_new_tournaments(ledger: DataFrame) -> DataFrame:
        tournament_ids = ledger.select("tournament")
        return tournament_ids.distinct().join(
            store.rows_near("reporting_tournaments", tournament_ids),
            "tournament",
            "left_anti",
        )

    sync_extract(store, "players", store, "field_members")
    if REPORTS.ledger not in store.folders:
        return
    sync_extract(
        store, REPORTS.ledger, store, "reporting_tournaments", find_new_tournaments
    )
    if changed is None:
        tournaments_to_pair = store.table("reporting_tournaments")
        standings = store.table("standings").where(
            near("tournament", tournaments_to_pair)
        )
    else:
        changed_tournaments = changed.select("tournament")
        reporting_tournaments = store.rows_near(
            "reporting_tournaments", changed_tournaments
        )
        tournaments_to_pair = materialize(
            reporting_tournaments.join(
                changed_tournaments.distinct(), "tournament", "left_semi"
            )
        )
        members = join_lookup(
            store.rows_near("field_members", tournaments_to_pair),
            tournaments_to_pair,
            ["tournament"],
            "left_semi",
        )
        standings = store.rows_near("standings", members.select("id"))
    standings_to_pair = materialize(
        join_lookup(standings, tournaments_to_pair, ["tournament"], "left_semi")
    )
    store.merge(
        "live_boards",
        swiss_pairings(standings_to_pair),
        ["tournament"],
        keys=tournaments_to_pair,
    )


def _publish_field_sizes(store: Store) -> None:
    """Update ``field_sizes``: each tournament's player count, whether it is odd, and how many came from the feed."""
    count_exprs = {
        "tournaments": ("id", "0L", "0L"),
        "players": ("tournament", "0L", "1L"),
        "applied_registrations": ("tournament", "1L", "0L"),
    }
    previous_offsets = store.notes.get("field_sizes", {})
    current_offsets = store.notes["field_sizes"] = {
        name: store.mark(name) for name in count_exprs
    }
    if previous_offsets == current_offsets:
        return
    new_rows = {
        name: store.added_since(name, offset)
        for name, offset in previous_offsets.items()
    }
    full_refresh = not previous_offsets or any(
        rows is None for rows in new_rows.values()
    )
    increments = [
        (store.table(name) if full_refresh else new_rows[name]).selectExpr(
            *count_exprs[name]
        )
        for name in count_exprs
    ]
    counts = reduce(DataFrame.union, increments).toDF(
        "tournament", "new_players", "total_players"
    )
    if not full_refresh:
        tournament_ids = counts.select("tournament")
        existing_sizes = store.rows_near("field_sizes", tournament_ids).join(
            tournament_ids.distinct(), "tournament", "left_semi"
        )
        counts = counts.union(existing_sizes.drop("needs_bye"))
    sizes = counts.groupBy("tournament").agg(
        *[F.sum(column).alias(column) for column in counts.columns[1:]]
    )
    sizes = sizes.withColumn("needs_bye", col("total_players") % 2 == 1)
    if full_refresh:
        store.replace("field_sizes", sizes, ranged=True)
    else:
        store.merge("field_sizes", sizes, ["tournament"])


class LiveResults:
    """Manages the report ingestion and aggregation streams, which run until they are awaited or stopped."""

    def __init__(
        self,
        reports: DataFrame,
        root: str,
        job: str,
        post_update_hook: PostUpdateHook | None,
        every: str | None,
    ) -> None:
        self._scoreboard = Scoreboard(
            Store.open(reports.sparkSession, root), job, post_update_hook
        )
        self._recording = record_reports(
            reports, root, every, job=job, after_batch=self._publish
        )
        try:
            # Read the history while the first batch is ingested. A catch-up run aggregates both together.
            self._scoreboard.send(hold=not every)
        except BaseException:
            self.stop()
            raise

    def _publish(self) -> None:
        self._scoreboard.send()
        self._scoreboard.wait()

    def processAllAvailable(self) -> None:
        """Block until all available reports have been ingested and published."""
        self._recording.processAllAvailable()
        self._scoreboard.wait()

    def awaitTermination(self) -> None:
        """Block until the job has caught up or been stopped, re-raising any failure."""
        try:
            self._recording.awaitTermination()
            self._publish()
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop both streams."""
        self._recording.stop()
        self._scoreboard.stop()


def live_standings(
    reports: DataFrame, root: str, every: str | None = None
) -> LiveResults:
    """Publish ``standings`` in the store at ``root``, and update them and the match log from a stream of reports."""
    return LiveResults(reports, root, "live_standings", None, every)


def live_pairings(
    reports: DataFrame, root: str, every: str | None = None
) -> LiveResults:
    """Like :func:`live_standings`, but also maintain ``live_boards`` for every tournament that has reported."""
    return LiveResults(reports, root, "live_pairings", _publish_boards, every)


def live_registrations(
    registrations: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Publish ``field_sizes`` in the store at ``root``, and update them and the players from a registration stream."""

    def prepare_store(store: Store) -> None:
        def initialize_ids() -> None:
            sync_known_ids(store, store, players=False)
            store.save_last_id("players", store.last_id("players"))

        run_concurrently(
            store.spark, initialize_ids, lambda: _publish_field_sizes(store)
        )

    def process_batch(store: Store, batch: DataFrame) -> None:
        sync_known_ids(store, store, players=False)
        new_registrations = filter_unprocessed(store, REGISTRATIONS, batch)
        stage_validated(
            store,
            REGISTRATIONS,
            validate_registrations(new_registrations, tournaments_for(store, batch)),
        )
        _publish_field_sizes(store)

    # Fail fast: a mistyped path would be treated as an empty store, which permanently rejects every row.
    root = Store.open(registrations.sparkSession, root).root
    return follow(
        registrations,
        root,
        "live_registrations",
        process_batch,
        every,
        prepare_store,
        REGISTRATIONS.verdicts,
    )
