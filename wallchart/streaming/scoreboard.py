"""Keep a store's published ``standings`` in sync with its records, regardless of which job wrote them.

    <store>/checkpoints/<job>/tallies/<version>/inbox/<version>   increment of records added up to that store version
    <store>/checkpoints/<job>/tallies/<version>/state             the stream's offsets and keyed state
    <store>/checkpoints/<job>/tallies/<version>/shares.json       the shard plan for that state

Only committed records enter the inbox, exactly once, so state stays consistent with the store however a job stops.
If records are deleted or rewritten, or a key gets too large for one task, a full recompute starts in a new folder.
"""

import json
import threading
from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wallchart.runtime import files
from wallchart.runtime.scratch import materialize, scratch_scope
from wallchart.runtime.session import rows_per_task, run_concurrently, with_settings
from wallchart.sources.store import TableOffset, Store
from wallchart.streaming import tallies
from wallchart.streaming.runner import commit

_PLAYER_AND_MATCH_TABLES = ("players", "match_records")
# The inbox is polled frequently, and listing its files never justifies a Spark job.
_SETTINGS = tallies.SETTINGS | {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
}

# Stages downstream results, given the store and the standings rows a batch changed (None after a full overwrite).
PostUpdateHook = Callable[[Store, DataFrame | None], None]


def _get_latest_batch_number(spark: SparkSession, folder: str) -> int:
    return max(
        (int(name) for name in files.list_folder(spark, folder) if name.isdigit()),
        default=0,
    )


def _count_writes(offsets: dict[str, TableOffset]) -> int:
    return sum(offsets[name][1] for name in _PLAYER_AND_MATCH_TABLES)


class Scoreboard:
    """Manages the :mod:`tallies` stream for one store. :meth:`send` submits new records one increment at a time."""

    def __init__(
        self, store: Store, job: str, post_update_hook: PostUpdateHook | None = None
    ) -> None:
        self._spark = store.spark
        self._root = store.root
        self._sequel = post_update_hook
        self._session = with_settings(store.spark, _SETTINGS)
        self._home = f"{store.root}/checkpoints/{job}/tallies"
        self._folder = (
            f"{self._home}/{_get_latest_batch_number(self._spark, self._home)}"
        )
        last_sent_version = _get_latest_batch_number(
            self._spark, f"{self._folder}/inbox"
        )
        self._sent = (
            Store(self._spark, self._root, last_sent_version).record_marks()
            if last_sent_version
            else None
        )
        self._own_lots: list[str] = []
        self._query: StreamingQuery | None = None
        self._never_started = False
        self._sending = threading.Lock()

    def send(self, hold: bool = False) -> None:
        """Submit the store's new records once the previous increment has been published.

        With ``hold``, a full recompute is deferred until the next call and processes both increments as one batch.
        """
        with self._sending:
            store = Store(self._session, self._root)
            if not self._send_gains(store):
                self._send_everything(store)
            if not hold:
                self._start()

    def _send_gains(self, store: Store) -> bool:
        """Submit only new records. Return False if a recompute is needed, e.g. after deletes or for an oversized key."""
        if (
            not self._sent
            or not store.has_grown_from(self._sent)
            or self._has("outgrown")
        ):
            return False
        if not self._never_started:
            self._start()
        if _count_writes(store.record_marks()) == _count_writes(self._sent):
            return True
        players, matches = (
            store.added_since(name, self._sent[name])
            for name in _PLAYER_AND_MATCH_TABLES
        )
        staging_dir, seat_count = self._draft(players, matches)
        if seat_count > rows_per_task(self._spark) and not tallies.fits_shard_plan(
            self._events_in(staging_dir), self._shares()
        ):
            files.delete_folder(self._spark, staging_dir)
            return False
        self._deliver(staging_dir, store)
        return True

    def _send_everything(self, store: Store) -> None:
        self.stop()
        self._folder, self._never_started = f"{self._home}/{store.version}", True
        players, matches = map(store.table, _PLAYER_AND_MATCH_TABLES)
        (staging_dir, _), _ = run_concurrently(
            self._spark,
            lambda: self._draft(players, matches),
            lambda: tallies.warm_up_workers(self._session),
        )
        self._note(
            "shares.json", json.dumps(tallies.plan_shards(self._events_in(staging_dir)))
        )
        self._deliver(staging_dir, store)

    def _draft(self, players: DataFrame, matches: DataFrame) -> tuple[str, int]:
        """Write records as events to a staging folder; return its path and the number of seats in the matches."""
        staging_dir = f"{self._folder}/drafts/{uuid4().hex}"
        observation = Observation()
        tallies.as_events(players, matches).observe(
            observation, F.sum("total_matches").alias("seats")
        ).write.parquet(staging_dir)
        return staging_dir, observation.get["seats"] or 0

    def _events_in(self, staging_dir: str) -> DataFrame:
        return self._session.read.schema(tallies.EVENTS).parquet(staging_dir)

    def _deliver(self, staging_dir: str, store: Store) -> None:
        self.wait()
        self._sent, increment_dir = (
            store.record_marks(),
            f"{self._folder}/inbox/{store.version}",
        )
        files.rename(self._spark, staging_dir, increment_dir)
        self._own_lots.append(increment_dir)
        # A restart needs the latest increment and the last completed batch, which can span two increments.
        if len(self._own_lots) > 3:
            files.delete_folder(self._spark, self._own_lots.pop(0))

    def _shares(self) -> dict[str, int]:
        return json.loads(files.read_text(self._spark, f"{self._folder}/shares.json"))

    def _has(self, filename: str) -> bool:
        return files.exists(self._spark, f"{self._folder}/{filename}")

    def _note(self, filename: str, text: str = "") -> None:
        if not self._has(filename):
            files.create_text(self._spark, f"{self._folder}/{filename}", text)

    def _start(self) -> None:
        if self._query is None:
            self._never_started = False
            events = self._session.readStream.schema(tallies.EVENTS).parquet(
                f"{self._folder}/inbox/*"
            )
            writer = (
                tallies.compute_standings_updates(events, self._shares())
                .writeStream.outputMode("update")
                .foreachBatch(self._publish)
            )
            writer = writer.option("checkpointLocation", f"{self._folder}/state")
            self._query = writer.trigger(processingTime="100 milliseconds").start()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        sent_offsets = self._sent
        observation = Observation()

        def update_standings(store: Store) -> None:
            if not store.has_grown_from(sent_offsets):
                return
            # A batch job, or an earlier attempt at this batch, may already have published these offsets or later ones.
            published_offsets = store.notes.get("standings")
            needs_publish = not (
                published_offsets
                and store.has_grown_from(published_offsets)
                and _count_writes(published_offsets) >= _count_writes(sent_offsets)
            )
            if needs_publish:
                if batch_id:
                    store.merge(
                        "standings", updates_df.where("registered"), ["player_id"]
                    )
                else:
                    store.replace(
                        "standings",
                        updates_df.where("registered"),
                        ranged=bool(self._sequel),
                    )
                store.notes["standings"] = {
                    name: sent_offsets[name] for name in _PLAYER_AND_MATCH_TABLES
                }
            if self._sequel:
                self._sequel(
                    store, None if needs_publish and not batch_id else updates_df
                )

        with scratch_scope(self._spark):
            updates_df = materialize(
                batch_df.observe(observation, F.max("share_size").alias("largest")),
                session=self._spark,
            )
            commit(self._spark, self._root, update_standings)
        if (observation.get["largest"] or 0) > rows_per_task(self._spark):
            self._note("outgrown")

    def wait(self) -> None:
        """Block until all submitted records have been published."""
        if query := self._query:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop the streaming query. A later query resumes from its checkpoint."""
        if query := self._query:
            self._query = None
            query.stop()
