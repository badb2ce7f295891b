"""Exactly-once ingestion of a stream of match reports into a store.

Spark's keyed state holds every report id that the stream has seen and drops duplicates, however late they arrive. The
store's ledger is also checked, but only once another job has written reports to it.
"""

import threading
from collections.abc import Callable
from contextlib import ExitStack

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from wallchart.errors import StoreError
from wallchart.operators.intake import once, validate_reports
from wallchart.plans.ingest import (
    REPORTS,
    stage_validated,
    filter_unprocessed,
    filter_players_as_of,
)
from wallchart.runtime import files
from wallchart.runtime.pruning import MAX_RANGES
from wallchart.runtime.scratch import scratch_folder
from wallchart.runtime.session import run_concurrently, with_settings
from wallchart.sources.store import Store
from wallchart.sources.tables import read_table
from wallchart.streaming.runner import commit, start
from wallchart.streaming.state import sync_known_ids, players_for, tournaments_for

# Up to this batch size, each id gets its own lookup range, so all the data read fits in one task. The batch then runs
# as a few plain jobs, whereas adaptive execution would launch one for every shuffle and broadcast.
_SMALL_BATCH = MAX_RANGES // 2
_FOR_SMALL_BATCHES = {
    "spark.sql.shuffle.partitions": "1",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def _prepare(store: Store) -> None:
    last_id, _ = run_concurrently(
        store.spark,
        lambda: store.last_id(REPORTS.records),
        lambda: sync_known_ids(store, store),
    )
    store.save_last_id(REPORTS.records, last_id)


def _stage_report_batch(
    store: Store,
    reports: DataFrame,
    job: str,
    batch: list,
    last_player: int | None,
    max_scan_bytes: int,
) -> None:
    """Validate and stage a batch of reports, skipping a replay of the last batch.

    The job's note holds its last query id and batch id, plus the ledger offsets if it has been the only writer.
    An id lookup table of at most ``max_scan_bytes`` is scanned in full, which is cheaper than pruning it.
    """

    def read_lookup(
        name: str, read_pruned: Callable[[Store, DataFrame], DataFrame]
    ) -> DataFrame:
        is_small = (
            max_scan_bytes
            and files.total_size(store.spark, store.paths(name)) <= max_scan_bytes
        )
        return store.table(name) if is_small else read_pruned(store, reports)

    def get_offsets() -> list:
        return [store.mark(name) for name in REPORTS.verdicts]

    job_state = store.notes.get(job, {})
    if job_state.get("batch") == batch:
        return
    is_sole_writer = store.folders.keys().isdisjoint(REPORTS.verdicts) or job_state.get(
        "alone"
    ) == [batch[0], get_offsets()]
    sync_known_ids(store, store)
    validation_inputs = run_concurrently(
        store.spark,
        lambda: (
            reports if is_sole_writer else filter_unprocessed(store, REPORTS, reports)
        ),
        lambda: read_lookup("known_tournaments", tournaments_for),
        lambda: filter_players_as_of(
            read_lookup("known_players", players_for), last_player
        ),
    )
    stage_validated(store, REPORTS, validate_reports(*validation_inputs))
    store.notes[job] = {
        "batch": batch,
        "alone": is_sole_writer and [batch[0], get_offsets()],
    }


def record_reports(
    reports: DataFrame,
    root: str,
    every: str | None = None,
    last_player: int | None = None,
    job: str = "record_reports",
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Ingest each micro-batch into the store at ``root`` as :func:`wallchart.plans.ingest.report_matches` would.

    With a trigger interval ``every``, such as "1 minute", the query keeps running; otherwise it stops once it has
    caught up. Streams that write different feeds to the same store need distinct ``job`` names.
    """
    spark = reports.sparkSession
    # Fail fast: a mistyped path would be treated as an empty store, which permanently rejects every row.
    root, small_batch_session = Store.open(spark, root).root, with_settings(
        spark, _FOR_SMALL_BATCHES
    )
    prepare_lock = threading.Lock()
    is_prepared = threading.Event()

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        batch_key = [
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
            batch_id,
        ]
        observation = Observation()
        with scratch_folder(spark, "batch") as folder:
            rows.observe(observation, count("*").alias("size")).write.parquet(folder)
            with prepare_lock:
                if not is_prepared.is_set():
                    raise StoreError(
                        f"The store at {root} could not be prepared for reports."
                    )
            if row_count := observation.get["size"]:
                is_small = row_count <= _SMALL_BATCH
                session, max_scan_bytes = (
                    (small_batch_session, 0)
                    if is_small
                    else (spark, files.total_size(spark, [folder]))
                )
                new_reports = read_table(session, "match_reports", folder)
                stage_args = new_reports, job, batch_key, last_player, max_scan_bytes
                commit(
                    session,
                    root,
                    lambda store: _stage_report_batch(store, *stage_args),
                    REPORTS.verdicts,
                )
        after_batch()

    # The first batch is read while the store is being prepared. If startup fails, the lock must be released to unblock
    # that batch before the query is stopped.
    with ExitStack() as on_failure, prepare_lock:
        query = start(
            once(reports, REPORTS.key),
            f"{root}/checkpoints/{job}/reports",
            process_batch,
            every,
        )
        on_failure.callback(query.stop)
        commit(spark, root, _prepare)
        is_prepared.set()
        on_failure.pop_all()
    return query
