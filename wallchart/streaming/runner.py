"""Shared runner for all streaming jobs.

Duplicates and late rows can arrive with any delay, so there is no watermark that would allow state to be evicted. A
batch's rows, ledger entries and results are committed to the job's store atomically, so a batch that Spark replays
after a failure is a no-op.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wallchart.plans.transactions import transact
from wallchart.sources.store import Store

BatchHandler = Callable[[Store, DataFrame], None]


def commit(
    spark: SparkSession,
    root: str,
    update_fn: Callable[[Store], None],
    reads: tuple[str, ...] = (),
) -> None:
    """Commit a streaming update to the store at ``root``, compacting the small folders that such updates create."""

    def update_and_compact(store: Store) -> None:
        update_fn(store)
        store.gather()

    transact(Store(spark, root), update_and_compact, reads)


def start(
    feed: DataFrame,
    checkpoint_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
) -> StreamingQuery:
    """Pass each batch and its id to ``process_batch``, at interval ``every`` (e.g. "1 minute") or until caught up."""
    writer = feed.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()


def follow(
    feed: DataFrame,
    root: str,
    job: str,
    step: BatchHandler,
    every: str | None = None,
    prepare: Callable[[Store], None] | None = None,
    reads: tuple[str, ...] = (),
) -> StreamingQuery:
    """Apply ``step`` to the store at ``root`` and each batch of ``feed``, committing after each batch.

    Changes made by ``prepare`` are committed first, so that results are readable even if no batch ever arrives.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        commit(batch_df.sparkSession, root, lambda store: step(store, batch_df), reads)

    if prepare:
        commit(feed.sparkSession, root, prepare)
    return start(feed, f"{root}/checkpoints/{job}", process_batch, every)
