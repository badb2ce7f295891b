"""Spark session creation, library configuration and concurrent job execution."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.wallchart.rowsPerTask"
COMMIT_ATTEMPTS = "spark.wallchart.commitAttempts"

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One micro-batch generates more classes than the default codegen cache holds, and the next reuses all of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streaming state never expires, so store it on disk and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library defaults; the master and resources are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("wallchart")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session, including its temporary views, and apply ``settings`` to the clone."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def get_max_commit_attempts(spark: SparkSession) -> int:
    """Return the number of consecutive commit conflicts after which a job fails."""
    return int(spark.conf.get(COMMIT_ATTEMPTS, "12"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows from one group (tournament, player or site) that a single task may process."""
    return int(spark.conf.get(ROWS_PER_TASK, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent steps concurrently and return their results. A single small job leaves most executors idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
