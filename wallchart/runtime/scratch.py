"""Intermediate tables in the cluster's shared checkpoint folder.

Materializing a table truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
Only folders created by this module in the current run are ever deleted.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from wallchart.errors import WallchartError
from wallchart.runtime import files
from wallchart.runtime.session import get_shuffle_partitions

_materialized_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise WallchartError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wallchart-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in the checkpoint folder."""
    return f"{_get_checkpoint_dir(spark)}/wallchart-{label}-{uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a temporary path in the checkpoint folder and delete it on exit."""
    folder = new_folder(spark, label)
    try:
        yield folder
    finally:
        files.delete_folder(spark, folder)


def materialize(
    rows: DataFrame,
    replacing: DataFrame | None = None,
    session: SparkSession | None = None,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back; the files are deleted when the application exits.

    In a loop, pass the previous iteration's result as ``replacing`` to delete its files immediately. For a micro-batch,
    pass the ``session`` to read back with, since the micro-batch's own session has adaptive query execution disabled.
    """
    spark = session or rows.sparkSession
    folder = new_folder(spark, "scratch")
    rows.write.parquet(folder)
    fs, path = files.get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(path)
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    if replacing is not None and replacing in _materialized_folders:
        files.delete_folder(spark, _materialized_folders.pop(replacing))
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def materialize_with_metric(
    rows: DataFrame, metric: Column, replacing: DataFrame | None = None
) -> tuple[DataFrame, Any]:
    """Return the result of :func:`materialize` and an aggregate ``metric`` observed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, metric.alias("figure")), replacing
    )
    return materialized_df, observation.get["figure"]


@contextmanager
def pinned(rows: DataFrame, *keys: str) -> Iterator[DataFrame]:
    """Cache ``rows``, partitioned and sorted by ``keys``, to avoid reshuffling them in a loop.

    Lineage is preserved, so partitions are recomputed after executor loss.
    """
    cached_df = (
        rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
        .sortWithinPartitions(*keys)
        .persist()
    )
    try:
        # The planner only uses a cached table's partitioning once the cache is populated.
        cached_df.write.format("noop").mode("append").save()
        yield cached_df
    finally:
        cached_df.unpersist()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[list[str]]:
    """Delete tables materialized in this scope on exit, so a long-running stream does not fill the disk."""
    scope_folders: list[str] = []
    token = _scope.set(scope_folders)
    try:
        yield scope_folders
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            files.delete_folder(spark, folder)


def frees_scratch[Operator: Callable[..., DataFrame]](operator: Operator) -> Operator:
    """Decorate an operator to delete its intermediate tables on return, except those its result reads."""

    @wraps(operator)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        input_df = next(
            arg for arg in (*args, *kwargs.values()) if isinstance(arg, DataFrame)
        )
        parent_folders = _scope.get()
        with scratch_scope(input_df.sparkSession) as scope_folders:
            result_df = operator(*args, **kwargs)
            input_folder_names = {
                path.split("/")[-2] for path in result_df.inputFiles()
            }
            referenced_folders = [
                folder
                for folder in scope_folders
                if folder.rpartition("/")[2] in input_folder_names
            ]
            scope_folders[:] = [
                folder for folder in scope_folders if folder not in referenced_folders
            ]
        if parent_folders is not None:
            parent_folders += referenced_folders
        return result_df

    return wrapper
