"""Skew-resistant window functions, row numbering and joins.

A standard window processes each group in one task. When row counts show that groups are too large for that, they are
range partitioned into *slices* instead. The window is evaluated per slice, and groups that cross a slice boundary
(at most two per slice) are adjusted with the partial aggregates from their other slices.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    from_json,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import rows_per_task, get_shuffle_partitions

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"

# Below this size, slicing a group takes longer than sorting it in one task.
_MIN_HOT_GROUP_ROWS = 20_000
_BUCKETS_PER_TASK = 32
# A group stays in a single partition only if at least this many groups of its size fit in a task.
_WHOLE_GROUPS_PER_TASK = 100


class WindowMeasure(NamedTuple):
    """A whole-group or running window aggregate that can be computed by merging partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    merge: Callable[[Column, Column], Column]
    running: bool


def _add(own: Column, carried: Column) -> Column:
    return own + coalesce(carried, lit(0))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the running sum, including the current row. ``value`` must never be null."""
    return WindowMeasure(value, F.sum, _add, True)


def running_count(condition: Column) -> WindowMeasure:
    """Return a measure for the running count of rows matching ``condition``, including the current row."""
    return running_sum(when(condition, 1).otherwise(0))


def group_row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within the group."""
    return running_sum(lit(1))


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the running maximum, including the current row and ignoring nulls."""
    return WindowMeasure(value, F.max, greatest, True)


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the running minimum, including the current row and ignoring nulls."""
    return WindowMeasure(value, F.min, least, True)


def group_size() -> WindowMeasure:
    """Return a measure for the group's row count."""
    return WindowMeasure(lit(1), F.sum, _add, False)


def group_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the group's minimum, ignoring nulls."""
    return WindowMeasure(value, F.min, least, False)


def _detect_hot_groups(
    rows: DataFrame, group_keys: Sequence[str]
) -> tuple[int, Column | None]:
    """Return the row count and a predicate covering all hot groups (over half an average task's rows), or ``None``.

    Counting by hash bucket keeps the shuffle minimal, and a bucket's count is an upper bound on its group sizes.
    """
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    bucket = pmod(F.hash(*group_keys), lit(_BUCKETS_PER_TASK * num_partitions))
    bucket_sizes = dict(rows.groupBy(bucket).count().collect())
    total_rows = sum(bucket_sizes.values())
    threshold = max(
        total_rows // (2 * num_partitions),
        min(_MIN_HOT_GROUP_ROWS, rows_per_task(rows.sparkSession)),
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]
    return total_rows, bucket.isin(hot_buckets) if hot_buckets else None


def slice_hot_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    *,
    sized_like: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Prepare ``rows`` for :func:`apply_measures`. If any group is hot, add a slice ID, negative for unsliced groups.

    ``sized_like`` is a DataFrame that is cheaper to count than ``rows`` and has the same groups, at least as large.
    Set ``stored`` when ``rows`` are read directly from files, so rescanning is cheaper than materializing them.
    The partition count scales with the row count to bound the size of each task's sort.
    """
    total_rows, is_hot = _detect_hot_groups(
        rows if sized_like is None else sized_like, group_keys
    )
    num_tasks = -(-total_rows // rows_per_task(rows.sparkSession))
    num_partitions = max(get_shuffle_partitions(rows.sparkSession), num_tasks)
    if is_hot is None:
        return rows.repartition(num_partitions, *group_keys) if num_tasks > 1 else rows
    rows = rows if stored else materialize(rows)
    sliced_df = (
        rows.where(is_hot)
        .repartitionByRange(num_partitions, *group_keys, *order)
        .withColumn(SLICE_COLUMN, spark_partition_id())
    )
    unsliced_df = rows.where(~is_hot).withColumn(
        SLICE_COLUMN, pmod(F.hash(*group_keys), lit(num_partitions)) - num_partitions
    )
    # Range boundaries are nondeterministic across evaluations, so materialize the slices.
    return (
        materialize(sliced_df)
        .union(unsliced_df)
        .withMetadata(SLICE_COLUMN, {"partitions": num_partitions})
    )


def _repartition_by_slice(rows: DataFrame) -> DataFrame:
    return rows.repartitionById(
        rows.schema[SLICE_COLUMN].metadata["partitions"], SLICE_COLUMN
    )


def apply_measures(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure to the result of :func:`slice_hot_groups`.

    ``group_keys`` may be more granular than the slicing keys, as long as each group is contiguous in the same order.
    """
    is_sliced = SLICE_COLUMN in rows.columns
    window = Window.partitionBy(
        *group_keys, *([SLICE_COLUMN] if is_sliced else [])
    ).orderBy(*order)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_cols = {
        name: m.aggregate(m.value).over(running_window if m.running else full_window)
        for name, m in measures.items()
    }
    if not is_sliced:
        return rows.withColumns(window_cols)

    carryover_cols = {name: col(f"_carried_{name}") for name in measures}
    merged_cols = {
        name: (
            m.merge(col(name), carryover_cols[name])
            if m.running
            else coalesce(carryover_cols[name], col(name))
        )
        for name, m in measures.items()
    }
    return (
        _repartition_by_slice(rows)
        .withColumns(window_cols)
        .join(
            broadcast(_compute_slice_carryover(rows, group_keys, measures)),
            [*group_keys, SLICE_COLUMN],
            "left",
        )
        .withColumns(merged_cols)
        .select(*dict.fromkeys([*rows.columns, *measures]))
    )


def _compute_slice_carryover(
    rows: DataFrame, group_keys: Sequence[str], measures: dict[str, WindowMeasure]
) -> DataFrame:
    """Compute cross-slice aggregates for each slice's first and last group (at most two rows per shuffle partition)."""
    by_slice = rows.where(col(SLICE_COLUMN) >= 0).groupBy(*group_keys, SLICE_COLUMN)
    subtotals_df = by_slice.agg(
        *[m.aggregate(m.value).alias(name) for name, m in measures.items()]
    )
    window = Window.partitionBy(*group_keys).orderBy(SLICE_COLUMN)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    carryover_cols = [
        m.aggregate(name)
        .over(preceding_window if m.running else full_window)
        .alias(f"_carried_{name}")
        for name, m in measures.items()
    ]
    carryover_df = subtotals_df.select(
        *group_keys,
        SLICE_COLUMN,
        *carryover_cols,
        count("*").over(full_window).alias("_slices"),
    )
    return carryover_df.where("_slices > 1").drop("_slices")


def add_window_measures(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: SortOrder,
    *,
    sized_like: DataFrame | None = None,
    stored: bool = False,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add window measures over groups of any size. Group keys must be non-null and ``order`` must break all ties."""
    sliced_df = slice_hot_groups(
        rows, group_keys, order, sized_like=sized_like, stored=stored
    )
    return apply_measures(sliced_df, group_keys, order, **measures).drop(SLICE_COLUMN)


def number_rows_where(
    rows: DataFrame,
    condition: Column,
    order: SortOrder,
    output_col: str,
    after: int = 0,
) -> tuple[DataFrame, int, int]:
    """Number rows matching ``condition`` consecutively in ``order``, starting at ``after + 1``; other rows get null.

    Returns all rows (materialized once), the count of numbered rows and the count of unnumbered rows.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(~condition, *order)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: spark_partition_id(),
                output_col: monotonically_increasing_id(),
            }
        )
    )
    # Collect one row per partition. Generated IDs are consecutive within a partition, so they only need an offset.
    agg_exprs = (
        F.min(output_col).alias("first_ticket"),
        count_if(condition).alias("chosen"),
        count_if(~condition).alias("others"),
    )
    partition_stats = sorted(indexed_df.groupBy(SLICE_COLUMN).agg(*agg_exprs).collect())
    starts = list(
        accumulate((stats.chosen for stats in partition_stats), initial=after + 1)
    )
    offsets = [0] * (partition_stats[-1][SLICE_COLUMN] + 1 if partition_stats else 1)
    for stats, start in zip(partition_stats, starts):
        offsets[stats[SLICE_COLUMN]] = start - stats.first_ticket
    # Pass the offsets as one literal, since building an array element by element is slow for thousands of partitions.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col(SLICE_COLUMN)]
    numbered_df = indexed_df.withColumn(
        output_col, when(condition, col(output_col) + offset)
    ).drop(SLICE_COLUMN)
    return (
        numbered_df,
        starts[-1] - starts[0],
        sum(stats.others for stats in partition_stats),
    )


def number_rows(
    rows: DataFrame, order: SortOrder, output_col: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Number all rows consecutively in ``order``, starting at ``after + 1``; also return the last number assigned."""
    numbered_df, row_count, _ = number_rows_where(
        rows, lit(True), order, output_col, after
    )
    return numbered_df, after + row_count


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join of ``rows`` to ``lookup_df`` that is eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle and nothing
    downstream relies on the join's partitioning. An aggregation on the same keys before or after would prevent that;
    an extra join key gives the join its own partitioning. That key is always zero but is not constant-folded by the
    optimizer, so it adds almost nothing to the compressed shuffle size.
    """
    dummy_key = F.hash(*join_keys) % 1
    joined_df = rows.withColumn("_spread", dummy_key).join(
        lookup_df.withColumn("_spread", dummy_key), [*join_keys, "_spread"], how
    )
    return joined_df.drop("_spread")


def aggregate_within_groups(
    rows: DataFrame,
    group_keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    sized_like: DataFrame,
) -> DataFrame:
    """Apply an ``aggregate`` whose keys include ``group_keys``, keeping each small group's result in one partition.

    Downstream per-group aggregations can then reduce the data before shuffling. Groups that are large in ``sized_like``
    are partitioned by the aggregate's own keys; only their group keys are broadcast. Evaluation is lazy.
    """
    threshold = rows_per_task(rows.sparkSession) // _WHOLE_GROUPS_PER_TASK
    large_groups_df = broadcast(
        sized_like.groupBy(*group_keys)
        .count()
        .where(col("count") > threshold)
        .drop("count")
    )
    small_group_rows_df = rows.join(
        large_groups_df, list(group_keys), "left_anti"
    ).repartition(*group_keys)
    return aggregate(small_group_rows_df).union(
        aggregate(rows.join(large_groups_df, list(group_keys), "left_semi"))
    )


def explode_range(
    rows: DataFrame,
    start_col: str,
    end_col: str,
    output_col: str,
    chunk_size: int = 1024,
) -> DataFrame:
    """Emit one row per integer from ``start_col`` to ``end_col`` inclusive, distributing long ranges across tasks."""
    chunk_starts = explode(
        sequence(col(start_col), col(end_col), lit(chunk_size).cast("long"))
    )
    chunks_df = rows.where(col(start_col) <= col(end_col)).withColumn(
        "_start", chunk_starts
    )
    chunk_values = explode(
        sequence("_start", least(col("_start") + (chunk_size - 1), col(end_col)))
    )
    repartitioned_df = chunks_df.repartition(
        get_shuffle_partitions(rows.sparkSession), *chunks_df.columns
    )
    return repartitioned_df.withColumn(output_col, chunk_values).drop("_start")


def collect_ordered_lists(
    rows: DataFrame,
    group_keys: Sequence[str],
    order: str,
    item_col: str,
    output_col: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with an array of its items sorted by ascending ``order``.

    Hot groups are collected and sorted per slice, so the final task only concatenates the sorted arrays.
    """

    def collect_sorted(sort_col: str, value_col: str) -> Column:
        return sort_array(
            collect_list(
                struct(col(sort_col).alias("key"), col(value_col).alias("value"))
            )
        )["value"]

    sliced_df = slice_hot_groups(rows, group_keys, [order], sized_like=sized_like)
    if SLICE_COLUMN not in sliced_df.columns:
        repartitioned_df = (
            rows.repartition(*group_keys) if sliced_df is rows else sliced_df
        )
        return repartitioned_df.groupBy(*group_keys).agg(
            collect_sorted(order, item_col).alias(output_col)
        )
    partial_lists_df = (
        _repartition_by_slice(sliced_df)
        .groupBy(*group_keys, SLICE_COLUMN)
        .agg(collect_sorted(order, item_col).alias(output_col))
    )
    return partial_lists_df.groupBy(*group_keys).agg(
        flatten(collect_sorted(SLICE_COLUMN, output_col)).alias(output_col)
    )
