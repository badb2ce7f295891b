"""Pushdown predicates that prune a sorted Parquet table to the key ranges a small batch can match."""

from collections.abc import Iterable
from heapq import nlargest
from itertools import accumulate, pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StringType

MAX_RANGES = 512
_RANGES_IN_A_ROW = 8
# IDs are aggregated into blocks of 4,096, each with a bitmap holding one bit per 64 IDs.
_BLOCK_BITS, _PART_BITS = 12, 6
# A batch that spans more ID blocks than this is large enough to justify a full scan.
_MAX_BLOCKS = 20_000

# Inclusive (low, high) ranges of IDs or strings, in ascending order.
Ranges = list[tuple]


def _gap_size(lower: int | str, upper: int | str) -> int:
    return (
        -len(commonprefix([lower, upper])) if isinstance(lower, str) else upper - lower
    )


def _to_sql_literal(value: int | str) -> str:
    return (
        f"string(X'{value.encode().hex()}')" if isinstance(value, str) else f"{value}L"
    )


def _merge_between_cuts(ranges: Ranges, split_indices: list[int]) -> Ranges:
    return [
        (ranges[start][0], ranges[stop - 1][1])
        for start, stop in pairwise([0, *sorted(split_indices), len(ranges)])
        if stop
    ]


def get_covering_ranges(ranges: Iterable[tuple]) -> Ranges:
    """Merge ranges into at most ``MAX_RANGES``, preserving the widest gaps. Input ranges must not overlap."""
    ranges = sorted(set(ranges))
    gaps = {i: _gap_size(ranges[i - 1][1], ranges[i][0]) for i in range(1, len(ranges))}
    split_indices = nlargest(
        MAX_RANGES - 1, (i for i, gap in gaps.items() if gap != 1), key=gaps.get
    )
    return _merge_between_cuts(ranges, split_indices)


def _merge_nearby_ranges(ranges: Ranges) -> Ranges:
    """Merge ID ranges across the smallest gaps, increasing total coverage by at most 25%."""
    max_extra_ids = sum(high - low + 1 for low, high in ranges) // 4
    gaps = sorted(
        (ranges[i][0] - ranges[i - 1][1] - 1, i) for i in range(1, len(ranges))
    )
    cumulative_gaps = accumulate(gap for gap, _ in gaps)
    return _merge_between_cuts(
        ranges,
        [i for (_, i), total in zip(gaps, cumulative_gaps) if total > max_extra_ids],
    )


def _build_range_predicate(column: str, low: int | str, high: int | str) -> str:
    low = _to_sql_literal(low)
    high = _to_sql_literal(high)
    return (
        f"{column} = {low}"
        if low == high
        else f"{column} >= {low} AND {column} <= {high}"
    )


def in_ranges(column: str, ranges: Ranges) -> Column:
    """Build a binary-search predicate for ``column`` in any range. Single values use equality so Bloom filters apply."""
    if len(ranges) <= _RANGES_IN_A_ROW:
        return expr(
            " OR ".join(_build_range_predicate(column, *bounds) for bounds in ranges)
            or "false"
        )
    # Combine the halves as Column expressions, since Spark's SQL parser takes seconds on deeply nested parentheses.
    lower = ranges[: len(ranges) // 2]
    upper = ranges[len(ranges) // 2 :]
    in_lower = expr(f"{column} <= {_to_sql_literal(lower[-1][1])}")
    in_upper = expr(f"{column} >= {_to_sql_literal(upper[0][0])}")
    return in_lower & in_ranges(column, lower) | in_upper & in_ranges(column, upper)


def _split_range(low: int, high: int, bitmap: int) -> Ranges:
    block_start = low >> _BLOCK_BITS << _BLOCK_BITS
    ids_per_bit = 1 << _PART_BITS
    starts = [block_start + ids_per_bit * bit for bit in range(64) if bitmap >> bit & 1]
    return [(max(start, low), min(start + ids_per_bit - 1, high)) for start in starts]


def near(column: str, values_df: DataFrame, margin: int = 0) -> Column:
    """Build a range predicate on ``column`` covering a single-column DataFrame, with IDs padded by +/- ``margin``."""
    if is_string := values_df.schema[0].dataType == StringType():
        block_expr, bitmask_expr = "value", "0L"
    else:
        block_expr = f"value >> {_BLOCK_BITS}"
        bitmask_expr = f"shiftleft(1L, int((value >> {_PART_BITS}) & 63))"
    agg_exprs = (
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        expr(f"bit_or({bitmask_expr}) AS parts"),
    )
    blocks = (
        values_df.toDF("value")
        .dropna()
        .groupBy(expr(block_expr))
        .agg(*agg_exprs)
        .limit(_MAX_BLOCKS + 1)
        .collect()
    )
    if len(blocks) > _MAX_BLOCKS:
        return lit(True)
    if 0 < sum((block.parts % 2**64).bit_count() for block in blocks) <= MAX_RANGES:
        ranges = get_covering_ranges(
            bounds for _, *block in blocks for bounds in _split_range(*block)
        )
    else:
        ranges = get_covering_ranges((block.low, block.high) for block in blocks)
    return in_ranges(
        column,
        (
            ranges
            if is_string
            else [
                (low - margin, high + margin)
                for low, high in _merge_nearby_ranges(ranges)
            ]
        ),
    )
