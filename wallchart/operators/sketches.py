"""Approximate monitoring metrics computed with mergeable sketches in bounded memory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    expr,
    hll_sketch_agg,
    hll_union,
    lit,
    percentile_approx,
    spark_partition_id,
    unix_micros,
)

from wallchart.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_SECOND,
    report_delay,
    floor_periods,
)
from wallchart.operators.tournaments import get_latest_tournament_id

# 2**15 registers give distinct counts a standard error of about 0.6%.
_HLL_BITS = 15
# The quantile rank error is at most 1/2000 of a group's row count.
_QUANTILE_ACCURACY = 2000
# With this many counters, a count is overestimated by at most 0.006% of all seats and never underestimated.
_TRACKED_PLAYERS = 40_000
# Per-partition sketches are merged in two stages, using this many intermediate tasks.
_MERGE_FAN_IN = 512


def _compute_approx_quantiles(
    df: DataFrame, group_col: str, value_col: str, count_col: str
) -> DataFrame:
    quantiles = percentile_approx(value_col, [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    aggregated = df.groupBy(group_col).agg(
        count("*").alias(count_col), quantiles.alias("q")
    )
    return aggregated.selectExpr(
        group_col, count_col, "q[0] AS p50", "q[1] AS p90", "q[2] AS p99"
    )


def omw_quantiles(table: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the OMW tie-break for each win count."""
    return _compute_approx_quantiles(table, "wins", "omw", "total_players")


def report_delays(reports: DataFrame, tournaments: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of report latency in seconds for each tournament."""
    delays = reports.where("played_at IS NOT NULL").select(
        coalesce("tournament", lit(get_latest_tournament_id(tournaments))).alias(
            "tournament"
        ),
        floor_periods(report_delay(), MICROS_PER_SECOND).alias("delay"),
    )
    return _compute_approx_quantiles(delays, "tournament", "delay", "reports")


def active_players(reports: DataFrame) -> DataFrame:
    """Return report counts and approximate distinct player counts, per UTC day and overall (period 'all')."""
    day = date_from_unix_date(
        floor_periods(unix_micros("received_at"), MICROS_PER_DAY).cast("int")
    ).cast("string")
    daily = reports.groupBy(day.alias("day")).agg(
        count("*").alias("reports"),
        hll_union(
            hll_sketch_agg("player1", _HLL_BITS), hll_sketch_agg("player2", _HLL_BITS)
        ).alias("seen"),
    )
    overall = daily.selectExpr(
        "'all'", "coalesce(sum(reports), 0)", "hll_union_agg(seen)"
    )
    return daily.union(overall).selectExpr(
        "day AS period", "reports", "hll_sketch_estimate(seen) AS active_players"
    )


def busiest_players(matches: DataFrame, min_share_denominator: int = 2000) -> DataFrame:
    """Find heavy hitters, players in at least ``1 / min_share_denominator`` of all seats, without shuffling the log."""
    return (
        matches.withColumn("part", spark_partition_id() % _MERGE_FAN_IN)
        .selectExpr("part", "stack(2, player1, player2) AS player_id")
        .where("player_id IS NOT NULL")
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(player_id, {_TRACKED_PLAYERS}) AS sketch"),
            count("*").alias("seats"),
        )
        # Combining zero sketches is an error, so group by a constant, which yields no group on empty input.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {_TRACKED_PLAYERS}) AS sketch"),
            F.sum("seats").alias("total_seats"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_PLAYERS})) AS (player_id, seats)",
            "total_seats",
        )
        .where(col("seats") * min_share_denominator >= col("total_seats"))
    )
