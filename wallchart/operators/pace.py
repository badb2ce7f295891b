"""Time-based summaries of accepted reports. Each can be updated incrementally, in any order, without the old reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_if,
    expr,
    lit,
    pmod,
    struct,
    timestamp_micros,
    unix_micros,
)

from wallchart.functions.outcomes import is_bye, unordered_pair, winner
from wallchart.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    report_delay,
    report_time,
    floor_periods,
)
from wallchart.runtime.skew import join_lookup, add_window_measures, running_min

SESSION_GAP = 30 * MICROS_PER_MINUTE
DOUBLE_REPORT_GAP = 10 * MICROS_PER_MINUTE

_PAIR_KEYS = ["tournament", "low_id", "high_id"]


def hourly_results(reports: DataFrame) -> DataFrame:
    """Count decided games, draws, byes and reports over an hour late, per tournament and UTC hour of play."""
    hour_start = timestamp_micros(
        floor_periods(unix_micros(report_time()), MICROS_PER_HOUR) * MICROS_PER_HOUR
    )
    return reports.groupBy("tournament", hour_start.alias("hour_start")).agg(
        count_if(~is_bye() & winner().isNotNull()).alias("decided"),
        count_if(winner().isNull()).alias("draws"),
        count_if(is_bye()).alias("byes"),
        count_if(report_delay() > MICROS_PER_HOUR).alias("late_reports"),
    )


def round_sessions(
    reports: DataFrame,
    existing_sessions: DataFrame | None = None,
    gap: int = SESSION_GAP,
) -> DataFrame:
    """Sessionize each tournament's reports, grouping those at most ``gap`` apart, and merge in ``existing_sessions``.

    Reports in the same time bucket of length ``gap`` always share a session, so they are pre-aggregated. The window
    then processes at most one row per bucket and existing session, regardless of report volume.
    """
    partial_sessions = (
        reports.withColumn("at", report_time())
        .groupBy("tournament", floor_periods(unix_micros("at"), gap).alias("stretch"))
        .agg(
            F.min("at").alias("first_at"),
            F.max("at").alias("last_at"),
            count("*").alias("reports"),
            count_if(is_bye()).alias("byes"),
        )
        .drop("stretch")
    )
    if existing_sessions is not None:
        partial_sessions = partial_sessions.unionByName(existing_sessions)
    window = Window.partitionBy("tournament").orderBy("first_at")
    previous_end = F.max(unix_micros("last_at")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", unix_micros("first_at") - previous_end > gap
        )
        .withColumn("session", count_if("opens").over(window))
        .groupBy("tournament", "session")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("reports").alias("reports"),
            F.sum("byes").alias("byes"),
        )
        .drop("session")
    )


def _time_bucket(gap: int) -> Column:
    return floor_periods(unix_micros("received_at"), gap).alias("stretch")


def find_nearby_reports(
    reports: DataFrame, other_reports: DataFrame, gap: int = DOUBLE_REPORT_GAP
) -> DataFrame:
    """Return the ``reports`` that may be within ``gap`` of one of ``other_reports`` for the same player pair."""
    nearby_buckets = other_reports.select(
        "tournament", *unordered_pair(), _time_bucket(gap)
    ).withColumn("stretch", expr("explode(sequence(stretch - 1, stretch + 1))"))
    bucketed = reports.where(~is_bye()).select(
        "*", *unordered_pair(), _time_bucket(gap)
    )
    return join_lookup(
        bucketed, nearby_buckets.distinct(), [*_PAIR_KEYS, "stretch"], "left_semi"
    ).select(*reports.columns)


def double_reports(reports: DataFrame, gap: int = DOUBLE_REPORT_GAP) -> DataFrame:
    """Return reports received within ``gap`` of a lower-id report for the same player pair, with the lowest such id.

    This avoids pairwise comparisons. With time buckets of length ``gap``, a report's range covers its own bucket, the
    start of the next and the end of the previous one, so a forward and a backward running minimum are sufficient.
    """
    games = reports.where(~is_bye()).select(
        "tournament",
        *unordered_pair(),
        _time_bucket(gap),
        pmod(unix_micros("received_at"), lit(gap)).alias("offset"),
        struct("report_id", winner().alias("winner")).alias("report"),
    )
    replicated = games.selectExpr(
        "*", "stack(4, 1, 0, 1, 1, -1, 0, -1, 1) AS (direction, visiting)"
    ).withColumns(
        {
            "stretch": expr("stretch + direction * visiting"),
            "offset": expr("offset * direction"),
        }
    )
    with_running_min = add_window_measures(
        replicated,
        [*_PAIR_KEYS, "stretch", "direction"],
        ["offset", "visiting", "report.report_id"],
        lowest=running_min(expr("if(visiting = 0, report, NULL)")),
    )
    return (
        with_running_min.where("lowest.report_id < report.report_id")
        .groupBy("tournament", "report")
        .agg(F.min("lowest").alias("first"))
        .selectExpr(
            "report.report_id",
            "tournament",
            "first.report_id AS first_report_id",
            "NOT first.winner <=> report.winner AS conflicting",
        )
    )
