"""Approximate metrics for monitoring."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.operators import sketches
from wallchart.operators.intake import once
from wallchart.operators.standings import standings
from wallchart.sources.tables import load_tables, load_players_and_matches


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct players in the match reports, per day and overall."""
    return sketches.active_players(
        once(*load_tables(spark, data_dir, "match_reports"), "report_id")
    )


def approx_omw_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the OMW tie-break for each win count."""
    return sketches.omw_quantiles(standings(*load_players_and_matches(spark, data_dir)))


def approx_busiest_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players with implausibly high match counts, such as house players, who inflate tie-breaks."""
    return sketches.busiest_players(*load_tables(spark, data_dir, "match_records"))


def approx_report_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each tournament's reporting delay, which indicates how long to wait for results before pairing."""
    reports, tournaments = load_tables(spark, data_dir, "match_reports", "tournaments")
    return sketches.report_delays(once(reports, "report_id"), tournaments)
