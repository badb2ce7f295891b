"""Parse, deduplicate and validate the lines of uploaded report files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from wallchart.functions.report_json import is_blank, parse_report
from wallchart.operators.intake import validate_reports
from wallchart.runtime.skew import join_lookup
from wallchart.schemas import SCHEMAS

LINE_STATUSES = ("blank", "malformed", "refused", "accepted")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` of 'blank', 'malformed' or 'ok', and the report's columns, which are null unless it is 'ok'."""
    parsed = lines.withColumn("report", parse_report(col("line_text")))
    is_parsed = col("report.report_id").isNotNull()
    status = (
        when(is_parsed, "ok")
        .when(is_blank(col("line_text")), "blank")
        .otherwise("malformed")
    )
    classified = parsed.withColumns(
        {"status": status, "report": when(is_parsed, col("report"))}
    )
    return classified.select(*lines.columns, "status", "report.*")


def deduplicate_reports(lines: DataFrame) -> DataFrame:
    """Deduplicate parsed lines by ``report_id``, keeping the first in read order."""
    first_line = F.min(struct(*SCHEMAS["uploaded_reports"].names)).alias("line")
    return lines.groupBy("report_id").agg(first_line).select("line.*")


def validate_lines(
    parsed: DataFrame, tournaments: DataFrame, players: DataFrame
) -> DataFrame:
    """Mark each 'ok' line as 'accepted' or 'refused', and add a ``reason`` to refused and malformed lines."""
    validated = validate_reports(parsed.where("status = 'ok'"), tournaments, players)
    unparsed = parsed.where("status != 'ok'").withColumn(
        "reason", expr("nullif(status, 'blank')")
    )
    return validated.withColumn(
        "status", expr("if(reason IS NULL, 'accepted', 'refused')")
    ).unionByName(unparsed)


def receipts(validated: DataFrame, previous_reports: DataFrame) -> DataFrame:
    """Count each file's lines by status and its distinct accepted reports not in ``previous_reports`` for that file."""
    join_keys = ["file_name", "report_id"]
    accepted = validated.where("status = 'accepted'").select(*join_keys).distinct()
    duplicates = (
        join_lookup(previous_reports, accepted, join_keys, "left_semi")
        .select(*join_keys)
        .distinct()
    )
    report_counts = (
        accepted.join(duplicates, join_keys, "left_anti")
        .groupBy("file_name")
        .agg(count("*").alias("accepted_reports"))
    )
    line_counts = validated.groupBy("file_name").agg(
        count("*").alias("total_lines"),
        *[
            count_if(col("status") == status).alias(f"{status}_lines")
            for status in LINE_STATUSES
        ],
    )
    return line_counts.join(report_counts, "file_name", "left").fillna(
        0, "accepted_reports"
    )
