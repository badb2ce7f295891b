"""Read uploaded text files into a DataFrame with one row per line."""

from pyspark.sql import DataFrame, SparkSession

from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import number_rows


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's files as ``line_id, file_name, line_text``, numbering lines from 1 by file and position."""
    lines = spark.read.text(folder, lineSep="\n").selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "value AS line_text",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS read_as",
    )
    numbered_lines, _ = number_rows(
        materialize(lines), ["file_name", "block", "read_as"], "line_id"
    )
    return numbered_lines.select("line_id", "file_name", "line_text")
