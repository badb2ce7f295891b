"""Read and write pairing sheets as RFC 4180 CSV, round-tripping every name exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wallchart.runtime.skew import join_lookup
from wallchart.schemas import SCHEMAS

# With the default lineSep and charToEscapeQuoteEscaping, the parser alters CR and NUL characters in names.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Multiline CSV files are not splittable, so keep them small.
_BOARDS_PER_FILE = 1_000_000


def write_sheets(boards_df: DataFrame, tournaments_df: DataFrame, path: str) -> None:
    """Write boards with their tournament names to a new folder at ``path``, sorted by tournament and board."""
    joined_df = join_lookup(
        boards_df,
        tournaments_df.selectExpr("id AS tournament", "name AS tournament_name"),
        ["tournament"],
    )
    sheets_df = joined_df.select(*SCHEMAS["pairing_sheets"].names).orderBy(
        "tournament", "board"
    )
    sheets_df.write.options(
        **_CSV_OPTIONS, quoteAll=True, maxRecordsPerFile=_BOARDS_PER_FILE
    ).csv(path)


def read_sheets(spark: SparkSession, path: str) -> DataFrame:
    """Read pairing sheets. Empty names stay empty strings; only a null ``id2`` means there is no opponent."""
    sheets_df = (
        spark.read.schema(SCHEMAS["pairing_sheets"])
        .options(**_CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
    return sheets_df.fillna("").withColumn(
        "name2", when(col("id2").isNotNull(), col("name2"))
    )
