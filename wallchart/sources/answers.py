"""Write, print and read complete query results of any size, preserving row order.

Executors write the result by partition, and the part file numbers preserve the order. Printing streams those files
through a small buffer, so not even a single partition has to fit in driver memory.
"""

import re
from itertools import count
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, regexp_extract, struct, to_json
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NullType,
    StructField,
    StructType,
)

from wallchart.errors import WallchartError
from wallchart.functions.bulk_text import escape_field, line
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize, scratch_folder

# Spark part file names contain the partition ID and the file's sequence number within that partition.
_PART_FILE_PATTERN = r"part-(\d+)-.*c(\d+)\."


def _deduplicate_column_names(df: DataFrame) -> DataFrame:
    """Suffix repeated column names with ``_2``, ``_3``, etc., since SQL allows duplicates but file formats do not."""
    used_names = {column.lower() for column in df.columns}
    unique_names = []
    for column in df.columns:
        candidates = (
            f"{column}_{suffix}"
            for suffix in count(2)
            if f"{column}_{suffix}".lower() not in used_names
        )
        unique_names.append(
            next(candidates)
            if column.lower() in map(str.lower, unique_names)
            else column
        )
        used_names.add(unique_names[-1].lower())
    return df.toDF(*unique_names)


def _as_text(column: Column, field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return to_json(column, {"ignoreNullFields": "false"})
    return (
        F.hex(column)
        if isinstance(field.dataType, BinaryType)
        else column.cast("string")
    )


def write_query_result(
    df: DataFrame, path: str, output_format: str = "parquet"
) -> None:
    """Write all rows to a new folder. Reading the part files in numeric order preserves row order.

    ``output_format`` is ``parquet`` or ``text``. Text is one tab-delimited line per row, as in a database dump: null is
    ``\\N``, and backslashes, tabs and line breaks are escaped. Arrays, maps and structs become JSON, and binary is hex.
    """
    df = _deduplicate_column_names(df)
    fields = [(col(f"`{field.name.replace('`', '``')}`"), field) for field in df.schema]
    if output_format == "text":
        df.select(
            line([escape_field(_as_text(*field)) for field in fields])
        ).write.text(path, lineSep="\n")
    elif output_format == "parquet":
        null_type_casts = {
            field.name: column.cast("string")
            for column, field in fields
            if field.dataType == NullType()
        }
        df.withColumns(null_type_casts).write.parquet(path)
    else:
        raise WallchartError(f"{output_format!r} is not one of: parquet, text")


def print_query_result(df: DataFrame, output_stream: BinaryIO) -> None:
    """Write a header and all rows to ``output_stream`` in ``text`` format. Nothing is written if the query fails."""
    spark = df.sparkSession
    with scratch_folder(spark, "answer") as folder:
        write_query_result(df, folder, "text")
        output_stream.write(
            ("\t".join(" ".join(name.split()) for name in df.columns) + "\n").encode()
        )
        part_matches = [
            match
            for name in files.list_folder(spark, folder)
            if (match := re.match(_PART_FILE_PATTERN, name))
        ]
        for part_match in sorted(
            part_matches, key=lambda m: tuple(map(int, m.groups()))
        ):
            output_stream.writelines(
                files.read_chunks(spark, f"{folder}/{part_match.string}")
            )
    output_stream.flush()


def read_query_result(
    spark: SparkSession, path: str, row_number_col: str = "row_no"
) -> DataFrame:
    """Read a Parquet query result, prepending each row's 1-based row number as ``row_number_col``."""
    df = spark.read.parquet(path)
    file_sort_keys = [
        regexp_extract("_metadata.file_name", _PART_FILE_PATTERN, group).cast("int")
        for group in (1, 2)
    ]
    indexed_df = df.select(
        struct("*").alias("row"),
        array(*file_sort_keys).alias("file"),
        "_metadata.row_index",
    )
    # This unpartitioned window processes only one row per file.
    file_offset = F.sum("count").over(Window.orderBy("file")) - col("count")
    offsets_df = materialize(
        indexed_df.groupBy("file").count().select("file", file_offset.alias("before"))
    )
    return indexed_df.join(offsets_df, "file").select(
        (col("before") + col("row_index") + 1).alias(row_number_col), "row.*"
    )
