"""Parsing of database bulk-load file lines into records."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, get, isnotnull, lit, size, split, when

from wallchart.functions.bulk_text import NULL, read_number, read_text
from wallchart.operators.integrity import Records
from wallchart.schemas import DATABASE_TABLE_NAMES, SCHEMAS

VALUE_COLUMNS = list(
    dict.fromkeys(
        column for name in DATABASE_TABLE_NAMES for column in SCHEMAS[name].names
    )
)


def _case_by_table(values_by_table: dict[str, int]) -> Column:
    return coalesce(
        *[
            when(col("table_name") == DATABASE_TABLE_NAMES[name], value)
            for name, value in values_by_table.items()
        ]
    )


def _extract_field(column: str) -> Column:
    field_indexes = {
        name: SCHEMAS[name].names.index(column)
        for name in DATABASE_TABLE_NAMES
        if column in SCHEMAS[name].names
    }
    return get("_fields", _case_by_table(field_indexes))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse ``table_name, line_text`` rows, adding the columns of all three record tables and a ``readable`` flag.

    A line is unreadable if it is null, belongs to an unknown table, has the wrong field count, or has a non-null field
    that is invalid for its column type. All its values are then null. Columns outside a line's table are always null.
    Whitespace is not trimmed.
    """
    tokenized = lines.withColumn("_fields", split("line_text", "\t"))
    raw = tokenized.withColumns(
        {f"_{column}": _extract_field(column) for column in VALUE_COLUMNS}
    )
    parsed = raw.withColumns(
        {
            c: (read_text if c == "name" else read_number)(col(f"_{c}"))
            for c in VALUE_COLUMNS
        }
    )
    field_count_matches = size("_fields") == _case_by_table(
        {name: len(SCHEMAS[name]) for name in DATABASE_TABLE_NAMES}
    )
    field_checks = [
        isnotnull(column) | (coalesce(f"_{column}", lit(NULL)) == NULL)
        for column in VALUE_COLUMNS
    ]
    validated = parsed.withColumn(
        "readable",
        coalesce(reduce(and_, field_checks, field_count_matches), lit(False)),
    )
    return validated.select(
        *lines.columns,
        *[when(col("readable"), col(c)).alias(c) for c in VALUE_COLUMNS],
        "readable",
    )


def split_decoded_records(decoded: DataFrame) -> Records:
    """Split the readable lines into the three record tables, without checking constraints."""
    return {
        name: decoded.where(
            col("readable") & (col("table_name") == db_table_name)
        ).select(*SCHEMAS[name].names)
        for name, db_table_name in DATABASE_TABLE_NAMES.items()
    }
