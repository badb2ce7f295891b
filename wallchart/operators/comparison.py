"""Row-level diffs between two copies of the same records, including their derived standings."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, isnull, struct, when

from wallchart.operators.integrity import Records
from wallchart.operators.standings import PUBLISHED_COLUMNS, standings
from wallchart.schemas import DATABASE_TABLE_NAMES

SideLabels = tuple[str, str]


def diff_rows(left: DataFrame, right: DataFrame, side_labels: SideLabels) -> DataFrame:
    """Return ``id, difference, changed_columns`` for the rows that differ between two tables with unique ids.

    ``difference`` is ``only_<side>`` or ``changed``; a changed row lists its differing columns alphabetically.
    Comparisons are null-safe, and strings must match byte for byte.
    """
    columns = sorted(set(left.columns) - {"id"})
    joined = left.select("id", struct(*columns).alias("a")).join(
        right.select("id", struct(*columns).alias("b")), "id", "full"
    )
    changed_columns = [
        when(~col(f"a.{column}").eqNullSafe(col(f"b.{column}")), column)
        for column in columns
    ]
    unmatched_label = when(isnull("b"), f"only_{side_labels[0]}").when(
        isnull("a"), f"only_{side_labels[1]}"
    )
    return joined.where("NOT a <=> b").select(
        "id",
        unmatched_label.otherwise("changed").alias("difference"),
        when(unmatched_label.isNull(), concat_ws(",", *changed_columns)).alias(
            "changed_columns"
        ),
    )


def _with_standings(records: Records) -> Records:
    standings_df = standings(records["players"], records["match_records"]).select(
        *PUBLISHED_COLUMNS
    )
    tables = {
        db_table_name: records[name]
        for name, db_table_name in DATABASE_TABLE_NAMES.items()
    }
    return tables | {"standings": standings_df.withColumnRenamed("player_id", "id")}


def compare_records(
    left: Records, right: Records, side_labels: SideLabels = ("left", "right")
) -> DataFrame:
    """Run :func:`diff_rows` on tournaments, players, matches and derived standings, tagging rows with ``table_name``."""
    left, right = _with_standings(left), _with_standings(right)
    diffs = {name: diff_rows(left[name], right[name], side_labels) for name in left}
    return reduce(
        DataFrame.union,
        [df.selectExpr(f"'{name}' AS table_name", "*") for name, df in diffs.items()],
    )
