"""Column expressions that derive match outcomes from ``player1``, ``player2`` and ``is_draw``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when


def is_bye() -> Column:
    """Return whether either player is null."""
    return expr("player1 IS NULL OR player2 IS NULL")


def winner() -> Column:
    """Return the first non-null player, or null for a draw. A bye is never treated as a draw."""
    return when(is_bye() | expr("is_draw IS NOT TRUE"), coalesce("player1", "player2"))


def outcome_columns() -> dict[str, Column]:
    """Return the match log's outcome columns, moving a bye's only player to ``player1`` and deriving ``winner``."""
    return {
        "player1": coalesce("player1", "player2"),
        "player2": when(~is_bye(), col("player2")),
        "winner": winner(),
    }


def unordered_pair(
    first_col: str = "player1", second_col: str = "player2"
) -> list[Column]:
    """Sort two player columns into ``low_id`` and ``high_id``. ``high_id`` is null if the second player is null."""
    high_id = when(col(second_col).isNotNull(), greatest(first_col, second_col))
    return [least(first_col, second_col).alias("low_id"), high_id.alias("high_id")]
