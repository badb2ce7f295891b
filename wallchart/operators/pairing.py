"""Next-round pairings and byes. Every function takes standings and processes all tournaments in them.

Adjacent players in the standings are paired, even if that is a rematch. In an odd-sized field the bye goes to the
player with the fewest wins among those who have not had one, with ties going to the best-ranked player.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from wallchart.errors import ByesExhaustedError
from wallchart.operators.standings import rank_key, rank_order, rankings
from wallchart.runtime.skew import (
    group_min,
    group_size,
    add_window_measures,
    group_row_number,
)

_ID_AND_NAME = {"id": "player_id", "name": "player_name"}


def _with_bye_candidate(table: DataFrame) -> DataFrame:
    """Add ``rank``, ``field_size`` and the rank key of the tournament's bye ``candidate``, null if there is none."""
    bye_priority = when(col("byes") == 0, struct("wins", rank_key().alias("key")))
    ranked = add_window_measures(
        table,
        ["tournament"],
        rank_order(),
        rank=group_row_number(),
        field_size=group_size(),
        candidate=group_min(bye_priority),
    )
    return ranked.withColumn("candidate", col("candidate.key"))


def _is_odd_field() -> Column:
    return col("field_size") % 2 == 1


def _assign_seats(ranked: DataFrame, move_candidate: Column) -> DataFrame:
    """Assign seats by rank; where ``move_candidate`` is true, seat the bye candidate last and shift later players up."""
    is_bye = move_candidate & (col("player_id") == col("candidate.player_id"))
    moves_up = move_candidate & (rank_key() > col("candidate"))
    seat = when(is_bye, col("field_size")).otherwise(
        col("rank") - moves_up.cast("long")
    )
    return ranked.where(~move_candidate | col("candidate").isNotNull()).withColumns(
        {"seat": seat, "is_bye": is_bye}
    )


def boards(
    seated: DataFrame,
    player_cols: Mapping[str, str] = _ID_AND_NAME,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Pivot consecutive seats into boards: seats 1 and 2 form board 1, seats 3 and 4 form board 2, and so on.

    ``player_cols`` maps an output prefix to a player column, which is returned as ``<prefix>1`` and ``<prefix>2``.
    """
    agg_exprs = [
        expr(f"max(if(seat % 2 = {side % 2}, {column}, NULL)) AS {prefix}{side}")
        for side in (1, 2)
        for prefix, column in player_cols.items()
    ]
    return seated.groupBy(
        *scope, "tournament", expr("(seat + 1) DIV 2").alias("board")
    ).agg(*agg_exprs)


def exhausted_fields(table: DataFrame) -> DataFrame:
    """Return ``tournament, total_players`` for odd-sized fields that cannot be paired as everyone has had a bye."""
    field_stats = table.groupBy("tournament").agg(
        count("*").alias("total_players"), F.min("byes").alias("fewest_byes")
    )
    return field_stats.where("total_players % 2 = 1 AND fewest_byes > 0").drop(
        "fewest_byes"
    )


def next_bye(table: DataFrame) -> DataFrame:
    """Return ``tournament, player_id, rank`` for each odd-sized field's bye; id and rank are null if none is eligible."""
    is_candidate = col("player_id") == col("candidate.player_id")
    bye_rows = _with_bye_candidate(table).where(
        _is_odd_field() & coalesce(is_candidate, col("rank") == 1)
    )
    return bye_rows.select(
        "tournament",
        *[when(is_candidate, col(c)).alias(c) for c in ("player_id", "rank")],
    )


def seating(table: DataFrame) -> DataFrame:
    """Add ``rank, field_size, seat, is_bye``, seating any bye last and dropping odd-sized fields with no byes left."""
    return _assign_seats(_with_bye_candidate(table), _is_odd_field()).drop("candidate")


def swiss_pairings(
    table: DataFrame, on_exhausted: Literal["skip", "raise"] = "skip"
) -> DataFrame:
    """Return the next round as ``tournament, board, id1, name1, id2, name2``; a bye comes last with a null ``id2``.

    A tournament that has run out of byes is skipped, or raises ``ByesExhaustedError`` if ``on_exhausted="raise"``.
    """
    if on_exhausted not in ("skip", "raise"):
        raise ValueError(
            f"on_exhausted must be 'skip' or 'raise', not {on_exhausted!r}"
        )
    if on_exhausted == "raise" and not exhausted_fields(table).isEmpty():
        raise ByesExhaustedError()
    return boards(seating(table))


def adjacent_pairings(table: DataFrame) -> DataFrame:
    """Pair by rank only: the last player in an odd-sized field gets the bye, even if they have already had one."""
    return boards(rankings(table).withColumnRenamed("rank", "seat"))


def bye_last_pairings(table: DataFrame) -> DataFrame:
    """Pair with the bye candidate seated last regardless of field size, skipping tournaments without a candidate."""
    return boards(_assign_seats(_with_bye_candidate(table), lit(True)))
