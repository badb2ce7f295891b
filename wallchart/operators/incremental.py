"""Incremental standings updates from new results, without re-aggregating the full match log."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wallchart.operators.seats import ENTRY_KEYS, select_entrants, seats
from wallchart.operators.standings import compute_seat_totals
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup

_COUNT_COLUMNS = ["wins", "total_matches", "omw", "byes"]

# Takes a single-column DataFrame of player ids and returns those players' stored rows, possibly along with others.
RowLookup = Callable[[DataFrame], DataFrame]


def build_initial_standings(players: DataFrame) -> DataFrame:
    """Return zero-initialized standings for newly registered players."""
    return select_entrants(players).selectExpr(
        "*", *[f"0L AS {column}" for column in _COUNT_COLUMNS]
    )


def compute_standings_updates(
    lookup_standings: RowLookup, old_matches: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Return the standings rows changed by ``new_matches``, with their updated values.

    A tie-break increases in two ways: a past opponent wins again, or a new opponent contributes all their wins. Both
    involve an opponent who appears in a new match, so only the earlier ``tournament, player_id, opponent`` links to
    those players are needed.
    """
    current_standings = lookup_standings(seats(new_matches).select("player_id"))
    # A player from another tournament gets no credit for the match, but their wins still count in the opponent's tie-break.
    player_deltas = materialize(
        compute_seat_totals(new_matches)
        .withColumnRenamed("tournament", "played_in")
        .join(
            current_standings.selectExpr(*ENTRY_KEYS, "wins AS old_wins"), "player_id"
        )
        .groupBy(*ENTRY_KEYS, "old_wins")
        .agg(
            *[
                expr(f"sum(if(played_in = tournament, {c}, 0)) AS {c}")
                for c in ("wins", "total_matches", "byes")
            ]
        )
    )
    old_links = seats(old_matches).selectExpr(*ENTRY_KEYS, "opponent", "true AS is_old")
    all_links = old_links.union(
        seats(new_matches).selectExpr(*ENTRY_KEYS, "opponent", "false")
    )
    affected_links = join_lookup(
        all_links,
        player_deltas.selectExpr("player_id AS opponent", "wins", "old_wins"),
        ["opponent"],
    )
    omw_deltas = affected_links.groupBy(*ENTRY_KEYS, "opponent").agg(
        expr("min(wins + if(is_old, 0, old_wins))").alias("omw")
    )

    total_deltas = materialize(
        player_deltas.where("total_matches > 0")
        .unionByName(omw_deltas.where("omw > 0"), allowMissingColumns=True)
        .groupBy(*ENTRY_KEYS)
        .agg(*[F.sum(column).alias(f"new_{column}") for column in _COUNT_COLUMNS])
    )
    update_exprs = [
        f"{column} + coalesce(new_{column}, 0) AS {column}" for column in _COUNT_COLUMNS
    ]
    return (
        lookup_standings(total_deltas.select("player_id"))
        .join(total_deltas, ENTRY_KEYS)
        .selectExpr(*ENTRY_KEYS, "player_name", *update_exprs)
    )
