"""Compute wins, the opponent match wins tiebreaker (``omw``) and player rankings.

A match counts for a player only in the tournament they are registered in. Byes count as regular matches, draws
score nothing, and a win is ignored if the winner is not one of the match's players.

A guest is a player who appears in a tournament's matches without being registered in that tournament.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    isnull,
)

from wallchart.functions.outcomes import unordered_pair
from wallchart.operators.seats import (
    ENTRY_KEYS,
    select_entrants,
    filter_to_entrants,
    seats,
)
from wallchart.runtime.pruning import Ranges, get_covering_ranges, in_ranges
from wallchart.runtime.skew import (
    number_rows,
    add_window_measures,
    group_row_number,
    aggregate_within_groups,
)

PUBLISHED_COLUMNS = [
    "tournament",
    "player_id",
    "player_name",
    "wins",
    "total_matches",
    "omw",
]
# Above this limit, guests span so many tournaments that pruning no longer helps, so all matches are scanned.
MAX_GUESTS_LOOKED_UP = 20_000


def rank_order() -> list[Column]:
    """Return the ranking sort order: wins descending, tiebreaker descending, then player id ascending."""
    return [desc("wins"), desc("omw"), asc("player_id")]


def rank_key() -> Column:
    """Return :func:`rank_order` as a struct sort key, where smaller values rank higher."""
    return expr("named_struct('wins', -wins, 'omw', -omw, 'player_id', player_id)")


def compute_seat_totals(matches: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``wins, total_matches, byes`` per tournament and player, including guests."""
    return (
        seats(matches, scope)
        .groupBy(*scope, *ENTRY_KEYS)
        .agg(
            count_if("won").alias("wins"),
            count("*").alias("total_matches"),
            count_if(isnull("opponent")).alias("byes"),
        )
    )


def player_scores(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``wins`` and ``total_matches`` for registered players with at least one match."""
    return filter_to_entrants(compute_seat_totals(matches), players).drop("byes")


def records(
    players: DataFrame, matches: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return each player's ``wins, total_matches, byes``, defaulting to zero, without computing the tiebreaker."""
    joined = select_entrants(players, scope).join(
        compute_seat_totals(matches, scope), [*scope, *ENTRY_KEYS], "left"
    )
    return joined.fillna(0, ["wins", "total_matches", "byes"])


def _aggregate_head_to_head(
    matches: DataFrame, scope: Sequence[str] = (), by_field: bool = False
) -> DataFrame:
    """Aggregate ``meetings`` and ``wins`` per ``tournament, player_id, opponent``; the opponent is null for byes.

    The standings plan uses this result twice. The higher id's wins are derived so that both branches need an
    identical aggregate, which Spark computes once. ``by_field`` co-locates the rows of each non-skewed tournament.
    """
    keys = [*scope, "tournament"]

    def aggregate_by_pair(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, *unordered_pair()).agg(
            count("*").alias("meetings"),
            expr("count_if(winner = least(player1, player2)) AS low_wins"),
            expr("count_if((winner IN (player1, player2)) IS NOT TRUE) AS unwon"),
        )

    filtered = matches.where(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    pairs = (
        aggregate_within_groups(filtered, keys, aggregate_by_pair, sized_like=filtered)
        if by_field
        else aggregate_by_pair(filtered)
    )
    unpivot_expr = """stack(2, low_id, high_id, low_wins, nullif(high_id, low_id), low_id, meetings - low_wins - unwon)
               AS (player_id, opponent, wins)"""
    return pairs.selectExpr(*keys, "meetings", unpivot_expr).where(
        "player_id IS NOT NULL"
    )


def _aggregate_player_totals(
    head_to_head: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Roll up head-to-head rows to the same totals as :func:`compute_seat_totals`.

    Wins are derived here as well, so that both branches of the plan share one aggregate.
    """
    byes_expr = "nvl2(opponent, 0, meetings)"
    return head_to_head.groupBy(*scope, *ENTRY_KEYS).agg(
        expr(
            f"sum(meetings) + sum({byes_expr}) - sum(meetings + {byes_expr} - wins) AS wins"
        ),
        expr("sum(meetings) AS total_matches"),
        expr(f"sum({byes_expr}) AS byes"),
    )


def _compute_opponent_wins(
    players: DataFrame, head_to_head: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Return ``opponent, opponent_wins`` for players with a win: their contribution to each opponent's ``omw``."""
    entrant_totals = filter_to_entrants(
        _aggregate_player_totals(head_to_head, scope).where("wins > 0"), players, scope
    )
    return entrant_totals.selectExpr(
        *scope, "player_id AS opponent", "wins AS opponent_wins"
    )


def _build_standings(
    players: DataFrame,
    head_to_head: DataFrame,
    wins: DataFrame,
    scope: Sequence[str] = (),
) -> DataFrame:
    keys = [*scope, *ENTRY_KEYS]
    totals = _aggregate_player_totals(head_to_head, scope)
    # The join key omits the tournament so that guests contribute the wins from their own tournament.
    omw = (
        head_to_head.join(wins, [*scope, "opponent"])
        .groupBy(*keys)
        .agg(F.sum("opponent_wins").alias("omw"))
    )
    joined = (
        select_entrants(players, scope)
        .join(totals, keys, "left")
        .join(omw, keys, "left")
    )
    metric_exprs = [
        f"coalesce({name}, 0) AS {name}"
        for name in ("wins", "total_matches", "omw", "byes")
    ]
    return joined.selectExpr(*keys, "player_name", *metric_exprs)


def standings(
    players: DataFrame, matches: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each player's ``wins, total_matches, omw, byes`` for ranking and pairing. The result is unsorted."""
    head_to_head = _aggregate_head_to_head(matches, scope, by_field=True)
    return _build_standings(
        players,
        head_to_head,
        _compute_opponent_wins(players, head_to_head, scope),
        scope,
    )


def opponent_match_wins(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute each player's ``omw``: the total wins of their distinct opponents."""
    return standings(players, matches).select(*ENTRY_KEYS, "omw")


def _find_guest_ids(entrants: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the ``id`` of each player who appears in a tournament's matches but not among its entrants."""
    return (
        seats(matches)
        .selectExpr("player_id AS id")
        .distinct()
        .join(entrants, "id", "left_anti")
    )


def _build_field_standings(
    entrants: DataFrame, matches: DataFrame, guests: DataFrame, guest_matches: DataFrame
) -> DataFrame:
    """Build the standings for one tournament.

    ``guests`` holds rows of the players table, and ``guest_matches`` must cover the guests' own tournaments.
    """
    winners = guest_matches.where("winner IN (player1, player2)").selectExpr(
        "tournament", "winner AS player_id"
    )
    guest_wins = filter_to_entrants(winners, guests).groupBy("player_id").count()
    head_to_head = _aggregate_head_to_head(matches)
    return _build_standings(
        entrants,
        head_to_head,
        _compute_opponent_wins(entrants, head_to_head).union(guest_wins),
    )


def field_standings(
    players: DataFrame,
    matches: DataFrame | Callable[[Ranges], DataFrame],
    tournament: int,
) -> DataFrame:
    """Compute :func:`standings` for one tournament, pruning the scan to it and its guests' own tournaments.

    ``matches`` is the match log, or a function that reads it for the given ranges of tournament ids.
    """
    read_matches = (
        matches
        if callable(matches)
        else lambda ranges: matches.where(in_ranges("tournament", ranges))
    )
    entrants = players.where(col("tournament") == tournament)
    tournament_matches = read_matches([(tournament, tournament)])
    guest_ids = [
        guest.id
        for guest in _find_guest_ids(entrants, tournament_matches)
        .limit(MAX_GUESTS_LOOKED_UP + 1)
        .collect()
    ]
    if len(guest_ids) > MAX_GUESTS_LOOKED_UP:
        guests = players.join(
            _find_guest_ids(entrants, tournament_matches), "id", "left_semi"
        )
        tournament_ranges = [(-(2**63), 2**63 - 1)]
    else:
        is_guest = expr(
            f"id IN ({', '.join(f'{guest_id}L' for guest_id in guest_ids) or 'NULL'})"
        )
        # Collect and broadcast the guests: Spark cannot estimate their count and would rescan players and shuffle all wins.
        guests_arrow = players.where(
            in_ranges("id", get_covering_ranges(zip(guest_ids, guest_ids))) & is_guest
        ).toArrow()
        guests = broadcast(
            players.sparkSession.createDataFrame(guests_arrow, players.schema)
        )
        tournament_ranges = get_covering_ranges(
            (tournament_id, tournament_id)
            for tournament_id in guests_arrow["tournament"].to_pylist()
        )
    return _build_field_standings(
        entrants, tournament_matches, guests, read_matches(tournament_ranges)
    )


def current_standings(
    tournaments: DataFrame, players: DataFrame, matches: DataFrame
) -> DataFrame:
    """Compute :func:`standings` for the latest tournament as a single lazy plan.

    Other tournaments are scanned only for guests' wins.
    """
    is_current = col("tournament") == tournaments.agg(F.max("id")).scalar()
    entrants = players.where(is_current)
    current_matches = matches.where(is_current)
    return _build_field_standings(
        entrants,
        current_matches,
        players.join(_find_guest_ids(entrants, current_matches), "id", "left_semi"),
        matches,
    )


def published(table: DataFrame) -> DataFrame:
    """Select the published standings columns, sorted by tournament and rank."""
    return table.select(*PUBLISHED_COLUMNS).orderBy("tournament", *rank_order())


def rankings(table: DataFrame) -> DataFrame:
    """Add each player's unique, 1-based ``rank`` within their tournament to the standings."""
    return add_window_measures(
        table, ["tournament"], rank_order(), rank=group_row_number()
    )


def format_standings(table: DataFrame) -> DataFrame:
    """Sort the standings, add a global row number as ``place``, and drop the columns used only for sorting."""
    numbered, _ = number_rows(
        table.select(*PUBLISHED_COLUMNS), ["tournament", *rank_order()], "place"
    )
    return numbered.select(
        "place", "player_id", "player_name", "wins", "total_matches"
    ).orderBy("place")


def leaders(table: DataFrame) -> DataFrame:
    """Return ``tournament, leader_id, leader_wins`` for each tournament without computing a full ranking."""
    top_players = table.groupBy("tournament").agg(F.min(rank_key()).alias("best"))
    return top_players.selectExpr(
        "tournament", "best.player_id AS leader_id", "-best.wins AS leader_wins"
    )
