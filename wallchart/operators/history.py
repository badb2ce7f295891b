"""Metrics that depend on match order. The log has no round numbers, so a player's n-th match is their round n."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count_if,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from wallchart.operators.seats import (
    ENTRY_KEYS,
    select_entrants,
    filter_to_entrants,
    seats,
)
from wallchart.operators.standings import rank_order
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import (
    SLICE_COLUMN,
    WindowMeasure,
    explode_range,
    group_size,
    apply_measures,
    add_window_measures,
    group_row_number,
    running_count,
    running_sum,
    slice_hot_groups,
)

# Page size for looking up an opponent's rounds; most match histories fit on one page.
_ROUNDS_PER_PAGE = 16
_PAGE = f"round_no DIV {_ROUNDS_PER_PAGE}"


def _aggregate_in_match_order(
    matches: DataFrame, keep_slices: bool = False, **measures: WindowMeasure
) -> DataFrame:
    player_matches = seats(matches).drop("winner")
    if keep_slices:
        return apply_measures(
            slice_hot_groups(player_matches, ENTRY_KEYS, ["match_id"], stored=True),
            ENTRY_KEYS,
            ["match_id"],
            **measures,
        )
    return add_window_measures(
        player_matches, ENTRY_KEYS, ["match_id"], stored=True, **measures
    )


def win_streaks(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's longest win streak, the match that started it, and their current streak."""
    # Gaps and islands: wins are in the same streak exactly when the same number of non-wins precede them.
    streaks = (
        _aggregate_in_match_order(matches, setbacks=running_count(~col("won")))
        .groupBy(*ENTRY_KEYS, "setbacks")
        .agg(
            count_if("won").alias("length"),
            expr("min(if(won, match_id, NULL))").alias("start"),
        )
    )
    streak_stats = streaks.groupBy(*ENTRY_KEYS).agg(
        F.max("length").alias("longest_streak"),
        min_by("start", struct(-col("length"), "setbacks")).alias("streak_start"),
        max_by("length", "setbacks").alias("current_streak"),
    )
    return (
        select_entrants(players)
        .select(*ENTRY_KEYS)
        .join(streak_stats, ENTRY_KEYS, "left")
        .fillna(0, ["longest_streak", "current_streak"])
    )


def extra_tiebreaks(standings_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Compute four additional tie-breaks for players who are tied in the standings.

    ``trimmed_omw`` drops the best and the worst of three or more opponents, ``beaten_omw`` counts beaten opponents
    only, ``opponents_omw`` sums the opponents' own tie-breaks, and ``running_wins`` rewards winning early.
    """
    standings_df = materialize(standings_df.select(*ENTRY_KEYS, "wins", "omw"))
    opponents = (
        seats(matches)
        .groupBy(*ENTRY_KEYS, "opponent")
        .agg(F.max("won").alias("beaten"))
    )
    opponent_tiebreaks = (
        opponents.join(
            standings_df.selectExpr("player_id AS opponent", "wins", "omw"), "opponent"
        )
        .groupBy(*ENTRY_KEYS)
        .agg(
            expr("sum(wins) - if(count(*) >= 3, max(wins) + min(wins), 0)").alias(
                "trimmed_omw"
            ),
            expr("sum(if(beaten, wins, 0))").alias("beaten_omw"),
            F.sum("omw").alias("opponents_omw"),
        )
    )
    cumulative_wins = _aggregate_in_match_order(matches, wins=running_count(col("won")))
    cumulative_tiebreak = cumulative_wins.groupBy(*ENTRY_KEYS).agg(
        F.sum("wins").alias("running_wins")
    )
    return (
        standings_df.join(opponent_tiebreaks, ENTRY_KEYS, "left")
        .join(cumulative_tiebreak, ENTRY_KEYS, "left")
        .fillna(0)
    )


def _build_player_rounds(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return one row per entrant and match, with ``round_no``, cumulative ``wins`` and total rounds ``played``.

    A match history ``is_short`` if it fits on one page and in one task. ``rematch`` flags are complete only for those.
    """
    measures = {
        "round_no": group_row_number(),
        "wins": running_count(col("won")),
        "played": group_size(),
    }
    numbered = _aggregate_in_match_order(matches, keep_slices=True, **measures)
    # Entries with a duplicate id share their gains, which only the aggregation for long histories handles.
    ids_are_unique = players.groupBy("id").count().where("count > 1").isEmpty()
    partition_keys = [*ENTRY_KEYS, "opponent"]
    is_short = (col("played") < _ROUNDS_PER_PAGE) & lit(ids_are_unique)
    if SLICE_COLUMN in numbered.columns:
        partition_keys = [*partition_keys, SLICE_COLUMN]
        is_short = is_short & (col(SLICE_COLUMN) < 0)
    is_rematch = (
        row_number().over(Window.partitionBy(*partition_keys).orderBy("round_no")) > 1
    )
    flagged = numbered.withColumns({"is_short": is_short, "rematch": is_rematch})
    return filter_to_entrants(flagged.drop("match_id", SLICE_COLUMN), players)


def _join_opponent_gains(meetings: DataFrame, rounds: DataFrame) -> DataFrame:
    """Join each meeting to a ``page`` of the opponent's history, returning one row per ``round_no`` with a ``gain``.

    An opponent contributes their cumulative wins at the first meeting, plus one for each later win. If
    ``opponent_played`` is null, the end of the history is inferred from the page. Unmatched meetings are kept with
    zero gain.
    """
    opponent_rounds = rounds.selectExpr(
        *(
            "player_id AS opponent",
            f"{_PAGE} AS page",
            "round_no AS step",
            "wins AS opponent_wins",
            "won",
        ),
        "round_no = played AS is_last",
    )
    return (
        meetings.join(opponent_rounds, ["opponent", "page"], "left")
        .withColumn(
            "last",
            expr("least(played, coalesce(opponent_played, if(is_last, step, NULL)))"),
        )
        .withColumn("first", least("met_in", "last"))
        .where("step IS NULL OR step = first OR (won AND step BETWEEN first AND last)")
        .withColumn("round_no", greatest("met_in", "step"))
        .withColumn(
            "gain",
            expr(
                "CASE WHEN step = first THEN opponent_wins WHEN step > first THEN 1 ELSE 0 END"
            ),
        )
    )


def _compute_omw_gains(player_rounds: DataFrame, all_rounds: DataFrame) -> DataFrame:
    """Compute the per-round tie-break increase for ``player_rounds``, for match histories of any length.

    An opponent's wins only count while both players have rounds left, so a very active player's long history is not
    replicated for each of their many opponents.
    """
    first_meetings = player_rounds.groupBy("player_id", "played", "opponent").agg(
        F.min("round_no").alias("met_in")
    )
    round_counts = all_rounds.where("round_no = 1").selectExpr(
        "player_id AS opponent", "played AS opponent_played"
    )
    page_bounds = {"first_page": "met_in", "last_page": "played"}
    page_ranges = first_meetings.join(round_counts, "opponent").withColumns(
        {
            page_col: expr(
                f"least({round_col}, opponent_played) DIV {_ROUNDS_PER_PAGE}"
            )
            for page_col, round_col in page_bounds.items()
        }
    )
    gains = _join_opponent_gains(
        explode_range(page_ranges, "first_page", "last_page", "page"), all_rounds
    )
    return gains.groupBy("player_id", "round_no").agg(F.sum("gain").alias("gain"))


def _union_rounds_and_gains(rounds: DataFrame) -> DataFrame:
    """Return one row per round with its ``wins``, plus gain-only rows where ``wins`` is null.

    A round's tie-break increase is the sum of ``gain`` over all its rows. A short history needs only the first page of
    each opponent and has few gains, so its rounds are joined directly and aggregation is left to the running sum.
    """
    short_history = rounds.where("is_short")
    long_history = rounds.where("NOT is_short")
    # Rematches and byes get a null page, so they match nothing. Byes use the player's own id as the join key to avoid skew.
    join_key_exprs = (
        "coalesce(opponent, player_id) AS opponent",
        f"if(rematch OR opponent IS NULL, NULL, {_PAGE}) AS page",
    )
    meetings = short_history.selectExpr(
        *ENTRY_KEYS,
        "wins",
        "played",
        "round_no AS met_in",
        *join_key_exprs,
        "NULL AS opponent_played",
    )
    raw_gains = _join_opponent_gains(meetings, rounds).selectExpr(
        *ENTRY_KEYS, "round_no", "if(step > first, NULL, wins) AS wins", "gain"
    )
    aggregated_gains = long_history.join(
        _compute_omw_gains(long_history, rounds), ["player_id", "round_no"], "left"
    ).fillna(0, "gain")
    return raw_gains.union(aggregated_gains.select(raw_gains.columns))


def standings_history(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's ``wins, omw, rank`` after each of their rounds, using all results up to that round."""
    rounds = materialize(_build_player_rounds(players, matches))
    gains_first_order = ["round_no", asc_nulls_first("wins")]
    with_omw = add_window_measures(
        _union_rounds_and_gains(rounds),
        ENTRY_KEYS,
        gains_first_order,
        sized_like=rounds,
        omw=running_sum("gain"),
    )
    history = with_omw.where("wins IS NOT NULL").select(
        *ENTRY_KEYS, "round_no", "wins", "omw"
    )
    return add_window_measures(
        history,
        ["tournament", "round_no"],
        rank_order(),
        sized_like=rounds,
        rank=group_row_number(),
    )
