"""Tournament summaries and reports derived from the standings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    lead,
    row_number,
    struct,
)

from wallchart.functions.names import name_key
from wallchart.functions.outcomes import unordered_pair
from wallchart.operators.incremental import compute_standings_updates
from wallchart.operators.seats import ENTRY_KEYS, seats
from wallchart.operators.standings import leaders, rank_order, rankings
from wallchart.operators.tournaments import count_players
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import (
    number_rows,
    collect_ordered_lists,
    add_window_measures,
    group_row_number,
)


def score_groups(standings_df: DataFrame) -> DataFrame:
    """Return the group size, rank range and tiebreaker statistics for each tournament and win count."""
    ties = standings_df.groupBy("tournament", "wins", "omw").agg(
        count("*").alias("level")
    )
    groups = ties.groupBy("tournament", "wins").agg(
        F.sum("level").alias("group_size"),
        F.min("omw").alias("min_omw"),
        F.max("omw").alias("max_omw"),
        F.expr("sum(if(level > 1, level, 0))").alias("decided_by_id"),
    )
    # Window partitions stay small: one row per distinct win count, and n of those require about n * n / 2 matches.
    last_rank = F.sum("group_size").over(
        Window.partitionBy("tournament").orderBy(desc("wins"))
    )
    ranked = groups.withColumn("last_rank", last_rank).withColumn(
        "first_rank", F.expr("last_rank - group_size + 1")
    )
    return ranked.select(
        "tournament",
        "wins",
        "group_size",
        "first_rank",
        "last_rank",
        "min_omw",
        "max_omw",
        "decided_by_id",
    )


def tournament_summary(
    tournaments: DataFrame,
    players: DataFrame,
    matches: DataFrame,
    standings_df: DataFrame,
) -> DataFrame:
    """Return the player count, match counts by type and leader for each tournament."""
    count_exprs = {
        "total_matches": "count(*)",
        "byes": "count_if(player2 IS NULL)",
        "draws": "count_if(player2 IS NOT NULL AND winner IS NULL)",
    }
    match_counts = matches.groupBy("tournament").agg(
        *[F.expr(expr).alias(name) for name, expr in count_exprs.items()]
    )
    # Only rematches require a shuffle by player pair, so they are aggregated separately from the other totals.
    pair_counts = (
        matches.where("player2 IS NOT NULL")
        .groupBy("tournament", *unordered_pair())
        .count()
    )
    rematch_counts = pair_counts.groupBy("tournament").agg(
        F.expr("sum(count - 1) AS rematches")
    )
    return (
        count_players(tournaments, players)
        .join(match_counts, "tournament", "left")
        .join(rematch_counts, "tournament", "left")
        .fillna(0, [*count_exprs, "rematches"])
        .join(leaders(standings_df), "tournament", "left")
    )


def podiums(standings_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each tournament's top players and the criterion (wins, omw or id) that ranks each above the next."""
    window = Window.partitionBy("tournament").orderBy(*rank_order())
    # Spark applies the rank limit per partition before the shuffle, so even a large tournament shuffles few rows.
    top_players = standings_df.withColumn("rank", row_number().over(window)).where(
        col("rank") <= top_n + 1
    )
    with_next = top_players.withColumn(
        "next", lead(struct("wins", "omw")).over(window)
    ).where(col("rank") <= top_n)
    ahead_by_expr = """
        CASE WHEN next IS NULL THEN NULL
             WHEN wins != next.wins THEN 'wins'
             WHEN omw != next.omw THEN 'omw'
             ELSE 'id' END AS ahead_by"""
    return with_next.selectExpr(
        "tournament",
        "bigint(rank) AS rank",
        "player_id",
        "player_name",
        "wins",
        "omw",
        ahead_by_expr,
    )


def crosstable(standings_df: DataFrame, matches: DataFrame) -> DataFrame:
    """Build the crosstable of each player's ``results`` in match order, such as ``W12 D3 W- Lx``.

    Each result is W (win), D (draw) or L (loss), followed by the opponent's rank, ``-`` for a bye or ``x`` for a guest.
    """
    ranks = materialize(
        rankings(standings_df.select(*ENTRY_KEYS, "wins", "omw")).select(
            "tournament", "rank", "player_id", "wins"
        )
    )
    player_matches = seats(matches)
    opponent_ranks = ranks.selectExpr("tournament", "player_id AS opponent", "rank")
    with_opponent_rank = player_matches.join(
        opponent_ranks, ["tournament", "opponent"], "left"
    )
    cell_expr = """concat(CASE WHEN won THEN 'W' WHEN winner IS NULL THEN 'D' ELSE 'L' END,
                     CASE WHEN opponent IS NULL THEN '-' ELSE coalesce(string(rank), 'x') END) AS cell"""
    results = collect_ordered_lists(
        with_opponent_rank.selectExpr(*ENTRY_KEYS, "match_id", cell_expr),
        ENTRY_KEYS,
        "match_id",
        "cell",
        "results",
        player_matches,
    )
    joined = ranks.join(results, ENTRY_KEYS, "left")
    return joined.select(*ranks.columns, concat_ws(" ", "results").alias("results"))


def career_leaderboard(standings_df: DataFrame) -> DataFrame:
    """Aggregate career totals per normalized name, ranked by first places, then wins, then earliest entry."""
    entries = materialize(
        standings_df.withColumn("name_key", name_key("player_name")).drop(
            "player_name", "byes"
        )
    )
    winners = (
        leaders(entries)
        .where("leader_wins > 0")
        .selectExpr("leader_id AS player_id", "true AS leads")
    )
    career_totals = (
        entries.where("name_key != ''")
        .join(winners, "player_id", "left")
        .groupBy("name_key")
        .agg(
            count("*").alias("entries"),
            count_distinct("tournament").alias("tournaments_entered"),
            F.sum("wins").alias("wins"),
            F.sum("total_matches").alias("total_matches"),
            count("leads").alias("first_places"),
            F.min("player_id").alias("first_id"),
        )
    )
    ranked, _ = number_rows(
        career_totals, [desc("first_places"), desc("wins"), "first_id"], "place"
    )
    return ranked.drop("first_id")


def rank_movement(
    standings_df: DataFrame, matches: DataFrame, new_matches: DataFrame
) -> DataFrame:
    """Compute how each player's rank, wins and tiebreaker would change if ``new_matches`` were appended."""
    baseline = materialize(standings_df)
    updates = compute_standings_updates(
        lambda _: baseline, matches, materialize(new_matches)
    )
    joined = baseline.join(
        updates.selectExpr(*ENTRY_KEYS, "wins AS new_wins", "omw AS new_omw"),
        ENTRY_KEYS,
        "left",
    ).selectExpr(
        *ENTRY_KEYS,
        "wins",
        "omw",
        "coalesce(new_wins, wins) AS new_wins",
        "coalesce(new_omw, omw) AS new_omw",
    )
    new_order = [desc("new_wins"), desc("new_omw"), "player_id"]
    ranked = add_window_measures(
        joined,
        ["tournament"],
        rank_order(),
        sized_like=baseline,
        rank_before=group_row_number(),
    )
    ranked = add_window_measures(
        ranked,
        ["tournament"],
        new_order,
        sized_like=baseline,
        rank_after=group_row_number(),
    )
    return ranked.selectExpr(
        *ENTRY_KEYS,
        "rank_before",
        "rank_after",
        "rank_before - rank_after AS places_gained",
        "new_wins - wins AS wins_gained",
        "new_omw - omw AS omw_gained",
    )
