"""Prioritise complaints about results using a model trained on arbiters' past rulings.

A complaint alleges prearranged ``draws`` between two players, fixed ``upsets`` in one player's favour, or falsely claimed
``forfeits``. For each complaint, the observed event count is compared with the expected count, based on the tournament's
base rates and both players' results against other opponents. A logistic regression estimates, for each complaint kind,
how the excess relates to the probability of being upheld.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from wallchart.models.form import PRIOR_GAMES
from wallchart.models.logistic import fit_logistic
from wallchart.models.suspicion import compute_field_rates
from wallchart.operators.seats import explode_game_sides, score_matches
from wallchart.operators.standings import compute_seat_totals
from wallchart.runtime.scratch import frees_scratch, materialize
from wallchart.runtime.skew import join_lookup

KINDS = ("draws", "upsets", "forfeits")
_PAIR_KEYS = ["player_id", "other_id"]
_STAT_COLUMNS = ["trials", "observed", "expected"]


def _compute_pair_stats(complaints: DataFrame, matches: DataFrame) -> DataFrame:
    sides = explode_game_sides(score_matches(matches)).withColumnRenamed(
        "opponent", "other_id"
    )
    player_totals = sides.groupBy("player_id").agg(count("*"), F.sum("score"))
    pair_games = join_lookup(
        sides, complaints.select(*_PAIR_KEYS).distinct(), _PAIR_KEYS, "left_semi"
    )
    with_rates = join_lookup(
        pair_games,
        compute_field_rates(
            score_matches(matches), "count_if(score = 0.5)", "count(*)"
        ),
        ["tournament"],
    )
    agg_exprs = (
        "count(*) AS games",
        "count_if(score = 1) AS wins",
        "count_if(score = 0.5) AS draws",
        "sum(rate) AS due",
    )
    pair_stats = join_lookup(
        complaints,
        with_rates.groupBy(*_PAIR_KEYS).agg(*map(expr, agg_exprs)),
        _PAIR_KEYS,
    )
    for id_col, points_expr in zip(
        _PAIR_KEYS, ("wins + draws / 2", "games - wins - draws / 2")
    ):
        score_rate = f"(all_points - ({points_expr}) + {PRIOR_GAMES} / 2) / (all_games - games + {PRIOR_GAMES})"
        pair_stats = join_lookup(
            pair_stats, player_totals.toDF(id_col, "all_games", "all_points"), [id_col]
        )
        pair_stats = pair_stats.withColumn(
            f"{id_col}_odds", expr(f"1 / (1 / ({score_rate}) - 1)")
        ).drop("all_games", "all_points")
    return pair_stats.selectExpr(
        "ruling_id",
        "if(kind = 'draws', games, games - draws) AS trials",
        "if(kind = 'draws', draws, wins) AS observed",
        "if(kind = 'draws', due, (games - draws) * player_id_odds / (player_id_odds + other_id_odds)) AS expected",
    )


def _compute_forfeit_stats(complaints: DataFrame, matches: DataFrame) -> DataFrame:
    totals = materialize(compute_seat_totals(matches))
    with_rates = join_lookup(
        totals,
        compute_field_rates(totals, "sum(byes)", "sum(total_matches)"),
        ["tournament"],
    )
    stats = with_rates.groupBy("player_id").agg(
        *map(expr, ("sum(total_matches)", "sum(byes)", "sum(total_matches * rate)"))
    )
    return join_lookup(
        complaints, stats.toDF("player_id", *_STAT_COLUMNS), ["player_id"]
    ).select("ruling_id", *_STAT_COLUMNS)


def evaluate_complaints(complaints: DataFrame, matches: DataFrame) -> DataFrame:
    """Add match statistics to complaints (``ruling_id, kind, player_id, other_id``), filling missing ones with zero.

    ``observed`` and ``expected`` are the actual and expected counts of the alleged event in ``trials`` games.
    ``excess`` is their difference in standard deviations.
    """
    stats = _compute_pair_stats(
        complaints.where("kind IN ('draws', 'upsets')"), matches
    )
    stats = stats.union(
        _compute_forfeit_stats(complaints.where("kind = 'forfeits'"), matches)
    )
    z_score = expr(
        "(observed - expected) / sqrt(expected * (1 - expected / greatest(trials, 1)) + 0.25D)"
    )
    return (
        complaints.join(stats, "ruling_id", "left")
        .fillna(0, _STAT_COLUMNS)
        .withColumn("excess", z_score)
    )


@frees_scratch
def triage_complaints(complaints: DataFrame, matches: DataFrame) -> DataFrame:
    """Run :func:`evaluate_complaints` and add the probability ``p_upheld``, trained on rows with non-null ``upheld``."""
    evaluated = materialize(evaluate_complaints(complaints, matches))
    features = {
        f"is_{kind}": col("kind").eqNullSafe(kind).cast("double") for kind in KINDS
    }
    features |= {
        f"excess_{kind}": col("excess") * features[f"is_{kind}"] for kind in KINDS
    }
    with_features = evaluated.withColumns(features)
    model = fit_logistic(
        with_features.where("upheld IS NOT NULL").withColumnRenamed("upheld", "label"),
        list(features),
    )
    return with_features.select(
        *evaluated.columns, model.probability().alias("p_upheld")
    )
