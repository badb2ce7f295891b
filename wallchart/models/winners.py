"""Win probabilities for a game between any two stored players.

A player's features are their margin in this tournament and their margin under the same name in others, both divided
by their total games. A logistic regression is fitted on the feature differences between the two players. Each stored
game is a training example that uses the players' records as of just before that game, to avoid target leakage.
"""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, expr, struct

from wallchart.models.form import PRIOR_GAMES, compute_career_form
from wallchart.models.logistic import LogisticModel, fit_logistic
from wallchart.operators.seats import explode_game_sides, games
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import add_window_measures, group_row_number, running_sum

_FEATURES = {
    "form": f"margin / (games + career_games + {PRIOR_GAMES})",
    "career": f"career_margin / (games + career_games + {PRIOR_GAMES})",
}
_FEATURE_EXPRS = [f"{formula} AS {name}" for name, formula in _FEATURES.items()]


class WinnerModel(NamedTuple):
    """The fitted weights and the features of every player."""

    odds: LogisticModel
    profiles: DataFrame

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``p_low_wins``, the win probability given no draw, to the ``low_id, high_id`` pairs of known players."""
        joined = pairs
        for side in ("low", "high"):
            profile = self.profiles.select(
                col("player_id").alias(f"{side}_id"), struct(*_FEATURES).alias(side)
            )
            joined = joined.join(profile, f"{side}_id")
        feature_diffs = joined.withColumns(
            {name: expr(f"low.{name} - high.{name}") for name in _FEATURES}
        )
        return feature_diffs.select(
            *pairs.columns, self.odds.probability().alias("p_low_wins")
        )


def _build_training_examples(
    played_games: DataFrame, career_form: DataFrame
) -> DataFrame:
    """Return one row per decisive game, from the lower id's perspective because the seat order leaks the label."""
    sides = explode_game_sides(played_games).selectExpr(
        "match_id",
        "player_id",
        "2 * score - 1 AS result",
        "if(player_id < opponent, 1, -1) AS side",
    )
    feature_diffs = [
        expr(f"sum(side * {formula}) AS {name}") for name, formula in _FEATURES.items()
    ]
    return (
        add_window_measures(
            sides,
            ["player_id"],
            ["match_id"],
            stored=True,
            games=group_row_number(),
            margin=running_sum("result"),
        )
        .where("result != 0")
        .withColumns({"games": expr("games - 1"), "margin": expr("margin - result")})
        .join(
            career_form.select("player_id", "career_games", "career_margin"),
            "player_id",
        )
        .groupBy("match_id")
        .agg(expr("sum(side * result) > 0 AS label"), *feature_diffs)
    )


def train_winner_model(
    players: DataFrame, matches: DataFrame, path: str
) -> WinnerModel:
    """Train on the stored games and save the model to the new directory ``path``."""
    played_games = materialize(games(players, matches))
    career_form = materialize(compute_career_form(players, played_games))
    model = fit_logistic(
        _build_training_examples(played_games, career_form),
        list(_FEATURES),
        with_intercept=False,
    )
    career_form.selectExpr("player_id", *_FEATURE_EXPRS).write.parquet(
        f"{path}/profiles"
    )
    files.create_text(
        players.sparkSession, f"{path}/model.json", json.dumps(model._asdict())
    )
    return load_winner_model(players.sparkSession, path)


def load_winner_model(spark: SparkSession, path: str) -> WinnerModel:
    """Load a saved model."""
    model = LogisticModel(**json.loads(files.read_text(spark, f"{path}/model.json")))
    profiles = spark.read.schema("player_id long, form double, career double").parquet(
        f"{path}/profiles"
    )
    return WinnerModel(model, profiles)


def log_loss(predictions: DataFrame) -> float | None:
    """Return the mean natural-log loss over the predictions that have a ``winner``, or None if there are none."""
    loss = expr("-ln(if(winner = low_id, p_low_wins, 1 - p_low_wins))")
    return predictions.where("winner IS NOT NULL").agg(avg(loss)).first()[0]
