"""Predict which players will drop out of a tournament from their first three matches.

Tournaments are hashed into folds, and each fold is scored by a model trained on the others. This prevents a
tournament's later results from leaking into its own predictions, so accuracy is measured on held-out data.
"""

import json
from typing import NamedTuple

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit, pmod

from wallchart.models.logistic import LogisticModel, fit_logistic
from wallchart.operators.audits import round_readiness
from wallchart.operators.seats import ENTRY_KEYS, select_entrants, seats
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import join_lookup, add_window_measures, group_row_number

OPENING_MATCHES = 3

# Player-level features: conditions counted over each player's opening matches.
_OPENING_COUNTS = {
    "early_wins": "won AND opponent IS NOT NULL",
    "early_draws": "winner IS NULL",
    "early_byes": "opponent IS NULL",
    "won_latest": f"won AND round_no = {OPENING_MATCHES}",
}
# Tournament-level features: round count grows sublinearly with field size, and early attrition predicts more dropouts.
_FIELD_FEATURES = {
    "field_scale": "ln(ln(count(*) + 1))",
    "attrition": f"avg(int(total_matches BETWEEN 1 AND {OPENING_MATCHES - 1}))",
}
_FEATURES = [*_OPENING_COUNTS, *_FIELD_FEATURES]


def _assign_fold(num_folds: int) -> Column:
    return pmod(F.hash("tournament"), lit(num_folds))


class DropoutModel(NamedTuple):
    """One logistic model for each fold of tournaments."""

    by_fold: list[LogisticModel]

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``p_leave`` to the output of :func:`opening_features`, for finished or ongoing tournaments."""
        probabilities = array(*[model.probability() for model in self.by_fold])
        return features.withColumn(
            "p_leave", probabilities[_assign_fold(len(self.by_fold))]
        )


def opening_features(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return features, ``total_matches`` and the tournament's ``usual_matches`` for players who completed the opening."""
    numbered = add_window_measures(
        seats(matches),
        ENTRY_KEYS,
        ["match_id"],
        stored=True,
        round_no=group_row_number(),
    )
    counts = [
        F.expr(f"count_if(round_no <= {OPENING_MATCHES} AND {condition}) AS {name}")
        for name, condition in _OPENING_COUNTS.items()
    ]
    opening_stats = numbered.groupBy(*ENTRY_KEYS).agg(
        count("*").alias("total_matches"), *counts
    )
    entries = materialize(
        select_entrants(players)
        .select(*ENTRY_KEYS)
        .join(opening_stats, ENTRY_KEYS, "left")
        .fillna(0)
    )
    tournament_stats = entries.groupBy("tournament").agg(
        *[F.expr(expr).alias(name) for name, expr in _FIELD_FEATURES.items()]
    )
    tournament_stats = tournament_stats.join(
        round_readiness(entries).select("tournament", "usual_matches"), "tournament"
    )
    return join_lookup(
        entries.where(col("total_matches") >= OPENING_MATCHES),
        tournament_stats,
        ["tournament"],
    )


def with_labels(features: DataFrame) -> DataFrame:
    """Keep tournaments with enough rounds to label and add ``left_early``: at least two matches below ``usual_matches``."""
    eligible = features.where(col("usual_matches") >= OPENING_MATCHES + 2)
    return eligible.withColumn(
        "left_early", F.expr("total_matches <= usual_matches - 2")
    )


def train_dropout_model(
    labelled: DataFrame, path: str, num_folds: int = 3
) -> DropoutModel:
    """Train on labelled features and save the model to the new directory ``path``."""
    examples = labelled.withColumnRenamed("left_early", "label")
    fold_models = [
        fit_logistic(examples.where(_assign_fold(num_folds) != fold), _FEATURES)
        for fold in range(num_folds)
    ]
    files.create_text(
        labelled.sparkSession,
        f"{path}/model.json",
        json.dumps([model._asdict() for model in fold_models]),
    )
    return DropoutModel(fold_models)


def load_dropout_model(spark: SparkSession, path: str) -> DropoutModel:
    """Load a saved model from ``path``."""
    return DropoutModel(
        [
            LogisticModel(**model)
            for model in json.loads(files.read_text(spark, f"{path}/model.json"))
        ]
    )


def area_under_curve(predictions: DataFrame) -> float | None:
    """Return the ROC AUC of ``p_leave`` against ``left_early``, or None if either class is missing."""
    weighted = predictions.groupBy(
        "p_leave", col("left_early").cast("double").alias("label")
    ).count()
    if predictions.select("left_early").distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol="p_leave", weightCol="count"
    ).evaluate(weighted)
