"""Queries for ratings, predictions, record linkage and anomaly detection."""

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wallchart.functions.outcomes import unordered_pair, winner
from wallchart.models import (
    complaints,
    dropouts,
    elo,
    persons,
    strength,
    suspicion,
    winners,
)
from wallchart.operators.intake import once
from wallchart.queries.workspace import new_output_folder
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize
from wallchart.sources.tables import load_tables, load_players_and_matches

log = logging.getLogger(__name__)


def _write_metrics(
    spark: SparkSession, model_path: str, **metrics: float | None
) -> None:
    log.info("Model at %s: %s", model_path, metrics)
    files.create_text(spark, f"{model_path}/metrics.json", json.dumps(metrics))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's Elo rating within their tournament."""
    return elo.elo_ratings(*load_players_and_matches(spark, data_dir))


def fit_player_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's opponent-adjusted strength, independent of match order."""
    return strength.fit_player_strength(*load_players_and_matches(spark, data_dir))


def predict_match_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored matches and predict win probabilities for reported games. Log loss is saved with the model."""
    model_path = new_output_folder(spark, "model")
    model = winners.train_winner_model(
        *load_players_and_matches(spark, data_dir), model_path
    )
    reports = once(*load_tables(spark, data_dir, "match_reports"), "report_id").where(
        "player1 != player2"
    )
    predictions = materialize(
        model.score(
            reports.select("report_id", *unordered_pair(), winner().alias("winner"))
        )
    )
    _write_metrics(spark, model_path, log_loss=winners.log_loss(predictions))
    return predictions.drop("winner")


def predict_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's dropout probability and actual outcome. ROC AUC is saved with the model."""
    model_path = new_output_folder(spark, "model")
    labelled = materialize(
        dropouts.with_labels(
            dropouts.opening_features(*load_players_and_matches(spark, data_dir))
        )
    )
    predictions = dropouts.train_dropout_model(labelled, model_path).score(labelled)
    _write_metrics(
        spark, model_path, area_under_roc=dropouts.area_under_curve(predictions)
    )
    return predictions.select("tournament", "player_id", "left_early", "p_leave")


def link_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a person id to each player record, linking the same person across tournaments."""
    return persons.link_persons(*load_players_and_matches(spark, data_dir))


def suspicious_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag players and pairs with statistically unlikely results for arbiter review."""
    return suspicion.suspicious_results(*load_players_and_matches(spark, data_dir))


def linkage_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise precision and recall of ``link_persons`` and an exact-name baseline against membership cards."""
    players, cards = load_tables(spark, data_dir, "players", "member_checks")
    linked = link_persons(spark, data_dir).selectExpr(
        "'link_persons' AS method", "player_id", "person_id AS person"
    )
    return persons.linkage_accuracy(
        linked.union(players.selectExpr("'equal_names'", "id", "xxhash64(name)")), cards
    )


def triage_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complaint's match evidence and probability of being upheld. Training excludes held-out rulings."""
    rulings, matches = load_tables(spark, data_dir, "arbiter_rulings", "season_matches")
    masked_rulings = rulings.withColumn("upheld", when(~col("held_out"), col("upheld")))
    return complaints.triage_complaints(masked_rulings, matches).drop("upheld")
