"""Anomaly detection for match fixing and misreported results.

Each signal compares the observed and expected counts of an event for a player or a pair. ``evidence`` is the negative
log10 of the Chernoff bound on exceeding expectation that far by chance: 3 means a probability of at most one in a
thousand. It ranks cases for an arbiter and is not proof; among a million players, some will reach 5 by chance.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, lit, struct, when

from wallchart.models.form import PRIOR_GAMES, compute_career_form
from wallchart.models.logistic import fit_logistic
from wallchart.operators.seats import ENTRY_KEYS, games, filter_to_entrants
from wallchart.operators.standings import compute_seat_totals
from wallchart.runtime.scratch import frees_scratch, materialize
from wallchart.runtime.skew import join_lookup, number_rows

# A tournament's draw or bye rate is smoothed with this many matches at the global rate.
_PRIOR_MATCHES = 200
# A win is an upset if the winner's win probability was below this.
_UPSET_THRESHOLD = 0.35


class Signal(NamedTuple):
    """SQL expressions for the games that count as trials, the event to detect, and the event's probability."""

    trial: str
    event: str
    chance: str


PLAYER_SIGNALS = {
    "draws": Signal("true", "score = 0.5", "rate"),
    "upset_wins": Signal(
        f"score != 0.5 AND chance < {_UPSET_THRESHOLD}", "score = 1", "chance"
    ),
    "upset_losses": Signal(
        f"score != 0.5 AND 1 - chance < {_UPSET_THRESHOLD}", "score = 0", "1 - chance"
    ),
}
PAIR_SIGNALS = {
    "pair_draws": Signal("true", "score = 0.5", "rate"),
    "pair_wins": Signal("score != 0.5", "score = 1", "chance"),
    "pair_losses": Signal("score != 0.5", "score = 0", "1 - chance"),
}


def compute_field_rates(df: DataFrame, events_expr: str, trials_expr: str) -> DataFrame:
    """Return ``tournament, rate``: events per trial, smoothed towards the global rate for small samples."""
    tournament_totals = materialize(
        df.groupBy("tournament").agg(
            expr(events_expr).alias("events"), expr(trials_expr).alias("trials")
        )
    )
    global_rate = tournament_totals.selectExpr(
        "(sum(events) + 1) / (sum(trials) + 2)"
    ).scalar()
    rate = (col("events") + _PRIOR_MATCHES * global_rate) / (
        col("trials") + _PRIOR_MATCHES
    )
    return tournament_totals.select("tournament", rate.alias("rate"))


def _build_game_expectations(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return games with the tournament's draw ``rate`` and player1's win probability, ``chance``.

    The probability is estimated from other entries under each player's name.
    """
    played_games = materialize(games(players, matches))
    profiles = compute_career_form(players, played_games).selectExpr(
        *ENTRY_KEYS,
        f"career_margin / (career_games + {PRIOR_GAMES}) AS career",
        "if(key IS NULL, xxhash64(player_id), xxhash64(key)) AS person",
    )
    profiles = materialize(profiles)
    # Add the tournament and its rate in the last join to avoid shuffling those columns with the games.
    profiles_with_rate = join_lookup(
        profiles,
        compute_field_rates(played_games, "count_if(score = 0.5)", "count(*)"),
        ["tournament"],
    )
    player1_profiles = profiles.drop("tournament").toDF("player1", "career1", "person1")
    player2_profiles = profiles_with_rate.toDF(
        "tournament", "player2", "career2", "person2", "rate"
    )
    game_features = join_lookup(
        join_lookup(played_games.drop("tournament"), player1_profiles, ["player1"]),
        player2_profiles,
        ["player2"],
    )
    game_features = materialize(
        game_features.withColumn("edge", expr("career1 - career2")).drop(
            "career1", "career2"
        )
    )
    training_examples = game_features.where("score != 0.5").selectExpr(
        "score = 1 AS label", "edge"
    )
    return game_features.withColumn(
        "chance",
        fit_logistic(training_examples, ["edge"], with_intercept=False).probability(),
    )


def _aggregate_signals(
    grouped: GroupedData, id_columns: list[Column], signals: dict[str, Signal]
) -> DataFrame:
    """Return one row per group and signal, with ``trials``, ``observed`` and ``expected``."""
    aggregates = [
        struct(
            lit(name).alias("signal"),
            expr(f"count_if({signal.trial}) AS trials"),
            expr(f"count_if({signal.trial} AND {signal.event}) AS observed"),
            expr(f"sum(if({signal.trial}, {signal.chance}, 0)) AS expected"),
        )
        for name, signal in signals.items()
    ]
    return (
        grouped.agg(*id_columns, array(*aggregates).alias("tallies"))
        .selectExpr("*", "inline(tallies)")
        .drop("tallies")
    )


def _filter_by_evidence(signal_counts: DataFrame, min_evidence: float) -> DataFrame:
    """Add ``evidence`` and keep the rows where it is at least ``min_evidence``."""
    evidence = expr(
        """
        observed * log10(observed / expected)
        + if(observed < trials, (trials - observed) * log10((trials - observed) / (trials - expected)), 0)"""
    )
    exceeds_expected = expr("observed > greatest(expected, 1)")
    return signal_counts.withColumn(
        "evidence", when(exceeds_expected, F.round(evidence, 6))
    ).where(col("evidence") >= min_evidence)


def _find_suspicious_cases(
    players: DataFrame, matches: DataFrame, min_evidence: float
) -> DataFrame:
    sides = _build_game_expectations(players, matches).selectExpr(
        "tournament",
        "match_id",
        "rate",
        """stack(2, player1, player2, person1, person2, score, chance,
                    player2, player1, person2, person1, 1 - score, 1 - chance)
           AS (player_id, other_id, person, other_person, score, chance)""",
    )
    player_counts = _aggregate_signals(
        sides.groupBy(*ENTRY_KEYS), [expr("bigint(NULL) AS other_id")], PLAYER_SIGNALS
    )
    # Pairs are grouped by name across all tournaments and reported with the entries from their latest game.
    canonical_sides = sides.where(
        "person < other_person OR (person = other_person AND player_id < other_id)"
    )
    pair_counts = _aggregate_signals(
        canonical_sides.groupBy("person", "other_person"),
        [F.max("match_id").alias("match_id")],
        PAIR_SIGNALS,
    )
    # There are nearly as many pairs as games, so look up entries only for the flagged pairs.
    flagged_pairs = materialize(
        _filter_by_evidence(pair_counts.drop("person", "other_person"), min_evidence)
    )
    latest_games = canonical_sides.select("match_id", *ENTRY_KEYS, "other_id").join(
        flagged_pairs, "match_id", "left_semi"
    )
    pair_cases = latest_games.join(flagged_pairs.hint("merge"), "match_id").drop(
        "match_id"
    )

    totals = materialize(filter_to_entrants(compute_seat_totals(matches), players))
    # A single bye can result from an odd player count; multiple byes are treated as forfeits.
    forfeits = join_lookup(
        totals.where("byes > 1"),
        compute_field_rates(totals, "sum(byes)", "sum(total_matches)"),
        ["tournament"],
    )
    forfeits = forfeits.selectExpr(
        *ENTRY_KEYS,
        "NULL",
        "'forfeits'",
        "total_matches",
        "byes",
        "total_matches * rate",
    )
    return _filter_by_evidence(player_counts.union(forfeits), min_evidence).unionByName(
        pair_cases
    )


@frees_scratch
def suspicious_results(
    players: DataFrame, matches: DataFrame, min_evidence: float = 2.0
) -> DataFrame:
    """Return players and pairs with too many draws, forfeits, upsets or one-sided results, strongest evidence first.

    ``other_id`` is null for a single player. ``observed`` and ``expected`` are the actual and expected counts of the
    ``signal`` in ``trials`` matches. Every player and pair is evaluated; the result contains those whose ``evidence``,
    a log10 likelihood ratio, is at least ``min_evidence``.
    """
    cases = materialize(_find_suspicious_cases(players, matches, min_evidence))
    sort_keys = [desc("evidence"), "signal", "player_id", "other_id"]
    ranked, _ = number_rows(cases, sort_keys, "place")
    return ranked.select("place", *cases.columns).orderBy("place")
