"""Bradley-Terry strengths with a standard normal prior, fitted jointly on all results to adjust for opponent strength.

The fit uses gradient ascent, with each player's step scaled by a bound on their curvature: one plus a quarter of
their games. This converges without tuning for any mix of new and very active players. Each tournament stops as soon
as all its own gradients are within the tolerance, regardless of its size or the other tournaments in its batch.
"""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from wallchart.graph.blocks import BlockPairs, cut_into_blocks
from wallchart.graph.fields import IndexedGames, apply_per_tournament
from wallchart.operators.seats import ENTRY_KEYS, select_entrants, score_matches
from wallchart.runtime.scratch import frees_scratch, materialize_with_metric

# Less than a full step, to prevent oscillation between two players who mostly play each other.
_STEP_SIZE = 0.85


def _compute_residuals(strength: np.ndarray, pairs: BlockPairs) -> np.ndarray:
    """Return each player's actual score minus the score predicted by the strengths."""
    pair_residuals = pairs.score - pairs.games / (
        1 + np.exp(strength[pairs.second] - strength[pairs.first])
    )
    return np.bincount(pairs.first, pair_residuals, len(strength)) - np.bincount(
        pairs.second, pair_residuals, len(strength)
    )


def _compute_gradient_step[T: (np.ndarray, Column)](
    tolerance: float, gradient: T, games: T
) -> tuple[T, T]:
    """Return whether each player's gradient exceeds the tolerance, and their next update step."""
    return (gradient / (1 + games)) ** 2 > tolerance**2, _STEP_SIZE * gradient / (
        1 + games / 4
    )


def _fit_in_task(
    tolerance: float, entries: pd.DataFrame, games: IndexedGames
) -> pd.DataFrame:
    game_counts = np.bincount(
        np.concatenate([games.first, games.second]), minlength=len(entries)
    )
    tournament_codes = pd.factorize(entries["tournament"])[0]
    pairs = BlockPairs(
        games.first, games.second, np.ones(len(games.score)), games.score
    )
    strength = np.zeros(len(entries))
    while True:
        exceeds_tolerance, step = _compute_gradient_step(
            tolerance, _compute_residuals(strength, pairs) - strength, game_counts
        )
        if not exceeds_tolerance.any():
            return entries.assign(games=game_counts, strength=strength)
        strength += (np.bincount(tournament_codes, exceeds_tolerance) > 0)[
            tournament_codes
        ] * step


def _fit_in_blocks(
    tolerance: float, entries: DataFrame, games: DataFrame, size: int
) -> DataFrame:
    def compute_block_residuals(
        block_players: pd.DataFrame, pairs: BlockPairs
    ) -> dict[str, np.ndarray]:
        return {
            "surprise": _compute_residuals(block_players["strength"].to_numpy(), pairs)
        }

    exceeds_tolerance, step = _compute_gradient_step(
        tolerance, col("surprise") - col("strength"), col("games")
    )
    unconverged_metric = collect_set(when(exceeds_tolerance, col("tournament")))
    with cut_into_blocks(games, size) as blocks:
        estimates, state = (
            blocks.players().selectExpr(
                *ENTRY_KEYS, "blocks", "games", "0D AS strength", "0D AS surprise"
            ),
            None,
        )
        while True:
            with_residuals = blocks.visit(
                estimates, compute_block_residuals, surprise=F.sum
            )
            state, unconverged_ids = materialize_with_metric(
                with_residuals, unconverged_metric, replacing=state
            )
            if not unconverged_ids:
                break
            needs_update = col("tournament").isin(unconverged_ids)
            estimates = state.withColumn(
                "strength", col("strength") + when(needs_update, step).otherwise(0)
            )
    return entries.join(
        state.select(*ENTRY_KEYS, "games", "strength"), ENTRY_KEYS, "left"
    ).fillna(0, ["games", "strength"])


@frees_scratch
def fit_player_strength(
    players: DataFrame, matches: DataFrame, tolerance: float = 0.002
) -> DataFrame:
    """Return each player's ``games`` and log-odds ``strength``, with no gradient above ``tolerance * (1 + games)``."""
    entries = select_entrants(players).select(*ENTRY_KEYS)
    schema = "tournament long, player_id long, games long, strength double"
    fit_in_task = partial(_fit_in_task, tolerance)
    fit_in_blocks = partial(_fit_in_blocks, tolerance)
    return apply_per_tournament(
        entries, score_matches(matches), fit_in_task, fit_in_blocks, schema
    )
