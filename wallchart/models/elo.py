"""Per-tournament Elo ratings, updated game by game in recorded order."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lead, lit

from wallchart.graph.fields import IndexedGames, index_games, apply_per_tournament
from wallchart.operators.seats import (
    ENTRY_KEYS,
    select_entrants,
    explode_game_sides,
    score_matches,
)
from wallchart.runtime.scratch import frees_scratch, materialize, scratch_folder
from wallchart.runtime.session import rows_per_task
from wallchart.runtime.skew import add_window_measures, group_row_number

START_RATING = 1500.0
K_FACTOR = 32

_MESSAGE_SCHEMA = "tournament long, player_id long, next_block long, rating double"


def _update_ratings(ratings: list[float], games: IndexedGames) -> list[float]:
    for first, second, score in zip(
        games.first.tolist(), games.second.tolist(), games.score.tolist()
    ):
        delta = K_FACTOR * (
            score - 1 / (1 + 10 ** ((ratings[second] - ratings[first]) / 400))
        )
        ratings[first] += delta
        ratings[second] -= delta
    return ratings


def _rate_in_task(entries: pd.DataFrame, games: IndexedGames) -> pd.DataFrame:
    game_counts = np.bincount(
        np.concatenate([games.first, games.second]), minlength=len(entries)
    )
    return entries.assign(
        games=game_counts, rating=_update_ratings([START_RATING] * len(entries), games)
    )


def _rate_block(mail: pd.DataFrame, games: pd.DataFrame) -> pd.DataFrame:
    """Update ratings for one block of games.

    For each player, ``mail`` holds one message with their next block and, except in their first block, one with a rating.
    """
    state = (
        mail.groupby(ENTRY_KEYS, as_index=False).max().fillna({"rating": START_RATING})
    )
    updated_ratings = _update_ratings(
        state["rating"].tolist(), index_games(state, games)
    )
    return state[ENTRY_KEYS].assign(
        rating=updated_ratings, block=state["next_block"].astype(np.int64)
    )


def _rate_in_blocks(entries: DataFrame, games: DataFrame, _: int) -> DataFrame:
    """Split each tournament's games into consecutive blocks and rate one block of every tournament per pass.

    Games and messages are stored partitioned by block. After each block, a player's rating is sent to the next block
    they play in, so each game is processed once and each pass reads and writes only the players in its block.
    """
    spark = games.sparkSession
    numbered = add_window_measures(
        games, ["tournament"], ["match_id"], block=group_row_number()
    )
    with scratch_folder(spark, "elo") as folder:
        blocked_games = numbered.withColumn(
            "block", expr(f"(block - 1) DIV {rows_per_task(spark)}")
        )
        blocked_games.write.parquet(f"{folder}/games", partitionBy="block")
        sides = explode_game_sides(
            spark.read.schema(blocked_games.schema).parquet(f"{folder}/games"), "block"
        )
        # A player has at most one row per block, however many games they play.
        player_blocks = materialize(
            sides.groupBy(*ENTRY_KEYS, "block").agg(count("*").alias("games"))
        )
        n_blocks = player_blocks.agg(F.max("block") + 1).first()[0]
        if n_blocks is None:
            return entries.withColumns(
                {"games": lit(0).cast("long"), "rating": lit(START_RATING)}
            )
        next_block = lead("block", default=n_blocks).over(
            Window.partitionBy("player_id").orderBy("block")
        )
        routing = player_blocks.select(
            *ENTRY_KEYS, "block", next_block.alias("next_block")
        ).repartition("tournament", "block")
        routing.write.parquet(f"{folder}/mail", partitionBy="block")

        def read_block(dataset: str, block: int) -> DataFrame:
            return spark.read.schema(
                _MESSAGE_SCHEMA if dataset == "mail" else games.schema
            ).parquet(f"{folder}/{dataset}/{block=}")

        for block in range(n_blocks):
            cogrouped = (
                read_block("mail", block)
                .groupBy("tournament")
                .cogroup(read_block("games", block).groupBy("tournament"))
            )
            messages = cogrouped.applyInPandas(
                _rate_block,
                "tournament long, player_id long, rating double, block long",
            )
            messages.write.parquet(f"{folder}/mail", mode="append", partitionBy="block")
        ratings = materialize(
            read_block("mail", n_blocks).select("player_id", "rating")
        )
    player_stats = (
        player_blocks.groupBy("player_id")
        .agg(F.sum("games").alias("games"))
        .join(ratings, "player_id")
    )
    return entries.join(player_stats, "player_id", "left").fillna(
        {"games": 0, "rating": START_RATING}
    )


@frees_scratch
def elo_ratings(players: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each player's number of ``games`` and final ``rating``. Byes and games against guests are not rated."""
    entries = select_entrants(players).select(*ENTRY_KEYS)
    schema = "tournament long, player_id long, games long, rating double"
    return apply_per_tournament(
        entries, score_matches(matches), _rate_in_task, _rate_in_blocks, schema
    )
