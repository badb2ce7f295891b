"""Replay the call logs of many sites using window functions instead of processing each log sequentially.

A site's state as of a call consists of a few running counts:

``era``         number of resets so far; ids restart in each era
``season``      number of resets and match deletions so far; a match exists until this changes
``tournament``  id of the latest tournament, 0 if there is none
``registered``  the last player id issued
``deleted``     the last player id deleted, so stored players have ``deleted < id <= registered``
``asks``        number of pairing calls so far

Each count depends only on earlier ones, so a few chained windows compute them all, and a skewed site is sliced like
any other hot group.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, max_by

from wallchart.functions.outcomes import outcome_columns
from wallchart.operators.intake import once
from wallchart.operators.pairing import boards, seating
from wallchart.operators.seats import ENTRY_KEYS, filter_to_entrants, seats
from wallchart.operators.standings import compute_seat_totals
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import (
    SLICE_COLUMN,
    WindowMeasure,
    explode_range,
    join_lookup,
    apply_measures,
    add_window_measures,
    running_count,
    running_max,
    running_sum,
    slice_hot_groups,
)

_ERA_KEYS = ["site_id", "era"]
_SEASON_KEYS = ["site_id", "season"]
_PAIRING_CALL_KEYS = ["site_id", "ask"]

_STARTS_TOURNAMENT = "call_name = 'start_tournament' AND name IS NOT NULL"
_REGISTERS_PLAYER = (
    "call_name = 'register_player' AND name IS NOT NULL AND opened.call_name != 'reset'"
)
# A report that is accepted unless one of its players has been deleted.
_IS_PLAUSIBLE_REPORT = """call_name = 'report_match' AND NOT player1 <=> player2
    AND least(player1, player2) >= 1 AND greatest(player1, player2) <= registered"""
_RECORDS_MATCH = f"{_IS_PLAUSIBLE_REPORT} AND least(player1, player2) > deleted"

_REJECTION_REASON_EXPR = f"""
    CASE WHEN call_name = 'report_match' AND player1 IS NULL AND player2 IS NULL THEN 'no_players'
         WHEN tournament = 0 AND call_name IN
             ('register_player', 'report_match', 'count_players', 'player_standings', 'swiss_pairings')
             THEN 'no_tournament'
         WHEN call_name IN ('start_tournament', 'register_player') AND name IS NULL THEN 'null_name'
         WHEN call_name = 'report_match' AND player1 = player2 THEN 'self_play'
         WHEN call_name = 'report_match' AND NOT ({_RECORDS_MATCH}) THEN 'unknown_player'
         WHEN call_name = 'delete_players' AND granted IS NULL THEN 'players_in_use' END"""
_RESULT_EXPR = """
    CASE WHEN reason IS NOT NULL THEN NULL
         WHEN call_name = 'start_tournament' THEN tournament
         WHEN call_name = 'register_player' THEN registered
         WHEN call_name = 'report_match' THEN recorded
         WHEN call_name = 'count_players' THEN registered - greatest(deleted, registered_earlier) END"""


def _count(
    calls: DataFrame, partition_cols: list[str], **measures: WindowMeasure
) -> DataFrame:
    with_measures = apply_measures(calls, partition_cols, ["call_id"], **measures)
    # A sliced measure reads its input twice, so without materializing, each chained measure would double the work.
    return (
        materialize(with_measures) if SLICE_COLUMN in calls.columns else with_measures
    )


def _evaluate_deletions_in_order(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    era_key, last_deleted_id = None, 0
    for batch in batches:
        accepted = []
        for call in batch.itertuples():
            last_deleted_id = max(
                call.deleted,
                last_deleted_id if era_key == (call.site_id, call.era) else 0,
            )
            era_key = (call.site_id, call.era)
            accepted.append(call.claimed <= last_deleted_id)
            last_deleted_id = call.registered if accepted[-1] else last_deleted_id
        yield batch.assign(granted=accepted)


def _find_accepted_deletions(calls: DataFrame) -> DataFrame:
    """Return the ``delete_players`` calls that were accepted because no matches were stored.

    A deletion is accepted if every plausible report in the season references a previously deleted player, that is,
    if ``claimed <= deleted``. Nearly all follow a match deletion and resolve immediately. The rest depend on earlier
    deletions and are evaluated per partition, iterating until no further deletion is accepted.
    """
    deletions = calls.where("call_name = 'delete_players'").selectExpr(
        *_ERA_KEYS, "call_id", "registered", "claimed", "claimed = 0 AS granted"
    )
    while True:
        deletions = add_window_measures(
            deletions,
            _ERA_KEYS,
            ["call_id"],
            deleted=running_max(expr("if(granted, registered, 0)")),
        )
        if deletions.where("NOT granted AND claimed <= deleted").isEmpty():
            return deletions.where("granted").select("call_id", "granted")
        sorted_deletions = deletions.repartitionByRange(
            "site_id", "call_id"
        ).sortWithinPartitions("site_id", "call_id")
        deletions = materialize(
            sorted_deletions.mapInPandas(_evaluate_deletions_in_order, deletions.schema)
        )


def replay(call_log: DataFrame) -> DataFrame:
    """Deduplicate the calls and add the site state after each one, with its ``result`` or rejection ``reason``."""
    calls = slice_hot_groups(
        once(call_log, "call_id"), ["site_id"], ["call_id"], sized_like=call_log
    )
    calls = _count(
        calls,
        ["site_id"],
        era=running_count(expr("call_name = 'reset'")),
        season=running_count(expr("call_name IN ('reset', 'delete_matches')")),
        asks=running_count(expr("call_name = 'swiss_pairings'")),
        opened=running_max(
            expr(
                f"if(call_name = 'reset' OR ({_STARTS_TOURNAMENT}), struct(call_id, call_name), NULL)"
            )
        ),
    )
    calls = _count(
        calls,
        _ERA_KEYS,
        tournament=running_count(expr(_STARTS_TOURNAMENT)),
        registered=running_count(expr(_REGISTERS_PLAYER)),
    )
    deletion_threshold = running_max(
        expr(f"if({_IS_PLAUSIBLE_REPORT}, least(player1, player2), 0)")
    )
    calls = materialize(
        apply_measures(
            calls.drop("opened"), _SEASON_KEYS, ["call_id"], claimed=deletion_threshold
        )
    )
    calls = _count(
        calls.join(_find_accepted_deletions(calls), "call_id", "left"),
        _ERA_KEYS,
        deleted=running_max(expr("if(granted, registered, 0)")),
        registered_earlier=running_max(
            expr(f"if({_STARTS_TOURNAMENT}, registered, 0)")
        ),
    )
    calls = apply_measures(
        calls, _ERA_KEYS, ["call_id"], recorded=running_count(expr(_RECORDS_MATCH))
    )
    evaluated_calls = calls.withColumn(
        "reason", expr(_REJECTION_REASON_EXPR)
    ).withColumn("result", expr(_RESULT_EXPR))
    return evaluated_calls.select(
        *call_log.columns,
        "era",
        "season",
        "tournament",
        "deleted",
        "asks",
        "result",
        "reason",
    )


def _filter_accepted_calls(replayed: DataFrame, call_name: str) -> DataFrame:
    """Return the accepted calls named ``call_name``, with the id each one issued as ``id``."""
    return replayed.where(
        (col("call_name") == call_name) & isnull("reason")
    ).withColumnRenamed("result", "id")


def build_final_records(replayed: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the tournaments, players and matches stored at each site after its last call, with ``site_id``."""
    final_state = replayed.groupBy("site_id").agg(
        F.max("era").alias("era"),
        F.max("season").alias("last_season"),
        max_by("deleted", "call_id").alias("last_deleted"),
    )
    last_era_calls = join_lookup(replayed, materialize(final_state), _ERA_KEYS)
    tournaments = _filter_accepted_calls(last_era_calls, "start_tournament")
    players = _filter_accepted_calls(last_era_calls, "register_player").where(
        "id > last_deleted"
    )
    matches = (
        _filter_accepted_calls(last_era_calls, "report_match")
        .where("season = last_season")
        .withColumns(outcome_columns())
    )
    return (
        tournaments.select("site_id", "id", "name"),
        players.select("site_id", "id", "name", "tournament"),
        matches.select("site_id", "id", "tournament", "player1", "player2", "winner"),
    )


def _with_visibility_range(
    df: DataFrame, pairing_calls: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add the ``first`` and ``last`` pairing call each row is visible to: later calls with the same ``join_keys``."""
    with_last_call = join_lookup(
        df, pairing_calls.groupBy(*join_keys).agg(F.max("ask").alias("last")), join_keys
    )
    return with_last_call.withColumn("first", col("asks") + 1).where("first <= last")


def _compute_fields_as_of_calls(
    players: DataFrame, matches: DataFrame, pairing_calls: DataFrame
) -> DataFrame:
    """Return one row per pairing call and entrant, with the player's ``wins`` and ``byes`` as of that call."""
    player_ranges = _with_visibility_range(
        players, pairing_calls, [*_ERA_KEYS, "tournament", "deleted"]
    )
    player_ranges = player_ranges.selectExpr(
        "site_id", "id AS player_id", "name AS player_name", "first", "last"
    )
    players_per_call = explode_range(player_ranges, "first", "last", "ask").drop(
        "first", "last"
    )
    deltas = compute_seat_totals(
        matches.withColumnRenamed("first", "ask"), _PAIRING_CALL_KEYS
    ).select(*_PAIRING_CALL_KEYS, "player_id", "wins", "byes")
    player_deltas = players_per_call.join(
        pairing_calls.select(*_PAIRING_CALL_KEYS, "call_id", "season"),
        _PAIRING_CALL_KEYS,
    ).join(deltas, [*_PAIRING_CALL_KEYS, "player_id"], "left")
    return add_window_measures(
        materialize(player_deltas.fillna(0, ["wins", "byes"])),
        [*_SEASON_KEYS, "player_id"],
        ["ask"],
        stored=True,
        wins=running_sum("wins"),
        byes=running_sum("byes"),
    )


def _compute_omw_as_of_calls(
    snapshots: DataFrame, matches: DataFrame, home_wins: DataFrame
) -> DataFrame:
    """Compute each player's opponent match wins (OMW) tie-break as of each pairing call.

    An opponent registered in another tournament has a fixed win count, because that tournament has ended.
    """
    opponent_ranges = (
        seats(matches.where("player2 IS NOT NULL"), [*_SEASON_KEYS, "first", "last"])
        .groupBy(*_SEASON_KEYS, *ENTRY_KEYS, "opponent", "last")
        .agg(F.min("first").alias("first"))
        .join(home_wins, [*_SEASON_KEYS, "opponent"], "left")
        .withColumn("guest_wins", expr("if(home != tournament, wins, 0)"))
        .select("site_id", "player_id", "opponent", "first", "last", "guest_wins")
    )
    return (
        explode_range(opponent_ranges, "first", "last", "ask")
        .join(
            snapshots.selectExpr(*_PAIRING_CALL_KEYS, "player_id AS opponent", "wins"),
            [*_PAIRING_CALL_KEYS, "opponent"],
            "left",
        )
        .groupBy(*_PAIRING_CALL_KEYS, "player_id")
        .agg(F.sum(coalesce("wins", "guest_wins")).alias("omw"))
    )


def reconstruct_pairings(replayed: DataFrame) -> DataFrame:
    """Reconstruct the boards each pairing call returned: ``call_id, site_id, board, id1, name1, id2, name2``.

    Matches are aggregated incrementally between consecutive calls rather than recomputed for every later call, so
    the cost scales with the number of boards and distinct opponents.
    """
    pairing_calls = _filter_accepted_calls(
        replayed, "swiss_pairings"
    ).withColumnRenamed("asks", "ask")
    players = _filter_accepted_calls(replayed, "register_player")
    matches = _filter_accepted_calls(replayed, "report_match").withColumns(
        outcome_columns()
    )
    home_wins = filter_to_entrants(
        compute_seat_totals(matches, [*_ERA_KEYS, "season"]), players, _ERA_KEYS
    ).selectExpr(*_SEASON_KEYS, "player_id AS opponent", "tournament AS home", "wins")
    visible_matches = _with_visibility_range(
        matches, pairing_calls, [*_SEASON_KEYS, "tournament"]
    )
    snapshots = materialize(
        _compute_fields_as_of_calls(players, visible_matches, pairing_calls)
    )
    standings = snapshots.join(
        _compute_omw_as_of_calls(snapshots, visible_matches, home_wins),
        [*_PAIRING_CALL_KEYS, "player_id"],
        "left",
    ).selectExpr(
        "site_id",
        "call_id AS tournament",
        "player_id",
        "player_name",
        "wins",
        "byes",
        "coalesce(omw, 0) AS omw",
    )
    pairings = boards(seating(standings), scope=["site_id"])
    return pairings.selectExpr(
        "tournament AS call_id", "site_id", "board", "id1", "name1", "id2", "name2"
    )
