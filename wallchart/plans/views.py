"""Expose a store's tables, standings, opponents and next round as SQL views that refresh after each commit.

Views
    every stored table   registered under its table name
    standings            tournament, player_id, player_name, wins, total_matches, omw; highest ranked first
    current_standings    the same columns plus ``byes``, for the current tournament only; unordered
    current_pairings     the current tournament's next round, ordered by board; raises on read if byes are exhausted
    opponent_pairs       tournament, player_id, opponent: one row per distinct opponent, plus one null for any byes
    opponents            tournament, player_id, opponents: the same data as an ascending array, nulls last
SQL functions that take a player and a tournament
    opponents_of         matching ``opponent_pairs`` rows, for use in FROM or after LATERAL; empty for a null argument
    played_opponents     the opponent array; empty if the player has no matches, and null for a null argument

Each array is built in a single task, so prefer the row form when counting or joining the opponents of all players.
"""

import logging
import threading
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from wallchart.errors import ByesExhaustedError
from wallchart.operators.opponents import build_opponent_lists, opponent_pairs
from wallchart.operators.standings import current_standings, published, standings
from wallchart.plans.ingest import REGISTRATIONS, REPORTS, REQUESTS, UPLOADS
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import COMMIT_LISTENERS, Store

log = logging.getLogger(__name__)

# These tables can be queried before their first row is written.
_ALWAYS_REGISTERED_TABLES = {
    *RECORD_TABLES,
    *REQUESTS.verdicts,
    *REGISTRATIONS.verdicts,
    *REPORTS.verdicts,
    *UPLOADS.verdicts,
}

_OPPONENTS_OF_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION opponents_of(of_player BIGINT, in_tournament BIGINT)
RETURNS TABLE (opponent BIGINT)
RETURN SELECT opponent FROM opponent_pairs WHERE player_id = of_player AND tournament = in_tournament"""

_PLAYED_OPPONENTS_DDL = """
CREATE OR REPLACE TEMPORARY FUNCTION played_opponents(of_player BIGINT, in_tournament BIGINT) RETURNS ARRAY<BIGINT>
RETURN if(of_player IS NULL OR in_tournament IS NULL, NULL, coalesce(
    (SELECT any_value(opponents) FROM opponents WHERE player_id = of_player AND tournament = in_tournament),
    array()))"""

# A view cannot check the player count up front, so it never sorts a whole tournament in one task. Rank is the number
# of players with a better score, plus tied players in lower id blocks, plus the row number within the player's block.
_CURRENT_PAIRINGS_DDL = f"""
CREATE OR REPLACE TEMPORARY VIEW current_pairings AS
WITH field AS (SELECT *, player_id >> 16 AS block FROM current_standings),
blocks AS (
    SELECT tournament, wins, omw, block, count(*) AS size, min(if(byes = 0, player_id, NULL)) AS eligible
    FROM field GROUP BY ALL),
scores AS (SELECT tournament, wins, omw, sum(size) AS tied, min(eligible) AS id FROM blocks GROUP BY ALL),
ranked_scores AS (
    SELECT wins, omw, sum(tied) OVER (PARTITION BY tournament ORDER BY wins DESC, omw DESC) - tied AS better,
           sum(tied) OVER (PARTITION BY tournament) AS field_size,
           min(nvl2(id, struct(wins, -omw AS behind, id), NULL)) OVER (PARTITION BY tournament) AS candidate
    FROM scores),
places AS (
    SELECT wins, omw, block, field_size, if(field_size % 2 = 1, candidate, NULL) AS bye,
           better + sum(size) OVER (PARTITION BY wins, omw ORDER BY block) - size AS ahead
    FROM blocks JOIN ranked_scores USING (wins, omw)
    WHERE if(field_size % 2 = 1 AND candidate IS NULL, raise_error('{ByesExhaustedError()}'), true)),
seated AS (
    SELECT tournament, player_id, player_name,
           if(player_id = bye.id, field_size,
              ahead + row_number() OVER (PARTITION BY wins, omw, block ORDER BY player_id)
                    - int(bye IS NOT NULL AND array(-wins, -omw, player_id) > array(-bye.wins, bye.behind, bye.id))
           ) AS seat
    FROM field JOIN places USING (wins, omw, block))
SELECT tournament, (seat + 1) DIV 2 AS board,
       max(player_id) FILTER (WHERE seat % 2 = 1) AS id1, max(player_name) FILTER (WHERE seat % 2 = 1) AS name1,
       max(player_id) FILTER (WHERE seat % 2 = 0) AS id2, max(player_name) FILTER (WHERE seat % 2 = 0) AS name2
FROM seated GROUP BY ALL ORDER BY board"""

_views_by_session: dict[SparkSession, "StoreViews"] = {}


class StoreViews:
    """Manage one store's temporary views in one session. A background thread polls for commits at ``every`` seconds.

    A view never exposes a partial commit. A statement run through :meth:`sql` also sees every commit made before the
    call, and reads the same snapshot in all the views it references.
    """

    def __init__(self, store: Store, every: float = 0.25) -> None:
        self.spark, self.root = store.spark, store.root
        self._shown: dict[str, tuple | None] = {}
        if previous_views := _views_by_session.get(self.spark):
            previous_views.close()
            self._shown = dict.fromkeys(previous_views._shown)
        self._lock = threading.RLock()
        self._closed = threading.Event()
        self._show(store.frozen())
        for ddl in (_OPPONENTS_OF_DDL, _PLAYED_OPPONENTS_DDL, _CURRENT_PAIRINGS_DDL):
            self.spark.sql(ddl)
        _views_by_session[self.spark] = self
        threading.Thread(
            target=self._watch, args=[every], name="wallchart-views", daemon=True
        ).start()

    def _show(self, store: Store) -> None:
        """Recreate the views whose source tables have changed, without reading any rows."""
        table_names = {*_ALWAYS_REGISTERED_TABLES, *store.folders, *self._shown}
        table_versions = {
            name: (store.paths(name), store.revisions.get(name)) for name in table_names
        }
        changed_tables = {
            name
            for name in table_names
            if table_versions[name] != self._shown.get(name)
        }
        # Add a no-op filter: if the view were a bare scan, Spark would let INSERT write to its underlying directory.
        views = {
            name: store.table(name).where("true")
            for name in changed_tables - {"standings"}
        }
        if not changed_tables.isdisjoint(RECORD_TABLES):
            tournaments, players, matches = store.records().values()
            views["current_standings"] = current_standings(
                tournaments, players, matches
            )
            if changed_tables & {"players", "match_records"}:
                views["standings"] = published(standings(players, matches))
                views["opponent_pairs"], views["opponents"] = opponent_pairs(
                    matches
                ), build_opponent_lists(players, matches)
        for name, df in views.items():
            df.createOrReplaceTempView(name)
        self._store, self._shown = store, table_versions

    def catch_up(self) -> None:
        """Refresh the views to the latest commit. Costs a single file existence check if they are up to date."""
        with self._lock:
            if not self._closed.is_set() and self._store.is_outdated():
                self._show(Store(self.spark, self.root))

    def hear_of(self, committed_store: Store) -> None:
        """Handle a commit notification, refreshing the views if it is for this store and Spark application."""
        if (
            committed_store.root == self.root
            and committed_store.spark.sparkContext is self.spark.sparkContext
        ):
            self.catch_up()

    def _watch(self, every: float) -> None:
        while not self._closed.wait(every) and self.spark.sparkContext._jsc is not None:
            try:
                self.catch_up()
            except Exception:
                log.warning(
                    "The views of %s could not be brought up to date yet",
                    self.root,
                    exc_info=True,
                )

    def sql(self, statement: str) -> DataFrame:
        """Run a statement against the store's latest snapshot. Later commits do not affect the returned DataFrame."""
        with self._lock:
            self.catch_up()
            return self.spark.sql(statement)

    def close(self) -> None:
        """Stop refreshing. The views stay registered at their current snapshot."""
        with self._lock:
            self._closed.set()
            COMMIT_LISTENERS.discard(self.hear_of)
            if _views_by_session.get(self.spark) is self:
                del _views_by_session[self.spark]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.close()


def register_store_views(store: Store) -> StoreViews:
    """Register a store's views in its session, replacing those of any other store.

    Plain ``spark.sql`` then sees this application's commits immediately, and other applications' after a short delay.
    """
    views = StoreViews(store)
    COMMIT_LISTENERS.add(views.hear_of)
    return views


def stop_view_refresh(spark: SparkSession) -> None:
    """Stop refreshing the session's store views, leaving them at their current snapshot."""
    if views := _views_by_session.get(spark):
        views.close()


def has_store_views(spark: SparkSession) -> bool:
    """Return whether the session's ``standings`` and other views are tracking a store."""
    return spark in _views_by_session
