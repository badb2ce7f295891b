"""Tests for store commits, merges, and job recovery after a crash."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_query,
    assert_same_rows,
    run_sql,
    table,
    collect_tuples,
)
from wallchart.errors import StoreError
from wallchart.operators.incremental import build_initial_standings
from wallchart.plans import maintenance, rounds
from wallchart.queries.catalog import sql_of
from wallchart.schemas import RECORD_TABLES, SCHEMAS
from wallchart.sources import store as store_module
from wallchart.sources.store import Store
from wallchart.sources.tables import load_tables


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def with_stops(monkeypatch):
    """Retry a job, crashing one commit later each time until it completes, then rerun it to check idempotency."""
    original_commit = Store.commit

    def crash_after(max_commits):
        commit_counter = count()

        def commit_or_crash(store):
            if next(commit_counter) == max_commits:
                raise SimulatedCrash
            original_commit(store)

        return commit_or_crash

    def run(job, store, *args):
        for max_commits in count():
            with monkeypatch.context() as patch, suppress(SimulatedCrash):
                patch.setattr(Store, "commit", crash_after(max_commits))
                job(Store(store.spark, store.root), *args)
                break
        job(Store(store.spark, store.root), *args)
        return Store.open(store.spark, store.root)

    return run


def test_uncommitted_changes_are_invisible_and_readers_have_snapshot_isolation(
    spark, store
):
    store.append("tournaments", table(spark, "tournaments", [(1, "First")]))
    assert Store(spark, store.root).table("tournaments").count() == 0
    store.commit()
    reader = Store.open(spark, store.root)
    maintenance.reset_store(store)
    assert collect_tuples(reader.table("tournaments")) == [(1, "First")]
    assert Store.open(spark, store.root).table("tournaments").count() == 0


def test_store_resolves_latest_version(spark, store):
    for version in range(1, 19):
        store.commit()
        assert Store(spark, store.root).version == version


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = Store(spark, store.root)
    store.commit()
    with pytest.raises(StoreError, match="Another job"):
        stale_writer.commit()


def test_exactly_one_concurrent_commit_succeeds(spark, store):
    with ThreadPoolExecutor(8) as pool:
        for _ in range(10):
            writers = [Store(spark, store.root) for _ in range(8)]
            futures = [pool.submit(writer.commit) for writer in writers]
            assert sum(future.exception() is None for future in futures) == 1


def test_opening_missing_store_raises(spark, store):
    with pytest.raises(StoreError, match="no store"):
        Store.open(spark, store.root)


def test_cleared_tables_preserve_parquet_schema(spark, store):
    maintenance.reset_store(store)
    for name in RECORD_TABLES:
        assert (
            spark.read.parquet(f"{store.root}/{store.folders[name][0]}").schema
            == SCHEMAS[name]
        )


def test_reset_preserves_adopted_files(awkward_dir, filled):
    before = {path: path.read_bytes() for path in Path(awkward_dir).iterdir()}
    maintenance.reset_store(filled)
    assert {path: path.read_bytes() for path in Path(awkward_dir).iterdir()} == before


def test_merges_upsert_and_delete_rows_and_are_eventually_compacted(
    spark, store, monkeypatch
):
    def merge(rows, keys=None):
        delete_keys_df = (
            table(spark, "boards", [(key,) for key in keys]) if keys else None
        )
        store.merge(
            "boards", table(spark, "boards", rows), ["tournament"], delete_keys_df
        )
        store.gather()
        return sorted(
            collect_tuples(store.table("boards").select("tournament", "board"))
        )

    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 4)
    assert merge([(1, 1), (1, 2), (2, 1)]) == [(1, 1), (1, 2), (2, 1)]
    assert merge([(1, 7), (3, 1)]) == [(1, 7), (2, 1), (3, 1)]
    assert merge([(3, 8)], keys=[1, 3]) == [(2, 1), (3, 8)]
    assert merge([(1, 9)]) == [(1, 9), (2, 1), (3, 8)]
    assert merge([], keys=[2]) == [(1, 9), (3, 8)]
    assert not store.revisions


def test_small_merges_are_compacted_without_rewriting_large_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 2)
    store.replace(
        "skipped_tournaments",
        spark.range(50_000).selectExpr("id AS tournament", "1 AS total_players"),
    )
    base_folders = store.folders["skipped_tournaments"]
    for rows, keys in [
        ([(0, 3), (1, 3)], [0, 1]),
        ([(1, 5)], [1, 2]),
        ([], [0]),
        ([(3, 7)], [3]),
    ]:
        changes = table(spark, "skipped_tournaments", rows), table(
            spark, "skipped_tournaments", zip(keys)
        )
        store.merge("skipped_tournaments", changes[0], ["tournament"], changes[1])
        store.gather()
    assert (
        store.folders["skipped_tournaments"],
        len(store.revisions["skipped_tournaments"]),
    ) == (base_folders, 1)
    assert sorted(
        collect_tuples(store.table("skipped_tournaments").where("tournament < 5"))
    ) == [(1, 5), (3, 7), (4, 1)]


def test_as_of_and_incremental_reads_work_after_tiered_compaction(
    spark, store, monkeypatch
):
    def collect_ids(df):
        return sorted(row.id for row in df.collect())

    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 2)
    bookmarks = []
    for i in range(6):
        bookmarks.append(store.mark("tournaments"))
        store.append("tournaments", table(spark, "tournaments", [(i, "Open")]))
        store.gather()
    assert len(store.folders["tournaments"]) == 3
    for i, bookmark in enumerate(bookmarks):
        assert collect_ids(store.as_of("tournaments", bookmark)) == list(range(i))
        assert collect_ids(store.added_since("tournaments", bookmark)) == list(
            range(i, 6)
        )
    store.clear("tournaments")
    assert store.added_since("tournaments", bookmarks[3]) is None


def test_close_round_recovers_from_crashes(spark, awkward_dir, filled, with_stops):
    store = with_stops(
        rounds.close_round, filled, *load_tables(spark, awkward_dir, "match_reports")
    )
    assert_matches_query(store.table("match_records"), "report_matches", awkward_dir)
    assert_matches_query(store.table("boards"), "close_round", awkward_dir)
    assert_matches_query(store.table("refused_reports"), "refused_reports", awkward_dir)


def test_open_tournaments_recovers_from_crashes(spark, awkward_dir, filled, with_stops):
    feeds = load_tables(spark, awkward_dir, "tournament_requests", "registrations")
    store = with_stops(rounds.open_tournaments, filled, *feeds)
    assert_matches_query(
        store.table("first_round_boards"), "open_tournament", awkward_dir
    )


def test_start_season_recovers_from_crashes(spark, awkward_dir, filled, with_stops):
    store = with_stops(
        maintenance.start_season,
        filled,
        "spring",
        *load_tables(spark, awkward_dir, "registrations"),
    )
    assert_matches_query(store.table("players"), "clear_and_register", awkward_dir)


def test_stored_standings_stay_correct_after_upserts_compaction_and_deletes(
    spark, awkward_dir, filled
):
    feeds = load_tables(spark, awkward_dir, "match_reports", "registrations")
    rounds.stage_standings(filled)
    rounds.upsert_standings(filled, *feeds)
    rounds.upsert_standings(filled, *feeds)
    maintenance.compact(filled)
    assert all(len(folders) == 1 for folders in filled.folders.values())
    expected = run_sql(sql_of("upsert_standings"), awkward_dir).select(
        "* EXCLUDE (change)"
    )
    assert_same_rows(
        filled.table("standings").drop("byes").collect(), expected.fetchall()
    )

    maintenance.delete_matches(filled)
    rounds.stage_standings(filled)
    assert_same_rows(
        filled.table("standings").collect(),
        build_initial_standings(filled.table("players")).collect(),
    )


def test_compaction_sorts_records_into_few_files_and_preserves_id_counters(
    spark, store
):
    for offset in range(3):
        df = spark.range(offset, 250_000, 3).selectExpr(
            "id", "string(id) AS name", "id * 7919 % 40 AS tournament"
        )
        store.append("players", df)
    store.save_last_id("players", 300_000)
    original_df = store.table("players")
    maintenance.compact(store)
    compacted = (
        maintenance.get_record_positions(Store.open(spark, store.root))
        .orderBy("file_no", "row_no")
        .toArrow()
    )
    assert compacted["file_no"].unique().to_pylist() == [1, 2, 3]
    assert (
        compacted.select(original_df.columns)
        == original_df.orderBy("tournament", "id").toArrow()
    )
    assert Store.open(spark, store.root).last_id("players") == 300_000


def test_compaction_aborts_if_rows_would_change(spark, filled, monkeypatch):
    rearrange = Store.rearrange
    original_folders = dict(filled.folders)
    monkeypatch.setattr(
        Store,
        "rearrange",
        lambda store, name, df, **_: rearrange(store, name, df.fillna(0)),
    )
    with pytest.raises(StoreError, match="match_records differ"):
        maintenance.compact(filled)
    assert Store.open(spark, filled.root).folders == original_folders
