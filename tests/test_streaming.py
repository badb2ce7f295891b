"""Tests for streaming jobs with multiple micro-batches, out-of-order data, late duplicates, failures and restarts."""

import json
import random
import threading
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import brute_force
from tests.awkward import write_tables
from tests.support import (
    arrow_table,
    assert_matches_query,
    assert_same_rows,
    format_boards,
    match_rows,
    read_rows,
    settings,
    table,
    collect_tuples,
)
from wallchart.errors import StoreError
from wallchart.operators.standings import standings
from wallchart.plans import ingest, maintenance, rounds
from wallchart.queries.workspace import create_store_from_tables
from wallchart.runtime.session import ROWS_PER_TASK
from wallchart.schemas import RECORD_TABLES
from wallchart.sources import store as store_module
from wallchart.sources.store import Store
from wallchart.sources.tables import stream_table
from wallchart.streaming import live, monitors, recorder, runner, tallies


class FileStreamHarness:
    """Writes files to a landing directory and restarts a streaming job to process them."""

    def __init__(self, spark, folder, name, job, *args):
        self.spark = spark
        self.folder = folder / "feed"
        self.name = name
        self.job = job
        self.arguments = args
        self.folder.mkdir()

    def land(self, rows):
        staging_path = self.folder.parent / "landing"
        pq.write_table(arrow_table(self.name, rows), staging_path)
        staging_path.rename(self.folder / f"{len(list(self.folder.iterdir()))}.parquet")
        return self

    def catch_up(self):
        stream_df = stream_table(
            self.spark, self.name, str(self.folder), files_per_batch=1
        )
        self.job(stream_df, *self.arguments).awaitTermination()

    def deliver_badly(self, data_dir, monkeypatch):
        """Send a table out of order in three batches with duplicates, crashing the job after it commits the first."""
        rows = [tuple(vars(row).values()) for row in read_rows(data_dir, self.name)]
        random.Random(3).shuffle(rows)
        original_commit = Store.commit

        def commit_then_crash(store):
            original_commit(store)
            if threading.current_thread() is not threading.main_thread():
                raise RuntimeError("lost before Spark could note the batch as done")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="lost before"
        ):
            patch.setattr(Store, "commit", commit_then_crash)
            self.land(rows[0::3]).catch_up()
        self.land(rows[1::3]).land(rows[2::3] + rows[:20]).catch_up()


@pytest.mark.parametrize(
    ("monitor", "published", "query"),
    [
        (monitors.match_log, "match_log", "stream_report_ingest"),
        (monitors.hourly_results, "hourly_results", "stream_hourly_results"),
        (monitors.round_sessions, "round_sessions", "stream_round_sessions"),
        (monitors.double_reports, "double_reports", "stream_double_reports"),
        (monitors.repeat_byes, "bye_counts", "stream_repeat_byes"),
    ],
)
def test_monitors(
    spark, awkward_dir, filled, tmp_path, monkeypatch, monitor, published, query
):
    output = str(tmp_path / "output")
    feed = FileStreamHarness(
        spark,
        tmp_path,
        "match_reports",
        monitors.watch_reports,
        filled.root,
        output,
        monitor,
    )
    feed.deliver_badly(awkward_dir, monkeypatch)
    store = Store.open(spark, output)
    df = store.table(published)
    assert_matches_query(
        monitors.repeat_takers(df) if published == "bye_counts" else df,
        query,
        awkward_dir,
    )
    assert_matches_query(store.table("refused_reports"), "refused_reports", awkward_dir)


def test_standings_are_published_before_first_report_and_updated_incrementally(
    spark, awkward_dir, filled, tmp_path, monkeypatch
):
    feed = FileStreamHarness(
        spark, tmp_path, "match_reports", live.live_pairings, filled.root
    )
    feed.catch_up()
    assert_matches_query(
        Store.open(spark, filled.root).table("standings"), "standings", awkward_dir
    )
    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 2)
    monkeypatch.delattr(rounds, "standings")
    feed.deliver_badly(awkward_dir, monkeypatch)
    store = Store.open(spark, filled.root)
    assert_matches_query(store.table("standings"), "live_standings", awkward_dir)
    assert_matches_query(store.table("live_boards"), "live_pairings", awkward_dir)
    assert_matches_query(store.table("refused_reports"), "refused_reports", awkward_dir)


def assert_standings_are_current(spark, root):
    store = Store.open(spark, root)
    recomputed_df = standings(store.table("players"), store.table("match_records"))
    assert_same_rows(store.table("standings").collect(), recomputed_df.collect())


def test_live_standings_reflect_upserts_and_deletes_from_other_jobs(spark, tmp_path):
    players = [(n, f"Player {n}", 1) for n in range(1, 5)]
    tables = {
        "tournaments": [(1, "Open")],
        "players": players,
        "match_records": match_rows("1>2 3>4"),
    }
    store = create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    )
    feed = FileStreamHarness(spark, tmp_path, "match_reports", None)
    job = live.live_standings(
        stream_table(spark, feed.name, str(feed.folder)), store.root, "100 milliseconds"
    )

    def process_reports(*reports):
        feed.land(reports)
        job.processAllAvailable()
        return sorted(
            collect_tuples(
                Store.open(spark, store.root)
                .table("standings")
                .select("player_id", "wins", "omw")
            )
        )

    try:
        assert process_reports((1, 1, 1, 3)) == [
            (1, 2, 1),
            (2, 0, 2),
            (3, 1, 2),
            (4, 0, 1),
        ]
        batch_reports_df = table(spark, "match_reports", [(1, 1, 1, 3), (2, 1, 2, 4)])
        rounds.upsert_standings(
            store, batch_reports_df, table(spark, "registrations", [(1, "Late")])
        )
        assert process_reports((2, 1, 2, 4), (3, 1, 5, 1)) == [
            (1, 2, 3),
            (2, 1, 2),
            (3, 1, 2),
            (4, 0, 2),
            (5, 1, 2),
        ]
        maintenance.delete_matches(store)
        assert process_reports((1, 1, 1, 3), (4, 1, 4, 5)) == [
            (1, 0, 0),
            (2, 0, 0),
            (3, 0, 0),
            (4, 1, 0),
            (5, 0, 1),
        ]
    finally:
        job.stop()
    assert not spark.streams.active


def test_replayed_batch_does_not_overwrite_newer_standings(
    spark, filled, awkward_dir, tmp_path, monkeypatch
):
    reports = [
        tuple(vars(row).values()) for row in read_rows(awkward_dir, "match_reports")
    ]
    feed = FileStreamHarness(
        spark, tmp_path, "match_reports", live.live_standings, filled.root
    )
    feed.catch_up()
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="merge"
    ):
        patch.delattr(Store, "merge")
        feed.land(reports[:100]).catch_up()
    rounds.close_round(filled, table(spark, "match_reports", reports[100:110]))
    ingest.report_matches(filled, table(spark, "match_reports", reports[110:120]))
    feed.catch_up()
    assert_standings_are_current(spark, filled.root)


def test_failed_startup_leaves_no_active_streams_and_loses_no_reports(
    spark, filled, awkward_dir, tmp_path, monkeypatch
):
    reports = [
        tuple(vars(row).values()) for row in read_rows(awkward_dir, "match_reports")
    ]
    feed = FileStreamHarness(
        spark, tmp_path, "match_reports", live.live_standings, filled.root
    ).land(reports)
    batch_started = threading.Event()
    scratch_folder = recorder.scratch_folder

    def fail_during_first_batch(_):
        assert batch_started.wait(60)
        raise OSError("no room left")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="no room left"):
        patch.setattr(
            recorder,
            "scratch_folder",
            lambda *args: batch_started.set() or scratch_folder(*args),
        )
        patch.setattr(recorder, "_prepare", fail_during_first_batch)
        feed.catch_up()
    assert not spark.streams.active and not filled.is_outdated()
    feed.catch_up()
    assert_matches_query(
        Store.open(spark, filled.root).table("standings"), "live_standings", awkward_dir
    )


@pytest.mark.parametrize(
    ("cuts", "lots_unsplit"),
    [((90, 180), 3), ((200,), 1)],
    ids=["gradually", "at a stroke"],
)
def test_state_is_sharded_when_player_becomes_hot_key(
    spark, tmp_path, cuts, lots_unsplit
):
    tables = {
        "tournaments": [(1, "Open")],
        "players": [(n, "P", 1) for n in range(300)],
        "match_records": [],
    }
    root = create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    ).root
    feed = FileStreamHarness(
        spark, tmp_path, "match_reports", live.live_standings, root
    )
    reports = [(n, 1, n, 0) if n % 3 else (n, 1, 0, n) for n in range(1, 300)]
    with settings(spark, {ROWS_PER_TASK: 200}):
        feed.catch_up()
        for start, stop in pairwise([0, *cuts, len(reports)]):
            feed.land(reports[start:stop]).catch_up()
    plan_paths = sorted(
        Path(root.removeprefix("file:")).rglob("shares.json"),
        key=lambda path: int(path.parent.name),
    )
    assert [json.loads(path.read_text()) for path in plan_paths] == [{}, {"0": 4}]
    assert len(list((plan_paths[0].parent / "inbox").iterdir())) == lots_unsplit
    assert_standings_are_current(spark, root)


def test_live_registrations_with_mid_stream_compaction(
    spark, awkward_dir, filled, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "FOLDERS_PER_TIER", 3)
    FileStreamHarness(
        spark, tmp_path, "registrations", live.live_registrations, filled.root
    ).deliver_badly(awkward_dir, monkeypatch)
    store = Store.open(spark, filled.root)
    assert len(store.folders["players"]) == 2
    assert_matches_query(
        store.table("field_sizes"), "stream_registrations", awkward_dir
    )
    new_ids = sorted(
        row.id
        for row in store.table("players").exceptAll(filled.table("players")).collect()
    )
    assert new_ids == list(
        range(filled.last_id("players") + 1, store.last_id("players") + 1)
    )


def test_field_sizes_are_published_before_first_registration(
    spark, awkward_dir, filled, tmp_path
):
    FileStreamHarness(
        spark, tmp_path, "registrations", live.live_registrations, filled.root
    ).catch_up()
    assert_matches_query(
        Store.open(spark, filled.root).table("field_sizes"),
        "count_players",
        awkward_dir,
    )


def test_monitors_cannot_share_output_directory(spark, filled, tmp_path):
    paths = filled.root, str(tmp_path / "output")
    feed = FileStreamHarness(
        spark,
        tmp_path,
        "match_reports",
        monitors.watch_reports,
        *paths,
        monitors.hourly_results,
    )
    feed.catch_up()
    with pytest.raises(StoreError, match="folder of its own"):
        monitors.watch_reports(
            stream_table(spark, feed.name, str(feed.folder)),
            *paths,
            monitors.round_sessions,
        )


def test_batch_is_retried_on_commit_conflict(spark, store, tmp_path):
    def process_batch(sink, df):
        sink.append("tournaments", df)
        if not store.version:
            store.commit()

    FileStreamHarness(
        spark, tmp_path, "tournaments", runner.follow, store.root, "copy", process_batch
    ).land([(1, "Open")]).catch_up()
    assert collect_tuples(Store.open(spark, store.root).table("tournaments")) == [
        (1, "Open")
    ]


def test_stream_with_trigger_interval_keeps_running(spark, store, tmp_path):
    feed = FileStreamHarness(spark, tmp_path, "tournaments", None)
    stream_df = stream_table(spark, "tournaments", str(feed.folder))
    query = runner.follow(
        stream_df,
        store.root,
        "copy",
        lambda sink, df: sink.append("tournaments", df),
        "1 second",
    )
    try:
        for count in (1, 2):
            feed.land([(count, "Open")])
            query.processAllAvailable()
            assert Store.open(spark, store.root).table("tournaments").count() == count
    finally:
        query.stop()


def test_upload_receipts(spark, awkward_dir, filled, tmp_path, monkeypatch):
    output = str(tmp_path / "output")
    feed = FileStreamHarness(
        spark, tmp_path, "report_lines", monitors.watch_uploads, filled.root, output
    )
    feed.deliver_badly(awkward_dir, monkeypatch)
    store = Store.open(spark, output)
    receipts = store.table("upload_receipts").collect()
    inputs = [
        read_rows(awkward_dir, name)
        for name in ("tournaments", "players", "report_lines")
    ]
    assert_same_rows(receipts, brute_force.stream_report_files(*inputs))
    rejected_count = sum(row.malformed_lines + row.refused_lines for row in receipts)
    assert (
        store.table("refused_lines").where("line_text IS NOT NULL").count()
        == rejected_count
    )
    accepted_df = (
        store.table("judged_lines")
        .where("status = 'accepted'")
        .select("report_id")
        .distinct()
    )
    assert_same_rows(
        store.table("uploaded_reports").select("report_id").collect(),
        accepted_df.collect(),
    )


def test_boards_reflect_guest_wins_and_are_deleted_when_byes_are_exhausted(
    spark, tmp_path
):
    tables = {
        "tournaments": [(1, "Home"), (2, "Away")],
        "players": [(1, "A", 1), (2, "B", 1), (3, "C", 2), (4, "D", 2), (5, "E", 2)],
        "match_records": match_rows("4>bye 5>bye", tournament=2),
    }
    root = create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    ).root
    feed = FileStreamHarness(spark, tmp_path, "match_reports", live.live_pairings, root)
    feed.land([(1, 1, 2, 3, True), (2, 2, 4, 5, True)]).catch_up()
    assert (
        format_boards(Store.open(spark, root).table("live_boards")) == "1-2 4-5 3-bye"
    )
    feed.land([(3, 2, 3, None)]).catch_up()
    assert format_boards(Store.open(spark, root).table("live_boards")) == "2-1"


@pytest.mark.parametrize(
    "both_ways", [False, True], ids=["meetings listed once", "an older inbox"]
)
def test_boards_handle_history_with_null_keys_self_play_and_duplicates(
    spark, tmp_path, monkeypatch, both_ways
):
    def build_bidirectional_events(*records, as_events=tallies.as_events):
        events_df = as_events(*records)
        reversed_df = events_df.withColumns(
            {"player_id": events_df.opponent, "opponent": events_df.player_id}
        )
        return events_df.union(reversed_df.dropna(subset="player_id"))

    if both_ways:
        monkeypatch.setattr(tallies, "as_events", build_bidirectional_events)
    tables = {
        "tournaments": [(1, "Open"), (2, "Quiet")],
        "players": [
            (1, "A", 1),
            (2, None, 1),
            (3, "", 1),
            (3, "", 1),
            (4, "D", 1),
            (5, "E", 2),
        ],
        "match_records": [
            (1, 1, 2, 1, 2),
            (1, 1, 2, 1, 2),
            (2, 1, 3, 3, 3),
            (3, 1, None, 4, 4),
            (4, None, 1, 2, 1),
        ],
    }
    root = create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    ).root
    FileStreamHarness(spark, tmp_path, "match_reports", live.live_pairings, root).land(
        [(1, 1, 4, 2)]
    ).catch_up()
    store = Store.open(spark, root)
    player_stats = sorted(
        collect_tuples(store.table("standings").select("player_id", "wins", "omw"))
    )
    assert player_stats == [(1, 0, 2), (2, 2, 2), (3, 1, 1), (4, 2, 2), (5, 0, 0)]
    assert sorted(collect_tuples(store.table("live_boards"))) == [
        (1, 1, 2, None, 4, "D"),
        (1, 2, 3, "", 1, "A"),
    ]


def set_up_two_player_monitor(spark, tmp_path, monitor):
    tables = {
        "tournaments": [(1, "Duel")],
        "players": [(1, "A", 1), (2, "B", 1)],
        "match_records": match_rows("2>bye"),
    }
    root = create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    ).root
    output = str(tmp_path / "output")
    feed = FileStreamHarness(
        spark, tmp_path, "match_reports", monitors.watch_reports, root, output, monitor
    )
    return feed, lambda name: Store.open(spark, output).table(name)


def test_alert_is_emitted_in_same_batch_as_second_bye(spark, tmp_path):
    feed, read_output = set_up_two_player_monitor(spark, tmp_path, monitors.repeat_byes)
    feed.land([(1, 1, 1, None), (2, 1, None, 2)]).catch_up()
    assert collect_tuples(read_output("bye_alerts")) == [(1, 2, 1, 1, 2)]
    feed.land([(1, 1, 1, None), (3, None, 1, None)]).catch_up()
    assert sorted(collect_tuples(read_output("bye_alerts"))) == [
        (1, 1, 0, 2, 3),
        (1, 2, 1, 1, 2),
    ]


def test_late_report_merges_two_sessions(spark, tmp_path):
    def make_report(report_id, minute):
        return (
            report_id,
            1,
            1,
            2,
            False,
            datetime(2025, 1, 1, tzinfo=UTC) + timedelta(minutes=minute),
        )

    feed, read_output = set_up_two_player_monitor(
        spark, tmp_path, monitors.round_sessions
    )
    feed.land([make_report(1, 0), make_report(2, 60)]).catch_up()
    assert [row.reports for row in read_output("round_sessions").collect()] == [1, 1]
    feed.land([make_report(3, 30)]).catch_up()
    assert [row.reports for row in read_output("round_sessions").collect()] == [3]
