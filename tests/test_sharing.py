"""Tests for concurrent writers and a reader sharing one store, across threads and separate Spark applications."""

import os
import subprocess
import sys
import time
from pathlib import Path

import pytest

from tests import brute_force
from tests.awkward import write_tables
from tests.conftest import FAST_STARTUP_JVM_OPTIONS
from tests.support import assert_same_rows, read_rows, run_sql, table, collect_tuples
from wallchart.plans import ingest, maintenance
from wallchart.plans.views import register_store_views
from wallchart.queries.catalog import QUERIES
from wallchart.queries.shared_sql import (
    REPORTED_MATCH_CTES,
    build_ranking_ctes,
    build_registration_ctes,
)
from wallchart.queries.workspace import create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.store import Store


@pytest.fixture
def duel(spark, tmp_path):
    tables = {
        "tournaments": [(1, "Duel")],
        "players": [(1, "A", 1), (2, "B", 1)],
        "match_records": [],
    }
    return create_store_from_tables(
        spark, write_tables(tmp_path, tables), *RECORD_TABLES
    )


@pytest.fixture
def overtaken(monkeypatch):
    """Return a function that injects a concurrent write just before the next commit attempt.

    That function returns a dict, which is filled with the original writer's staged folders when it tries to commit.
    """
    original_commit, staged_folders = Store.commit, {}

    def inject_concurrent_write(concurrent_write):
        def commit_after_concurrent_write(store):
            monkeypatch.setattr(Store, "commit", original_commit)
            staged_folders.update(store.folders)
            concurrent_write(Store.open(store.spark, store.root))
            original_commit(store)

        monkeypatch.setattr(Store, "commit", commit_after_concurrent_write)
        return staged_folders

    return inject_concurrent_write


def report(store, *reports):
    return ingest.report_matches(store, table(store.spark, "match_reports", reports))


def test_concurrent_registration_does_not_force_rewrite_of_match_records(
    spark, duel, overtaken
):
    staged_folders = overtaken(
        lambda other_store: ingest.register_players(
            other_store, table(spark, "registrations", [(1, "C")])
        )
    )
    report(duel, (1, 1, 1, 2))
    latest_store = Store.open(spark, duel.root)
    assert latest_store.folders["match_records"] == staged_folders["match_records"]
    assert [
        (df.count(), latest_store.last_id(name))
        for name, df in latest_store.records().items()
    ] == [(1, 1), (3, 3), (1, 1)]


def test_conflicting_writer_assigns_next_ids_and_deduplicates_reports(duel, overtaken):
    overtaken(lambda other_store: report(other_store, (7, 1, 2, 1), (8, 1, 2, None)))
    assert sorted(
        collect_tuples(report(duel, (3, 1, 1, 2), (7, 1, 2, 1)).accepted())
    ) == [(3, 3, 1), (7, 1, 1)]
    assert sorted(
        collect_tuples(duel.table("match_records").select("id", "winner"))
    ) == [(1, 2), (2, 2), (3, 1)]


def test_report_is_rejected_when_players_are_deleted_concurrently(duel, overtaken):
    overtaken(maintenance.delete_players)
    assert [row.reason for row in report(duel, (1, 1, 1, 2)).refused().collect()] == [
        "unknown_player"
    ]


def test_uploads_use_separate_report_id_namespace_and_are_idempotent(spark, duel):
    # The last line is intentionally truncated.
    json_lines = [
        '{"report_id": 1, "player1": 1}',
        '{"report_id": 1, "player1": 2}',
        '{"report_id": 2, "player1": 2}',
        "{",
    ]
    lines_df = table(
        spark,
        "report_lines",
        [(line_no, "a.jsonl", text) for line_no, text in enumerate(json_lines)],
    )
    report(duel, (1, 1, 2, 1))
    for _ in range(2):
        receipts = ingest.report_uploads(duel, lines_df, last_player=1)
        assert sorted(collect_tuples(receipts.all())) == [
            (1, True, 2, 1, None),
            (2, False, None, None, "unknown_player"),
        ]
    assert sorted(collect_tuples(duel.table("match_records"))) == [
        (1, 1, 2, 1, 2),
        (2, 1, 1, None, 1),
    ]
    assert collect_tuples(duel.table("refused_lines")) == [
        (3, "a.jsonl", "{", "malformed")
    ]


def test_sql_views_reflect_writes_from_concurrent_processes(spark, duel, tmp_path):
    write_tables(
        tmp_path,
        {"registrations": [(1, "C")], "match_reports": [(1, 1, 1, 2), (2, 1, 3, 1)]},
    )
    (tmp_path / "uploads").mkdir()
    (tmp_path / "uploads/a.jsonl").write_text('{"report_id": 1, "player1": 1}\n')
    commands = [
        ["register", duel.root, f"{tmp_path}/registrations.parquet"],
        [
            "report-stream",
            duel.root,
            f"{tmp_path}/match_reports.parquet",
            "--last-player",
            "2",
        ],
        ["report-uploads", duel.root, f"{tmp_path}/uploads"],
    ]
    submit_args = f"--master local[2] --conf spark.sql.shuffle.partitions=2 --driver-java-options '{FAST_STARTUP_JVM_OPTIONS}'"
    popen_kwargs = dict(
        cwd=Path(__file__).parents[1],
        env=os.environ | {"PYSPARK_SUBMIT_ARGS": f"{submit_args} pyspark-shell"},
    )

    def query_standings():
        return collect_tuples(
            spark.sql("SELECT player_id, wins, total_matches, omw FROM standings")
        )

    with register_store_views(duel):
        assert query_standings() == [(1, 0, 0, 0), (2, 0, 0, 0)]
        writers = [
            subprocess.Popen(
                [sys.executable, "-m", "wallchart", *command], **popen_kwargs
            )
            for command in commands
        ]
        assert [writer.wait(300) for writer in writers] == [0, 0, 0]
        deadline = time.monotonic() + 30
        while query_standings() != [(1, 2, 2, 0), (2, 0, 1, 2), (3, 0, 0, 0)]:
            assert time.monotonic() < deadline


def test_concurrent_writes_match_sequential_writes(spark, data_dir, tmp_path):
    """Uploads are appended to the match reports under unused IDs so the expected result can be computed in SQL."""
    table_names = [*RECORD_TABLES, "registrations", "match_reports"]
    tables = {
        name: [tuple(vars(row).values()) for row in read_rows(data_dir, name)]
        for name in table_names
    }
    parsed_lines = sorted(
        brute_force.load_report_files(read_rows(data_dir, "report_lines")), reverse=True
    )
    uploads = dict(
        enumerate(
            {row[3]: row[3:] for row in parsed_lines if row[2] == "ok"}.values(),
            -(2**62),
        )
    )
    tables["match_reports"] += [
        (surrogate_id, *upload[1:]) for surrogate_id, upload in uploads.items()
    ]
    reference_sql = f"""WITH {build_registration_ctes()}, {REPORTED_MATCH_CTES}, {build_ranking_ctes('all_players', 'all_matches')}
        SELECT feed, key, a.tournament, player_id, wins, total_matches, omw
        FROM (SELECT 'registrations' AS feed, id AS key, tournament, id AS player_id FROM new_players
              UNION ALL SELECT 'match_reports', report_id, tournament, player1 FROM accepted) a
        JOIN ranked USING (player_id)"""
    expected = run_sql(reference_sql, write_tables(tmp_path, tables)).fetchall()
    expected = [
        ("report_lines", uploads[row[1]][0], *row[2:]) if row[1] in uploads else row
        for row in expected
    ]

    rows = QUERIES["share_store"](spark, data_dir).collect()
    actual = [
        (
            row.feed,
            row.new_id if row.feed == "registrations" else row.source_id,
            *row[3:],
        )
        for row in rows
    ]
    assert_same_rows(actual, expected)
    match_ids = sorted(row.new_id for row in rows if row.feed != "registrations")
    max_existing_id = max(tables["match_records"])[0]
    assert match_ids == list(
        range(max_existing_id + 1, max_existing_id + 1 + len(match_ids))
    )
