"""Test that a small micro-batch scans roughly the same number of rows regardless of history size."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_query, event_log, settings
from wallchart.queries.catalog import QUERIES
from wallchart.queries.workspace import create_store_from_tables
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.tables import stream_table
from wallchart.streaming import live, monitors

# Parquet skips data at page granularity, so scale the page size down to match the test tables.
SMALL_PAGES = {"parquet.page.row.count.limit": 100}


def reports(spark, start_id, end_id, step=1):
    """Generate match reports for the first two players of each four-player tournament. Every tenth id is a bye."""
    return spark.range(start_id, end_id, step).selectExpr(
        "id AS report_id",
        "id DIV 10 AS tournament",
        "tournament * 4 AS player1",
        "if(id % 10 = 0, NULL, player1 + 1) AS player2",
        "timestamp_seconds(id * 60) AS received_at",
    )


def start_stream_with_history(spark, data_dir, num_tournaments, start_query, step=1):
    """Backfill a stream, withholding reports 5000 to 5007, and return a function that sends it another batch."""
    spark.range(num_tournaments).selectExpr("id", "'T' AS name").write.parquet(
        f"{data_dir}/tournaments.parquet"
    )
    spark.range(4 * num_tournaments).selectExpr(
        "id", "'P' AS name", "id DIV 4 AS tournament"
    ).write.parquet(f"{data_dir}/players.parquet")
    history_df = reports(spark, 0, 10 * num_tournaments, step).selectExpr(
        "report_id AS id", "*", "player1 AS winner"
    )
    history_df.write.parquet(f"{data_dir}/match_records.parquet")
    root = create_store_from_tables(spark, str(data_dir), *RECORD_TABLES).root

    def send_batch(batch_df):
        batch_df.coalesce(1).write.mode("append").parquet(f"{data_dir}/feed")
        start_query(
            stream_table(spark, "match_reports", f"{data_dir}/feed"),
            root,
            f"{data_dir}/output",
        ).awaitTermination()

    send_batch(
        reports(spark, 0, 10 * num_tournaments, step).where(
            "report_id NOT BETWEEN 5000 AND 5007"
        )
    )
    return send_batch


JOBS = {
    "pairings": lambda stream_df, root, _: live.live_pairings(stream_df, root),
    "double reports": lambda *args: monitors.watch_reports(
        *args, monitors.double_reports
    ),
    "repeat byes": lambda *args: monitors.watch_reports(*args, monitors.repeat_byes),
}


@pytest.mark.parametrize("job", JOBS)
def test_rows_scanned_do_not_grow_with_history(spark, tmp_path, job):
    rows_read = []
    with settings(spark, SMALL_PAGES), ThreadPoolExecutor() as pool:
        senders = list(
            pool.map(
                lambda n: start_stream_with_history(
                    spark, tmp_path / str(n), n, JOBS[job]
                ),
                (2000, 20_000),
            )
        )
        for send_batch in senders:
            with event_log(spark, tmp_path) as log:
                send_batch(reports(spark, 5000, 5010))
            rows_read.append(log.rows_read)
    assert 0 < rows_read[1] < 1.25 * rows_read[0] < 20_000


def test_initial_pairings_limit_history_scans(spark, tmp_path):
    games_df = spark.range(6000).selectExpr(
        "id", "id % 500 AS tournament", "id % 2 + tournament * 4 AS player1"
    )
    tables = {
        "tournaments": spark.range(500).selectExpr("id", "'T' AS name"),
        "players": spark.range(2000).selectExpr(
            "id", "'P' AS name", "id DIV 4 AS tournament"
        ),
        "match_records": games_df.selectExpr(
            "*", "player1 + 2 AS player2", "player1 AS winner"
        ),
        "match_reports": reports(spark, 0, 300).selectExpr(
            "*", "false AS is_draw", "received_at AS played_at"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    with event_log(spark, tmp_path) as log:
        boards = QUERIES["live_pairings"](spark, str(tmp_path))
    assert_matches_query(boards, "live_pairings", tmp_path)
    assert log.rows_read < 10 * 6000


def test_live_standings_limit_jobs_and_rows_scanned_for_scattered_reports(
    spark, tmp_path
):
    def build_scattered_reports(num_tournaments):
        """Build reports for 200 tournaments spread across the history, one of them invalid, plus a late duplicate."""
        keys_df = spark.range(200).selectExpr(
            "-1 - id AS report_id", f"id * {num_tournaments // 200} AS tournament"
        )
        games_df = keys_df.selectExpr(
            "*",
            "tournament * 4 + 2 AS player1",
            "if(report_id = -1, -1, tournament * 4) player2",
        )
        return games_df.unionByName(reports(spark, 7, 8), allowMissingColumns=True)

    def start_query(stream_df, root, _):
        return live.live_standings(stream_df, root)

    sizes, rows_read = (15_000, 75_000), []
    with settings(
        spark, {"parquet.page.row.count.limit": 25}
    ), ThreadPoolExecutor() as pool:
        senders = list(
            pool.map(
                lambda n: start_stream_with_history(
                    spark, tmp_path / str(n), n, start_query, step=7
                ),
                sizes,
            )
        )
        for num_tournaments, send_batch in zip(sizes, senders):
            with event_log(spark, tmp_path) as log:
                send_batch(build_scattered_reports(num_tournaments))
            rows_read.append(log.rows_read)
            assert log.jobs - 1 < 15, "one of them writes the feed"
    assert 0 < rows_read[1] < 1.25 * rows_read[0] < 200 * 400
