"""Compare every query that has an exact result with an independent SQL or brute-force reference implementation."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import brute_force
from tests.support import (
    SMALL_TASK_CONF,
    assert_same_rows,
    read_rows,
    run_sql,
    collect_tuples,
)
from wallchart.queries.catalog import QUERIES, sql_of

PLAYER_MATCH_TABLES = ("players", "match_records")
EXACT_QUERY_INPUTS = {
    "rematch_avoiding_pairings": PLAYER_MATCH_TABLES,
    "opponent_groups": PLAYER_MATCH_TABLES,
    "leader_win_chains": PLAYER_MATCH_TABLES,
    "win_cycle_groups": PLAYER_MATCH_TABLES,
    "replay_calls": ("call_log",),
    "replay_standings": ("call_log",),
    "replay_pairings": ("call_log",),
    "load_report_files": ("report_lines",),
    "stream_report_files": ("tournaments", "players", "report_lines"),
}
SPARK_TYPES = {
    "BIGINT": "bigint",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "TIMESTAMP": "timestamp",
}

pytestmark = pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])


@pytest.fixture(scope="module")
def running(request, spark):
    """Run the selected queries concurrently, since a single query on small data leaves most cores idle."""

    def run_query(name, input_dir, conf):
        session = spark.newSession()
        for key, value in conf.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, input_dir)
        return result_df.dtypes, collect_tuples(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data): pool.submit(
            run_query,
            name,
            request.getfixturevalue(data),
            SMALL_TASK_CONF if data == "awkward_dir" else {},
        )
        for name, data in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(running, name, data):
    return running[name, data].result()


@pytest.fixture
def folder(request, data):
    return request.getfixturevalue(data)


@pytest.mark.parametrize("name", [name for name in QUERIES if sql_of(name)])
def test_query_matches_reference_sql(result, folder, name):
    (dtypes, rows), expected = result, run_sql(sql_of(name), folder)
    assert dtypes == [
        (column, SPARK_TYPES[str(sql_type)])
        for column, sql_type in zip(expected.columns, expected.types)
    ]
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(rows, expected_rows)
    if re.search(r"ORDER BY [\w, ]+$", sql_of(name)):
        assert rows == expected_rows


@pytest.mark.parametrize("name", EXACT_QUERY_INPUTS)
def test_query_matches_brute_force(result, folder, name):
    expected = list(
        getattr(brute_force, name)(
            *[read_rows(folder, table) for table in EXACT_QUERY_INPUTS[name]]
        )
    )
    assert expected
    assert_same_rows(result[1], expected)


@pytest.mark.parametrize(
    "name", ["elo_ratings", "iterated_opponent_strength", "win_graph_scores"]
)
def test_scores_match_brute_force_within_tolerance(result, folder, name):
    expected = sorted(
        getattr(brute_force, name)(
            *[read_rows(folder, table) for table in PLAYER_MATCH_TABLES]
        )
    )
    actual = sorted(result[1])
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-11
    )
