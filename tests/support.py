"""Test helpers for building small tables and comparing results."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wallchart.queries.catalog import sql_of
from wallchart.runtime.session import ROWS_PER_TASK
from wallchart.schemas import SCHEMAS

# Lower the per-task row limit so that small inputs exercise the code paths for large datasets.
SMALL_TASK_CONF = {ROWS_PER_TASK: 40}


def arrow_table(name, rows):
    """Build an Arrow table from tuples using the declared schema. Missing trailing columns are null."""
    schema = to_arrow_schema(SCHEMAS[name])
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def table(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows), SCHEMAS[name])


def field(spark, num_players):
    """Create a DataFrame of players 1 to ``num_players``, all in tournament 1."""
    return table(
        spark, "players", [(n, f"Player {n}", 1) for n in range(1, num_players + 1)]
    )


def match_rows(results, tournament=1):
    """Parse results into match rows: ``1>2`` is a win for player 1, ``1=2`` a draw and ``1>bye`` a bye."""
    return [
        (
            match_id,
            tournament,
            int(id1),
            None if id2 == "bye" else int(id2),
            int(id1) if outcome == ">" else None,
        )
        for match_id, (id1, outcome, id2) in enumerate(
            re.findall(r"(\d+)([>=])(\w+)", results), 1
        )
    ]


def matches(spark, results):
    return table(spark, "match_records", match_rows(results))


def format_boards(boards):
    """Format board pairings as a string, such as ``2-3 1-bye``."""
    sorted_rows = sorted(boards.collect(), key=lambda row: (row.tournament, row.board))
    return " ".join(f"{row.id1}-{row.id2 or 'bye'}" for row in sorted_rows)


def collect_tuples(df):
    return [tuple(row) for row in df.collect()]


def assert_same_rows(actual, expected):
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == (
        [],
        [],
    ), "(unexpected, missing)"


def run_sql(sql, data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection.sql(sql)


def assert_matches_query(df, query_name, data_dir):
    """Assert that a DataFrame matches the query's reference SQL result, comparing only that result's columns."""
    expected = run_sql(sql_of(query_name), data_dir)
    assert_same_rows(df.select(expected.columns).collect(), expected.fetchall())


def read_players_and_matches(data_dir):
    return read_rows(data_dir, "players"), read_rows(data_dir, "match_records")


def read_rows(data_dir, name):
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def event_log(spark, folder):
    """Capture Spark events. On exit, the yielded object holds the job count, input and shuffle metrics, and plans."""
    sc = spark._jsc.sc()
    log_name = uuid4().hex
    log = SimpleNamespace()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = getattr(spark._jvm, "org.apache.spark.scheduler.EventLoggingListener")(
        log_name,
        spark._jvm.scala.Option.empty(),
        spark._jvm.java.net.URI(folder.as_uri()),
        conf,
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield log
    finally:
        sc.listenerBus().waitUntilEmpty(60_000)
        sc.removeSparkListener(listener)
        listener.stop()
    events = [json.loads(line) for line in (folder / log_name).read_text().splitlines()]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    log.jobs = sum(event["Event"] == "SparkListenerJobStart" for event in events)
    log.rows_read = sum(
        metrics["Input Metrics"]["Records Read"] for metrics in task_metrics
    )
    log.rows_shuffled = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
        for metrics in task_metrics
    )
    log.bytes_shuffled = sum(
        metrics["Shuffle Write Metrics"]["Shuffle Bytes Written"]
        for metrics in task_metrics
    )
    log.plans = [event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event]
