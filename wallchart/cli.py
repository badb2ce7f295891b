"""Manage Swiss-system tournament records, rank players and generate pairings."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession

from wallchart.errors import WallchartError
from wallchart.operators.comparison import compare_records
from wallchart.operators.standings import field_standings, format_standings, standings
from wallchart.operators.tournaments import current_tournament
from wallchart.plans import archive, ingest, maintenance, rounds
from wallchart.plans.dump import export_dump, import_dump, read_dump_lines
from wallchart.plans.snapshot import snapshot_database
from wallchart.plans.views import register_store_views
from wallchart.queries.catalog import QUERIES
from wallchart.runtime import files
from wallchart.runtime.scratch import materialize
from wallchart.runtime.session import get_session
from wallchart.schemas import RECORD_TABLES
from wallchart.sources.answers import print_query_result, write_query_result
from wallchart.sources.database import Database
from wallchart.sources.store import Store
from wallchart.sources.tables import load_archive, read_table, stream_table, table_paths
from wallchart.sources.uploads import read_upload_folder
from wallchart.sources.warehouse import Warehouse
from wallchart.streaming import live, monitors
from wallchart.streaming.recorder import record_reports

COMMANDS: dict[str, Callable[..., None]] = {}
# Errors the user can fix, reported without a stack trace.
_USER_ERRORS = WallchartError, AnalysisException, SparkRuntimeException


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a subcommand. Parameters after the session become positional arguments, or options if they have defaults."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


def _resolve_choice[T](choices: dict[str, T], name: str) -> T:
    if name not in choices:
        raise WallchartError(f"{name!r} is not one of: {', '.join(choices)}")
    return choices[name]


@command
def reset(spark: SparkSession, store: str) -> None:
    """Create an empty store, or reset an existing one."""
    maintenance.reset_store(Store(spark, store)).close()


@command
def adopt(spark: SparkSession, store: str, data_dir: str) -> None:
    """Create a store that references the tournaments, players and matches in a data directory without copying them."""
    Store.adopt(
        spark, store, {name: table_paths(data_dir, name) for name in RECORD_TABLES}
    )


@command
def snapshot(
    spark: SparkSession,
    store: str,
    jdbc_url: str,
    options_file: str = "",
    full: bool = False,
) -> None:
    """Load a live database into a store, fully or incrementally. The options file holds JDBC options as JSON."""
    options = json.loads(files.read_text(spark, options_file)) if options_file else {}
    snapshot_database(Store(spark, store), Database(jdbc_url, options), full)


def _print_feed_summary(feed: str, receipts_df: DataFrame) -> None:
    agg_exprs = "count(new_id)", "count(reason)", "min(new_id)", "max(new_id)"
    accepted, rejected, min_id, max_id = receipts_df.selectExpr(*agg_exprs).first()
    print(
        f"{feed}: {accepted} accepted, {rejected} refused"
        + (f"; ids {min_id} to {max_id}" if accepted else "")
    )


@command
def write(
    spark: SparkSession,
    store: str,
    requests: str = "",
    registrations: str = "",
    reports: str = "",
    receipts: str = "",
) -> None:
    """Ingest the given feeds in order and print a summary of each. --receipts sets a directory for per-row results."""
    target_store = Store.open(spark, store)
    for (feed, handler), path in zip(
        ingest.WRITE_HANDLERS.items(), (requests, registrations, reports)
    ):
        if path:
            receipts_df = handler(target_store, read_table(spark, feed, path)).all()
            _print_feed_summary(feed, receipts_df)
            if receipts:
                receipts_df.write.parquet(f"{receipts}/{feed}")


@command
def start_tournaments(spark: SparkSession, store: str, requests: str) -> None:
    """Start the requested tournaments."""
    write(spark, store, requests=requests)


@command
def register(spark: SparkSession, store: str, registrations: str) -> None:
    """Register players from a registrations feed."""
    write(spark, store, registrations=registrations)


@command
def report(spark: SparkSession, store: str, reports: str) -> None:
    """Ingest match reports."""
    write(spark, store, reports=reports)


@command
def report_uploads(
    spark: SparkSession, store: str, folder: str, last_player: int = 0
) -> None:
    """Record the reports in a folder of JSON-lines files. Player ids above --last-player are refused."""
    lines_df = read_upload_folder(spark, folder)
    _print_feed_summary(
        "report_lines",
        ingest.report_uploads(
            Store.open(spark, store), lines_df, last_player or None
        ).all(),
    )


@command
def report_stream(
    spark: SparkSession, store: str, feed: str, every: str = "", last_player: int = 0
) -> None:
    """Record a feed of match reports as a stream. Player ids above --last-player are refused."""
    record_reports(
        stream_table(spark, "match_reports", feed), store, every, last_player or None
    ).awaitTermination()


@command
def open_tournaments(
    spark: SparkSession, store: str, requests: str, registrations: str
) -> None:
    """Start tournaments, register their players and publish the first round."""
    feeds = read_table(spark, "tournament_requests", requests), read_table(
        spark, "registrations", registrations
    )
    rounds.open_tournaments(Store.open(spark, store), *feeds)


@command
def pair(spark: SparkSession, store: str) -> None:
    """Publish standings and the next round of every tournament."""
    rounds.pair_next_round(Store.open(spark, store))


@command
def close_round(spark: SparkSession, store: str, reports: str) -> None:
    """Ingest match reports, then publish standings and the next round."""
    rounds.close_round(
        Store.open(spark, store), read_table(spark, "match_reports", reports)
    )


@command
def upsert_standings(
    spark: SparkSession, store: str, reports: str, registrations: str
) -> None:
    """Ingest reports and registrations, and upsert the resulting changes into the published standings."""
    feeds = read_table(spark, "match_reports", reports), read_table(
        spark, "registrations", registrations
    )
    rounds.upsert_standings(Store.open(spark, store), *feeds)


@command
def export_sheets(
    spark: SparkSession, store: str, destination: str, table: str = "boards"
) -> None:
    """Export published boards (or first_round_boards, or live_boards) as CSV and print the output directory."""
    source_store = Store.open(spark, store)
    if table not in source_store.folders:
        raise WallchartError(f"The store has not published {table} yet.")
    print(
        rounds.export_sheets(
            source_store.table(table), source_store.table("tournaments"), destination
        )
    )


@command
def delete_matches(spark: SparkSession, store: str) -> None:
    """Delete the matches of every tournament."""
    maintenance.delete_matches(Store.open(spark, store))


@command
def delete_players(spark: SparkSession, store: str) -> None:
    """Delete the players of every tournament. Fails if any match still references a player."""
    maintenance.delete_players(Store.open(spark, store))


@command
def start_season(
    spark: SparkSession, store: str, season: str, registrations: str
) -> None:
    """Delete all matches and players, then ingest the registrations for a new season."""
    maintenance.start_season(
        Store.open(spark, store),
        season,
        read_table(spark, "registrations", registrations),
    )


@command
def compact(spark: SparkSession, store: str) -> None:
    """Compact a store's small files into a few sorted files."""
    maintenance.compact(Store.open(spark, store))


@command
def dump(spark: SparkSession, store: str, destination: str) -> None:
    """Export the records to a new directory as bulk-load files for a database with 32-bit ids."""
    export_dump(Store.open(spark, store), destination)


@command
def load_dump(spark: SparkSession, store: str, dump: str) -> None:
    """Create a store from a database's bulk-load files, and print the loaded and rejected row counts."""
    target_store = Store(spark, store)
    import_dump(
        target_store, read_dump_lines(spark, dump), files.to_absolute_path(spark, dump)
    ).close()
    for name, df in target_store.records().items():
        print(f"{name}: {df.count()} loaded")
    for status, count in sorted(
        target_store.table("refused_dump_lines").groupBy("status").count().collect()
    ):
        print(f"{status}: {count} set aside")


@command
def compare(spark: SparkSession, left: str, right: str, output: str = "") -> None:
    """Compare the records in two stores and fail if they differ. --output writes the full diff."""
    diff_df = materialize(
        compare_records(
            Store.open(spark, left).records(), Store.open(spark, right).records()
        )
    )
    if output:
        write_query_result(diff_df, output)
    if counts := sorted(diff_df.groupBy("table_name", "difference").count().collect()):
        raise WallchartError(
            "The stores differ: "
            + ", ".join(f"{n} {name} {kind}" for name, kind, n in counts)
        )
    print("The stores agree.")


@command
def warehouse(
    spark: SparkSession, store: str, destination: str, buckets: int = 0
) -> None:
    """Copy the records to a new directory, bucketed and partitioned for repeated queries."""
    Warehouse.write(Store.open(spark, store).records(), destination, buckets)


@command
def load_uploads(spark: SparkSession, output: str, folder: str) -> None:
    """Parse a directory of JSON Lines files into typed reports and quarantine invalid lines."""
    ingest.load_report_lines(Store(spark, output), read_upload_folder(spark, folder))


@command
def restore_archive(spark: SparkSession, store: str, archive_dir: str) -> None:
    """Create a store from an archive's valid rows."""
    archive.restore_archive(
        Store(spark, store),
        load_archive(spark, archive_dir),
        files.to_absolute_path(spark, archive_dir),
    )


@command
def merge_archive(spark: SparkSession, store: str, archive_dir: str) -> None:
    """Append an archive's valid rows to a store, assigning new ids."""
    archive_path = files.to_absolute_path(spark, archive_dir)
    archive.merge_archive(
        Store.open(spark, store), load_archive(spark, archive_dir), archive_path
    )


@command
def rebuild_sites(spark: SparkSession, output: str, call_log: str) -> None:
    """Rebuild every site's records from a call log."""
    archive.rebuild_sites(Store(spark, output), read_table(spark, "call_log", call_log))


@command
def follow(
    spark: SparkSession, job: str, store: str, feed: str, every: str = ""
) -> None:
    """Stream a feed into a store. Jobs: standings, pairings, registrations. Without --every, stop when caught up."""
    jobs = {
        "standings": (live.live_standings, "match_reports"),
        "pairings": (live.live_pairings, "match_reports"),
        "registrations": (live.live_registrations, "registrations"),
    }
    start_stream, table_name = _resolve_choice(jobs, job)
    start_stream(stream_table(spark, table_name, feed), store, every).awaitTermination()


@command
def watch(
    spark: SparkSession,
    monitor: str,
    store: str,
    feed: str,
    output: str,
    every: str = "",
) -> None:
    """Monitor a feed of reports. Monitors: match_log, hourly_results, round_sessions, double_reports, repeat_byes."""
    reports_df = stream_table(spark, "match_reports", feed)
    monitors.watch_reports(
        reports_df, store, output, _resolve_choice(monitors.MONITORS, monitor), every
    ).awaitTermination()


@command
def watch_uploads(
    spark: SparkSession, store: str, feed: str, output: str, every: str = ""
) -> None:
    """Ingest a stream of uploaded lines and maintain a receipt for each file."""
    monitors.watch_uploads(
        stream_table(spark, "report_lines", feed), store, output, every
    ).awaitTermination()


@command
def show_standings(
    spark: SparkSession, store: str, all_tournaments: bool = False, rows: int = 20
) -> None:
    """Print the first rows of the standings for the current tournament, or for all tournaments in order."""
    tournaments_df, *input_dfs = Store.open(spark, store).records().values()
    standings_df = (
        standings(*input_dfs)
        if all_tournaments
        else field_standings(*input_dfs, current_tournament(tournaments_df))
    )
    format_standings(standings_df).show(rows, truncate=40)


def _deliver(rows: DataFrame, output: str, as_text: bool) -> None:
    if output:
        write_query_result(rows, output, "text" if as_text else "parquet")
    else:
        print_query_result(rows, sys.stdout.buffer)


@command
def sql(
    spark: SparkSession,
    store: str,
    statement: str,
    output: str = "",
    as_text: bool = False,
) -> None:
    """Run SQL against a store and print the full result, or write it to a new directory as Parquet or text."""
    with register_store_views(Store.open(spark, store)) as views:
        _deliver(views.sql(statement), output, as_text)


@command
def sql_shell(spark: SparkSession, store: str) -> None:
    """Run one SQL statement per line of standard input, each against the latest version of the store."""
    with register_store_views(Store.open(spark, store)) as views:
        for statement in filter(str.strip, sys.stdin):
            try:
                print_query_result(views.sql(statement), sys.stdout.buffer)
            except _USER_ERRORS as error:
                print(f"wallchart: {error}", file=sys.stderr)


@command
def query(
    spark: SparkSession, name: str, source: str, output: str = "", as_text: bool = False
) -> None:
    """Run a predefined query on a data directory, store or warehouse. Output options match the sql command."""
    store = Store(spark, source)
    fallback_source = (
        Warehouse(spark, source) if Warehouse.exists(spark, source) else source
    )
    _deliver(
        _resolve_choice(QUERIES, name)(
            spark, store.as_source() if store.version else fallback_source
        ),
        output,
        as_text,
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wallchart", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            option = f"--{parameter.name.replace('_', '-')}"
            if parameter.default is parameter.empty:
                subparser.add_argument(parameter.name)
            elif parameter.annotation is bool:
                subparser.add_argument(option, action="store_true")
            else:
                subparser.add_argument(
                    option, type=parameter.annotation, default=parameter.default
                )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("wallchart").setLevel(logging.INFO)
    try:
        COMMANDS[arguments.pop("command")](
            SparkSession.getActiveSession() or get_session(), **arguments
        )
    except _USER_ERRORS as error:
        print(f"wallchart: {error}", file=sys.stderr)
        return 1
    return 0
