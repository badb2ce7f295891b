"""Streams that watch a feed without changing the main store, so any number of them can run side by side.

Each looks tournaments and players up in the main store, and keeps its ledger, quarantine and results in an output
store of its own. Two monitors cannot share one, since each would take the other's reports for repeats.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wallchart.errors import StoreError
from wallchart.operators import pace
from wallchart.operators.intake import accepted, reports_to_matches, refused
from wallchart.operators.seats import ENTRY_KEYS
from wallchart.operators.uploads import (
    deduplicate_reports,
    parse_lines,
    receipts,
    validate_lines,
)
from wallchart.plans.ingest import Feed, filter_unprocessed
from wallchart.runtime.scratch import materialize, materialize_with_metric
from wallchart.runtime.skew import join_lookup
from wallchart.sources.store import Store
from wallchart.streaming.runner import follow
from wallchart.streaming.state import (
    sync_extract,
    sync_known_ids,
    players_for,
    validate_new_reports,
    tournaments_for,
)

_REPORT_FEED = Feed("report_id", "accepted_reports", "refused_reports")
_UPLOAD_LINE_FEED = Feed("line_id", "judged_lines", "refused_lines")

# Gets the main store, the output store and a batch of accepted reports that it has not seen before.
Monitor = Callable[[Store, Store, DataFrame], None]


def _add_counts(output: Store, name: str, counts: DataFrame, key: list[str]) -> None:
    if name in output.folders:
        counts = materialize(counts)
    published = output.rows_near(name, counts.select(key[0])).join(
        counts, key, "left_semi"
    )
    sums = [
        F.sum(column).alias(column) for column in counts.columns if column not in key
    ]
    output.merge(name, counts.unionByName(published).groupBy(*key).agg(*sums), key)


def match_log(_: Store, output: Store, reports: DataFrame) -> None:
    """Keep ``match_log``: every accepted report as a match whose id is the report id."""
    output.append("match_log", reports_to_matches(reports))


def hourly_results(_: Store, output: Store, reports: DataFrame) -> None:
    """Keep ``hourly_results``; a late report raises the counts of the hour that it was played in."""
    _add_counts(
        output,
        "hourly_results",
        pace.hourly_results(reports),
        ["tournament", "hour_start"],
    )


def round_sessions(_: Store, output: Store, reports: DataFrame) -> None:
    """Keep ``round_sessions``; a late report can lengthen a session or join two into one."""
    named = reports.select("tournament")
    known = join_lookup(
        output.rows_near("round_sessions", named),
        named.distinct(),
        ["tournament"],
        "left_semi",
    )
    output.merge("round_sessions", pace.round_sessions(reports, known), ["tournament"])


def double_reports(_: Store, output: Store, reports: DataFrame) -> None:
    """Keep ``double_reports``; a late report with a low id can flag earlier ones or become their first."""

    def timed(rows: DataFrame) -> DataFrame:
        return rows.withColumn("received_second", unix_seconds("received_at"))

    sync_extract(output, _REPORT_FEED.ledger, output, "reports_by_time", timed)
    margin = pace.DOUBLE_REPORT_GAP // 1_000_000 + 1
    recent = output.rows_near(
        "reports_by_time", timed(reports).select("received_second"), margin
    )
    found = materialize(
        pace.double_reports(materialize(pace.find_nearby_reports(recent, reports)))
    )
    published = output.rows_near("double_reports", found.select("report_id"))
    published = published.selectExpr("report_id", "first_report_id AS published")
    lower = found.join(published, "report_id", "left").where(
        "published IS NULL OR first_report_id < published"
    )
    output.merge("double_reports", lower, ["report_id"])


def repeat_byes(main: Store, output: Store, reports: DataFrame) -> None:
    """Keep ``bye_counts``, and add to ``bye_alerts`` whenever a batch gives a player a bye that is not their first."""

    def byes(matches: DataFrame) -> DataFrame:
        return matches.where("player2 IS NULL").withColumnRenamed(
            "player1", "player_id"
        )

    def count_byes(matches: DataFrame) -> DataFrame:
        return byes(matches).groupBy(*ENTRY_KEYS).agg(count("*").alias("byes"))

    sync_extract(main, "match_records", output, "stored_byes", count_byes)
    new = (
        byes(reports_to_matches(reports))
        .groupBy(*ENTRY_KEYS)
        .agg(count("*").alias("new"), F.max("id").alias("last_new"))
    )
    new = materialize(new)
    stored, earlier = (
        output.rows_near(name, new.select("player_id")).join(
            new, ENTRY_KEYS, "left_semi"
        )
        for name in ("stored_byes", "bye_counts")
    )
    stored = stored.groupBy(*ENTRY_KEYS).agg(F.sum("byes").alias("count"))
    joined = new.join(earlier, ENTRY_KEYS, "left").join(stored, ENTRY_KEYS, "left")
    counts = joined.selectExpr(
        *ENTRY_KEYS,
        "coalesce(count, 0) AS stored_byes",
        "new + coalesce(reported_byes, 0) AS reported_byes",
        "greatest(last_new, last_report_id) AS last_report_id",
    )
    output.append(
        "bye_alerts", repeat_takers(output.merge("bye_counts", counts, ENTRY_KEYS))
    )


def repeat_takers(bye_counts: DataFrame) -> DataFrame:
    """The rows of ``bye_counts`` with more than one bye in all."""
    return bye_counts.where("stored_byes + reported_byes > 1")


MONITORS: dict[str, Monitor] = {
    monitor.__name__: monitor
    for monitor in (
        match_log,
        hourly_results,
        round_sessions,
        double_reports,
        repeat_byes,
    )
}


def _watch(
    feed: DataFrame, root: str, output: str, name: str, step: Monitor, every: str | None
) -> StreamingQuery:
    def look_at_main(store: Store) -> Store:
        if (owner := store.notes.setdefault("monitor", name)) != name:
            raise StoreError(
                f"The {owner} monitor writes to {output}; give {name} a folder of its own."
            )
        main = Store.open(store.spark, root)
        sync_known_ids(main, store)
        return main

    return follow(
        feed,
        output,
        name,
        lambda store, batch: step(look_at_main(store), store, batch),
        every,
        look_at_main,
    )


def watch_reports(
    reports: DataFrame,
    root: str,
    output: str,
    monitor: Monitor,
    every: str | None = None,
) -> StreamingQuery:
    """Screen a stream of reports against the store at ``root`` and show each accepted one to ``monitor`` once."""

    def step(main: Store, store: Store, batch: DataFrame) -> None:
        screened = validate_new_reports(store, _REPORT_FEED, batch)
        screened, (total, refusals) = materialize_with_metric(
            screened, array(count("*"), count("reason"))
        )
        if refusals:
            store.append_for_lookup(_REPORT_FEED.quarantine, refused(screened))
        if total > refusals:
            monitor(
                main,
                store,
                store.append_for_lookup(_REPORT_FEED.ledger, accepted(screened)),
            )

    return _watch(reports, root, output, monitor.__name__, step, every)


def _accepted_lines(judged: DataFrame) -> DataFrame:
    return judged.where("status = 'accepted'")


def _log_uploaded_reports(output: Store, taken: DataFrame, earlier: DataFrame) -> None:
    """Of several accepted lines with one report id, the first to be read is logged."""
    firsts = deduplicate_reports(taken)
    logged = earlier.join(firsts, "report_id", "left_semi")
    output.append("uploaded_reports", firsts.join(logged, "report_id", "left_anti"))


def watch_uploads(
    lines: DataFrame, root: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Take in a stream of uploaded lines, keeping ``uploaded_reports``, ``refused_lines`` and ``upload_receipts``."""

    def step(_: Store, store: Store, batch: DataFrame) -> None:
        parsed = materialize(
            parse_lines(filter_unprocessed(store, _UPLOAD_LINE_FEED, batch))
        )
        judged = materialize(
            validate_lines(
                parsed, tournaments_for(store, parsed), players_for(store, parsed)
            )
        )
        sync_extract(
            store, _UPLOAD_LINE_FEED.ledger, store, "delivered_reports", _accepted_lines
        )
        taken = _accepted_lines(judged)
        earlier = store.rows_near("delivered_reports", taken.select("report_id"))
        _add_counts(store, "upload_receipts", receipts(judged, earlier), ["file_name"])
        _log_uploaded_reports(store, taken, earlier)
        store.append_for_lookup(_UPLOAD_LINE_FEED.ledger, judged)
        store.append_for_lookup(_UPLOAD_LINE_FEED.quarantine, refused(judged))

    return _watch(lines, root, output, "uploads", step, every)
