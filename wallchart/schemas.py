"""Schemas for all input and stored tables, keyed by table name."""

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LONG = LongType()
TEXT = StringType()
FLAG = BooleanType()
TIME = TimestampType()

RECORD_TABLES = ("tournaments", "players", "match_records")
ARCHIVE_TABLES = ("archive_tournaments", "archive_players", "archive_matches")
# Maps each record table to its name in the relational database.
DATABASE_TABLE_NAMES = {
    "tournaments": "tournaments",
    "players": "players",
    "match_records": "matches",
}

_TOURNAMENT_COLUMNS = dict(id=LONG, name=TEXT)
_PLAYER_COLUMNS = dict(id=LONG, name=TEXT, tournament=LONG)
# A null player2 is a bye and a null winner is a draw.
_MATCH_COLUMNS = dict(id=LONG, tournament=LONG, player1=LONG, player2=LONG, winner=LONG)

_REQUEST_COLUMNS = dict(request_id=LONG, name=TEXT, received_at=TIME)
_REGISTRATION_COLUMNS = dict(
    registration_id=LONG, name=TEXT, tournament=LONG, received_at=TIME
)
_RESULT_COLUMNS = dict(
    report_id=LONG, tournament=LONG, player1=LONG, player2=LONG, is_draw=FLAG
)
_REPORT_COLUMNS = dict(_RESULT_COLUMNS, played_at=TIME, received_at=TIME)
_UPLOAD_LINE_COLUMNS = dict(line_id=LONG, file_name=TEXT, line_text=TEXT)
_DUMP_LINE_COLUMNS = dict(line_id=LONG, table_name=TEXT, line_text=TEXT)
_CALL_COLUMNS = dict(
    call_id=LONG,
    site_id=LONG,
    call_name=TEXT,
    name=TEXT,
    player1=LONG,
    player2=LONG,
    is_draw=FLAG,
)
_BOARD_COLUMNS = dict(
    tournament=LONG, board=LONG, id1=LONG, name1=TEXT, id2=LONG, name2=TEXT
)

_TABLE_COLUMNS = {
    # Core record tables.
    "tournaments": _TOURNAMENT_COLUMNS,
    "players": _PLAYER_COLUMNS,
    "match_records": _MATCH_COLUMNS,
    # Raw, unvalidated input.
    "tournament_requests": _REQUEST_COLUMNS,
    "registrations": _REGISTRATION_COLUMNS,
    "match_reports": _REPORT_COLUMNS,
    "report_lines": _UPLOAD_LINE_COLUMNS,
    "call_log": _CALL_COLUMNS,
    "archive_tournaments": _TOURNAMENT_COLUMNS,
    "archive_players": _PLAYER_COLUMNS,
    "archive_matches": _MATCH_COLUMNS,
    "dump_lines": _DUMP_LINE_COLUMNS,
    "season_matches": _MATCH_COLUMNS,
    # Ground-truth labels from officials. Held-out rows are excluded from training and used for model evaluation.
    "member_checks": dict(player_id=LONG, member_id=LONG, held_out=FLAG),
    "arbiter_rulings": dict(
        ruling_id=LONG,
        kind=TEXT,
        player_id=LONG,
        other_id=LONG,
        upheld=FLAG,
        held_out=FLAG,
    ),
    # Ledgers mapping each input row to the record it produced.
    "applied_requests": dict(request_id=LONG, id=LONG),
    "applied_registrations": dict(registration_id=LONG, id=LONG, tournament=LONG),
    "applied_reports": dict(report_id=LONG, id=LONG, tournament=LONG),
    "applied_uploads": dict(report_id=LONG, id=LONG, tournament=LONG),
    "archive_ids": dict(archive=TEXT, table_name=TEXT, archive_id=LONG, id=LONG),
    "accepted_reports": _REPORT_COLUMNS,
    "judged_lines": dict(line_id=LONG, file_name=TEXT, status=TEXT, report_id=LONG),
    # Lookup tables for streaming jobs.
    "known_tournaments": dict(id=LONG),
    "known_players": dict(id=LONG),
    "field_members": dict(tournament=LONG, id=LONG),
    "reporting_tournaments": dict(tournament=LONG),
    "stored_byes": dict(player_id=LONG, tournament=LONG, byes=LONG),
    "reports_by_time": dict(received_second=LONG, **_REPORT_COLUMNS),
    "delivered_reports": dict(report_id=LONG, file_name=TEXT),
    # Legacy table: no longer written, but older stores still list it.
    "opponent_links": dict(opponent=LONG, tournament=LONG, player_id=LONG),
    # Quarantine tables for rejected rows.
    "refused_requests": dict(_REQUEST_COLUMNS, reason=TEXT),
    "refused_registrations": dict(_REGISTRATION_COLUMNS, reason=TEXT),
    "refused_reports": dict(_REPORT_COLUMNS, reason=TEXT),
    "refused_uploads": dict(_RESULT_COLUMNS, line_id=LONG, file_name=TEXT, reason=TEXT),
    "refused_lines": dict(_UPLOAD_LINE_COLUMNS, reason=TEXT),
    "refused_calls": dict(_CALL_COLUMNS, reason=TEXT),
    "refused_archive_rows": dict(
        table_name=TEXT, **(_PLAYER_COLUMNS | _MATCH_COLUMNS), status=TEXT
    ),
    "refused_dump_lines": dict(_DUMP_LINE_COLUMNS, status=TEXT),
    # Published results.
    "standings": dict(
        tournament=LONG,
        player_id=LONG,
        player_name=TEXT,
        wins=LONG,
        total_matches=LONG,
        omw=LONG,
        byes=LONG,
    ),
    "boards": _BOARD_COLUMNS,
    "first_round_boards": _BOARD_COLUMNS,
    "live_boards": _BOARD_COLUMNS,
    "pairing_sheets": dict(tournament=LONG, tournament_name=TEXT) | _BOARD_COLUMNS,
    "skipped_tournaments": dict(tournament=LONG, total_players=LONG),
    "field_sizes": dict(
        tournament=LONG, new_players=LONG, total_players=LONG, needs_bye=FLAG
    ),
    "match_log": _MATCH_COLUMNS,
    "uploaded_reports": dict(line_id=LONG, file_name=TEXT, **_RESULT_COLUMNS),
    "upload_receipts": dict(
        file_name=TEXT,
        total_lines=LONG,
        blank_lines=LONG,
        malformed_lines=LONG,
        refused_lines=LONG,
        accepted_lines=LONG,
        accepted_reports=LONG,
    ),
    "hourly_results": dict(
        tournament=LONG,
        hour_start=TIME,
        decided=LONG,
        draws=LONG,
        byes=LONG,
        late_reports=LONG,
    ),
    "round_sessions": dict(
        tournament=LONG, first_at=TIME, last_at=TIME, reports=LONG, byes=LONG
    ),
    "double_reports": dict(
        report_id=LONG, tournament=LONG, first_report_id=LONG, conflicting=FLAG
    ),
    "bye_counts": dict(
        tournament=LONG,
        player_id=LONG,
        stored_byes=LONG,
        reported_byes=LONG,
        last_report_id=LONG,
    ),
    "bye_alerts": dict(
        tournament=LONG,
        player_id=LONG,
        stored_byes=LONG,
        reported_byes=LONG,
        last_report_id=LONG,
    ),
    "site_tournaments": dict(site_id=LONG, **_TOURNAMENT_COLUMNS),
    "site_players": dict(site_id=LONG, **_PLAYER_COLUMNS),
    "site_matches": dict(site_id=LONG, **_MATCH_COLUMNS),
}

SCHEMAS = {
    table: StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )
    for table, columns in _TABLE_COLUMNS.items()
}

# Tables derived from the record tables, which are invalidated when records are deleted.
DERIVED_TABLES = (
    *(
        "standings",
        "boards",
        "first_round_boards",
        "live_boards",
        "skipped_tournaments",
        "field_sizes",
    ),
    *("known_tournaments", "known_players", "field_members", "opponent_links"),
)

# Sort key for each table's files, so lookups avoid a full scan. Defaults to the first column, with two overrides.
SORT_COLUMNS = {
    table: schema.names[0] for table, schema in SCHEMAS.items()
} | dict.fromkeys(("standings", "bye_counts"), "player_id")
