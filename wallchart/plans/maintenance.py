"""Create, clear, compact and inspect a store."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, count, isnull, lit, xxhash64

from wallchart.errors import PlayersInUseError, StoreError
from wallchart.operators.tournaments import require_tournament
from wallchart.plans.ingest import register_players
from wallchart.plans.transactions import transact
from wallchart.plans.views import StoreViews, register_store_views
from wallchart.runtime.session import get_shuffle_partitions
from wallchart.schemas import RECORD_TABLES, SCHEMAS, SORT_COLUMNS
from wallchart.sources.store import Store
from wallchart.sources.warehouse import get_lookup_write_options

# Compaction writes one file per shuffle partition, subject to these bounds on the average rows per file.
_FEWEST_ROWS_PER_FILE = 100_000
_MOST_ROWS_PER_FILE = 10_000_000


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, row_count`` for each table."""
    counts = [df.select(lit(name), count("*")) for name, df in tables.items()]
    return reduce(DataFrame.union, counts).toDF("table_name", "row_count")


def reset_store(store: Store) -> StoreViews:
    """Create or reset the store with three empty record tables, the standings view, and ids starting at 1."""

    def reset_tables(store: Store) -> None:
        store.forget_everything()
        for name in RECORD_TABLES:
            store.clear(name)

    transact(store, reset_tables, reads=SCHEMAS)
    return register_store_views(store)


def delete_matches(store: Store) -> None:
    """Delete the matches of all tournaments and the outputs derived from them. Ids are not reused."""
    transact(store, lambda store: store.clear("match_records"))


def referenced_players(store: Store) -> DataFrame:
    """Return the players referenced by a stored match as a participant or winner."""
    referenced_ids = store.table("match_records").selectExpr(
        "stack(3, player1, player2, nullif(winner, player1)) AS id"
    )
    return store.table("players").join(referenced_ids.distinct(), "id", "left_semi")


def _clear_players(store: Store) -> None:
    if not referenced_players(store).isEmpty():
        raise PlayersInUseError()
    store.clear("players")


def delete_players(store: Store) -> None:
    """Delete all players and their derived outputs. Fails if a match references any of them. Ids are not reused."""
    transact(store, _clear_players)


def start_season(store: Store, season: str, registrations: DataFrame) -> Store:
    """Clear all matches and players, register the new players, and return the updated store.

    The ``season`` label is committed with the player deletion, so a rerun does not delete the new players.
    """

    def clear_for_season(store: Store) -> None:
        store.notes["seasons"] = [*store.notes.get("seasons", []), season]
        _clear_players(store)

    require_tournament(store.table("tournaments"))
    if season not in store.notes.get("seasons", []):
        delete_matches(store)
        transact(store, clear_for_season)
    reopened = Store.open(store.spark, store.root)
    register_players(reopened, registrations)
    return reopened


def _checksum(df: DataFrame) -> tuple:
    """Return an order-independent checksum: the row count and the sum of the row hashes."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38, 0)"))).first())


def _rewrite_tables(store: Store) -> None:
    for name, folders in list(store.folders.items()):
        if name in RECORD_TABLES or len(folders) > 1 or name in store.revisions:
            df = store.table(name)
            row_count, _ = expected_checksum = _checksum(df)
            candidate_columns = (
                ("tournament", "id")
                if name in RECORD_TABLES
                else (SORT_COLUMNS[name], *df.columns)
            )
            sort_columns = [
                column for column in candidate_columns if column in df.columns
            ]
            n_files = max(
                get_shuffle_partitions(store.spark), row_count // _MOST_ROWS_PER_FILE
            )
            partitioned = df.repartitionByRange(
                min(n_files, 1 + row_count // _FEWEST_ROWS_PER_FILE), *sort_columns
            )
            if (
                _checksum(
                    store.rearrange(
                        name,
                        partitioned.sortWithinPartitions(*sort_columns),
                        **get_lookup_write_options(name),
                    )
                )
                != expected_checksum
            ):
                raise StoreError(
                    f"The rewritten {name} differ from the stored ones; nothing was changed."
                )


def compact(store: Store) -> None:
    """Compact the record tables into a few files sorted by tournament and id, and consolidate other fragmented tables.

    The new files are committed atomically, and only if their checksums match the original data.
    """
    transact(store, _rewrite_tables)


def get_record_positions(store: Store) -> DataFrame:
    """Return every record with its ``table_name``, ``file_no`` and ``row_no`` within that file."""
    tables = []
    for name, df in store.records().items():
        position_columns = [lit(None).cast("long")] * 2
        if file_names := sorted(path.rpartition("/")[2] for path in df.inputFiles()):
            file_no = array_position(lit(file_names), col("_metadata.file_name"))
            position_columns = [file_no, col("_metadata.row_index") + 1]
        tables.append(
            df.select(lit(name), "*", *position_columns).toDF(
                "table_name", *df.columns, "file_no", "row_no"
            )
        )
    combined = reduce(
        lambda acc, table: acc.unionByName(table, allowMissingColumns=True), tables
    )
    return combined.select(
        *combined.drop("file_no", "row_no").columns, "file_no", "row_no"
    )
