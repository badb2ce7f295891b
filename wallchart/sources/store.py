"""Versioned table store: immutable Parquet folders, plus numbered manifests that list the folders of each table.

    <root>/tables/<table>/<random name>/part-*.parquet
    <root>/manifests/<version>.json

A job writes new folders and then a single new manifest, so its changes (rows, quarantine, ledger and id counters)
become visible atomically, and a job that stops early leaves only unreferenced folders.
Concurrency is optimistic: if two jobs start from the same version, only the first can commit.

Small folders are compacted in tiers: eight writes become one folder, eight of those become one again, and so on. Each
row is therefore rewritten only a few times, and no single write has to rewrite the whole table.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence
from copy import copy, deepcopy
from functools import reduce
from itertools import accumulate
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from wallchart.errors import ConcurrentWriteError, StoreError
from wallchart.runtime import files
from wallchart.runtime.pruning import near
from wallchart.runtime.skew import join_lookup
from wallchart.schemas import DERIVED_TABLES, LONG, RECORD_TABLES, SCHEMAS, SORT_COLUMNS
from wallchart.sources.tables import read_table

FOLDERS_PER_TIER = 8
# Callbacks invoked with the store after each commit made by this application.
COMMIT_LISTENERS: set[Callable[[Store], None]] = set()

# A table's [first folder, write count]. A list because JSON has no tuples.
TableOffset = list


class Store:
    """One version of a store, plus any uncommitted changes made through this handle.

    ``folders`` lists each table's base folders and ``revisions`` the upserts applied on top of them. ``notes`` holds
    small job metadata saved with a commit, such as the source table offsets that a derived table was computed from.
    """

    def __init__(
        self, spark: SparkSession, root: str, version: int | None = None
    ) -> None:
        """Open a version of the store at ``root``, by default the latest. If none exists, every table is empty."""
        self.spark = spark
        self.root = files.to_absolute_path(spark, root)
        self.reopen(version)

    def reopen(self, version: int | None = None) -> None:
        """Discard uncommitted changes and load a version, by default the latest."""
        self.version = self._newest_version() if version is None else version
        manifest = (
            json.loads(files.read_text(self.spark, self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self.folders: dict[str, list[str]] = manifest.get("folders", {})
        self.revisions: dict[str, list[dict]] = manifest.get("revisions", {})
        self._last_ids: dict[str, int] = manifest.get("last_ids", {})
        self.notes: dict = manifest.get("notes", {})

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Store:
        """Open an existing store, raising ``StoreError`` if there is none."""
        store = cls(spark, root)
        if not store.version:
            raise StoreError(f"There is no store at {root}.")
        return store

    @classmethod
    def adopt(
        cls, spark: SparkSession, root: str, paths: Mapping[str, Sequence[str]]
    ) -> Store:
        """Create a store whose record tables reference existing Parquet files in place."""
        store = cls(spark, root)
        if store.version:
            raise StoreError(f"There is a store at {root} already.")
        if missing := [
            path
            for parts in paths.values()
            for path in parts
            if not files.exists(spark, path)
        ]:
            raise StoreError(f"There is no table at {', '.join(missing)}.")
        store.folders = {
            name: [files.to_absolute_path(spark, path) for path in parts]
            for name, parts in paths.items()
            if parts
        }
        store.commit()
        return store

    def listings(self) -> tuple[dict, ...]:
        """Return the manifest sections that a commit writes, each keyed by table or note name."""
        return self.folders, self.revisions, self._last_ids, self.notes

    def is_outdated(self) -> bool:
        """Return whether a later version has been committed."""
        return files.exists(self.spark, self._manifest_path(self.version + 1))

    def frozen(self) -> Store:
        """Return a snapshot of the current state that is unaffected by later changes through this handle."""
        snapshot = copy(self)
        # Shallow-copy each section atomically first, since a job on another thread may be adding a table to it.
        snapshot.folders, snapshot.revisions, snapshot._last_ids, snapshot.notes = (
            deepcopy(list(map(dict.copy, self.listings())))
        )
        return snapshot

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/manifests/{version:012d}.json"

    def _newest_version(self) -> int:
        """Find the latest version by exponential search. Versions are consecutive, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _locate(self, folders: Sequence[str]) -> list[str]:
        return [
            f"{self.root}/{folder}" if folder.startswith("tables/") else folder
            for folder in folders
        ]

    def paths(self, name: str) -> list[str]:
        """Return the absolute folder paths of an append-only table."""
        return self._locate(self.folders.get(name, []))

    def _read(self, name: str, folders: Sequence[str]) -> DataFrame:
        return read_table(self.spark, name, *self._locate(folders))

    def _write(
        self, name: str, rows: DataFrame, write_count: int = 1, **options: str
    ) -> str:
        folder = f"tables/{name}/{uuid4().hex}-{write_count}"
        rows.write.options(**options).parquet(f"{self.root}/{folder}")
        return folder

    def _revised(
        self,
        name: str,
        base_folders: Sequence[str],
        revisions: list[dict],
        predicate: Column | None = None,
    ) -> DataFrame:
        def read_filtered(folders: Sequence[str]) -> DataFrame:
            rows = self._read(name, folders)
            return rows if predicate is None else rows.where(predicate)

        def read_revisions(part: str) -> list[DataFrame]:
            return [
                read_filtered([revision[part]]).withColumn("_in", lit(n))
                for n, revision in enumerate(revisions, 1)
            ]

        if not revisions:
            return read_filtered(base_folders)
        key = revisions[0]["key"]
        latest_by_key = (
            reduce(DataFrame.union, read_revisions("keys"))
            .groupBy(*key)
            .agg(F.max("_in").alias("_latest"))
        )
        parts = [
            read_filtered(base_folders).withColumn("_in", lit(0)),
            *read_revisions("rows"),
        ]
        # Rows from the last upsert cannot have been superseded, so they can skip the join and its shuffle.
        last_upsert = (
            [parts.pop().dropna(subset=key)]
            if revisions[-1]["keys"] == revisions[-1]["rows"]
            else []
        )
        current_rows = join_lookup(
            reduce(DataFrame.union, parts), latest_by_key, key, "left"
        ).where("_in = coalesce(_latest, 0)")
        return reduce(
            DataFrame.union,
            [
                rows.select(*SCHEMAS[name].names)
                for rows in (current_rows, *last_upsert)
            ],
        )

    def table(self, name: str) -> DataFrame:
        """Read a snapshot of a table. Later writes do not affect the result."""
        return self._revised(
            name, self.folders.get(name, []), self.revisions.get(name, [])
        )

    def rows_near(self, name: str, values: DataFrame, margin: int = 0) -> DataFrame:
        """Read a pruned table: a superset of the rows whose sort column is within ``margin`` of any of ``values``."""
        if name not in self.folders:
            return self.table(name)
        predicate = near(SORT_COLUMNS[name], values, margin)
        return self._revised(
            name, self.folders[name], self.revisions.get(name, []), predicate
        )

    def records(self) -> dict[str, DataFrame]:
        """Return the tournaments, players and matches, keyed by table name."""
        return {name: self.table(name) for name in RECORD_TABLES}

    def as_source(self) -> dict[str, list[str]]:
        """Return the current paths of the record tables, which queries accept in place of a data folder."""
        return {name: self.paths(name) for name in RECORD_TABLES}

    def mark(self, name: str) -> TableOffset:
        """Return a table's current offset, for incremental reads with :meth:`added_since`."""
        folders = self.folders.get(name, [])
        return [folders[0] if folders else None, sum(map(_get_write_count, folders))]

    def record_marks(self) -> dict[str, TableOffset]:
        """Return the current offset of each record table."""
        return {name: self.mark(name) for name in RECORD_TABLES}

    def has_grown_from(self, marks: Mapping[str, TableOffset]) -> bool:
        """Return whether every table in ``marks`` is unchanged or has only been appended to since its offset."""

        def is_offset_valid(name: str) -> bool:
            match marks[name]:
                case [first_folder, int(write_count)]:
                    return not write_count or self.folders.get(name, [])[:1] == [
                        first_folder
                    ]
            return False

        return all(map(is_offset_valid, marks))

    def _with_write_numbers(self, name: str, folders: Sequence[str]) -> DataFrame:
        """Read folders with a ``_write`` column: each row's write number in compacted folders, null elsewhere."""
        if not folders:
            return self._read(name, []).withColumn("_write", lit(None).cast(LONG))
        schema = StructType(list(SCHEMAS[name])).add("_write", LONG)
        return self.spark.read.schema(schema).parquet(*self._locate(folders))

    def added_since(self, name: str, offset: TableOffset) -> DataFrame | None:
        """Return the rows appended after ``offset``, or None if it is invalid, for example after an overwrite."""
        if not self.has_grown_from({name: offset}):
            return None
        folders, (_, write_count) = self.folders.get(name, []), offset
        later_folders = [
            folder
            for folder, last_write in zip(
                folders, accumulate(map(_get_write_count, folders))
            )
            if last_write > write_count
        ]
        return (
            self._with_write_numbers(name, later_folders)
            .where(f"(_write > {write_count}) IS NOT FALSE")
            .drop("_write")
        )

    def as_of(self, name: str, offset: TableOffset) -> DataFrame:
        """Return the rows written up to ``offset``, the complement of :meth:`added_since`."""
        folders, (_, write_count) = self.folders.get(name, []), offset
        prior_write_counts = accumulate(map(_get_write_count, folders), initial=0)
        earlier_folders = [
            folder
            for folder, count in zip(folders, prior_write_counts)
            if count < write_count
        ]
        return (
            self._with_write_numbers(name, earlier_folders)
            .where(f"(_write > {write_count}) IS NOT TRUE")
            .drop("_write")
        )

    def append(
        self, name: str, rows: DataFrame, ledger: str | None = None
    ) -> DataFrame:
        """Append rows and return them as stored. A ``ledger`` table reads its own columns from the same files."""
        names = [name, ledger] if ledger else [name]
        folder = self._write(name, _sort_for_write(name, _cast_to_schema(rows, *names)))
        for table in names:
            self.folders[table] = [*self.folders.get(table, []), folder]
        return self._read(name, [folder])

    def append_for_lookup(self, name: str, rows: DataFrame) -> DataFrame:
        """Like :meth:`append`, but range-partition multi-file input, for tables that serve small-batch lookups."""
        return self.append(
            name,
            (
                rows.repartitionByRange(*_get_sort_columns(name))
                if len(rows.inputFiles()) > 1
                else rows
            ),
        )

    def rearrange(self, name: str, rows: DataFrame, **options: str) -> DataFrame:
        """Rewrite a table from ``rows``, preserving their partitioning and order, and return them as stored."""
        self.folders[name] = [self._write(name, rows, **options)]
        self.revisions.pop(name, None)
        return self.table(name)

    def replace(self, name: str, rows: DataFrame, ranged: bool = False) -> DataFrame:
        """Overwrite a table and return its rows as stored. Overwriting a record table drops all derived tables.

        ``ranged`` range-partitions the files. That costs a shuffle, but pays off if small batches will read the table.
        """
        if name in RECORD_TABLES and name in self.folders:
            self.save_last_id(name, self.last_id(name))
            for derived_table in DERIVED_TABLES:
                self.withdraw(derived_table)
        return self.rearrange(
            name, _sort_for_write(name, _cast_to_schema(rows, name), ranged)
        )

    def clear(self, name: str) -> None:
        """Truncate a table, leaving it empty but readable."""
        self.replace(name, read_table(self.spark, name))

    def withdraw(self, name: str) -> None:
        """Drop a table from the manifest, along with the note of the same name."""
        for section in (self.folders, self.revisions, self.notes):
            section.pop(name, None)

    def forget_everything(self) -> None:
        """Drop every table and note and reset the id counters. Earlier versions and their files are unaffected."""
        self.folders, self.revisions, self._last_ids, self.notes = {}, {}, {}, {}

    def merge(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``rows`` by ``key``, writing only the changes.

        ``keys`` lists every key to replace; those with no new rows are deleted. Returns the new rows as stored.
        """
        if name not in self.folders:
            return self.replace(name, rows, ranged=True)
        self.revisions[name] = [
            *self.revisions.get(name, []),
            self._revision(name, rows, key, keys),
        ]
        return self._read(name, [self.revisions[name][-1]["rows"]])

    def _revision(
        self,
        name: str,
        rows: DataFrame,
        key: Sequence[str],
        keys: DataFrame | None,
        write_count: int = 1,
    ) -> dict:
        folder = self._write(
            name,
            _sort_for_write(name, _cast_to_schema(rows, name), ranged=write_count > 1),
            write_count,
        )
        keys_folder = (
            folder
            if keys is None
            else self._write(name, keys.select(*key).sortWithinPartitions(*key))
        )
        return {"key": list(key), "rows": folder, "keys": keys_folder}

    def gather(self) -> None:
        """Compact every full tier. Revisions are merged into the base table once they reach half its size."""
        for name in list(self.folders):
            while _tier_is_full(self.folders[name][1:]):
                self._gather_appends(name)
            while _tier_is_full(
                [revision["rows"] for revision in self.revisions.get(name, [])]
            ):
                self._gather_revisions(name)

    def _gather_appends(self, name: str) -> None:
        folders = self.folders[name]
        tier = list(zip(folders, accumulate(map(_get_write_count, folders))))[
            -FOLDERS_PER_TIER:
        ]
        rows = reduce(
            DataFrame.union,
            [
                self._with_write_numbers(name, [f]).fillna(last_write, "_write")
                for f, last_write in tier
            ],
        )
        compacted_folder = self._write(
            name,
            _sort_for_write(name, rows, ranged=True),
            FOLDERS_PER_TIER * _get_write_count(folders[-1]),
        )
        self.folders[name] = [*folders[:-FOLDERS_PER_TIER], compacted_folder]

    def _gather_revisions(self, name: str) -> None:
        revisions = self.revisions[name]
        revision_bytes = files.total_size(
            self.spark, self._locate([revision["rows"] for revision in revisions])
        )
        if 2 * revision_bytes >= files.total_size(self.spark, self.paths(name)):
            self.replace(name, self.table(name), ranged=True)
            return
        tier = revisions[-FOLDERS_PER_TIER:]
        key = revisions[0]["key"]
        keys = (
            self._read(name, [revision["keys"] for revision in tier])
            .select(*key)
            .distinct()
        )
        write_count = FOLDERS_PER_TIER * _get_write_count(tier[0]["rows"])
        compacted_revision = self._revision(
            name, self._revised(name, [], tier), key, keys, write_count
        )
        self.revisions[name] = [*revisions[:-FOLDERS_PER_TIER], compacted_revision]

    def last_id(self, name: str) -> int:
        """Return the last id issued for a record table. Without a saved counter, this is its maximum id, or 0."""
        if name in self._last_ids or name not in self.folders:
            return self._last_ids.get(name, 0)
        max_id_row = self.table(name).select("id").orderBy(desc("id")).first()
        return max_id_row.id if max_id_row else 0

    def save_last_id(self, name: str, last_id: int) -> None:
        """Set a table's id counter, which persists even if the table's rows are deleted."""
        self._last_ids[name] = last_id

    def is_unused(self) -> bool:
        """Return whether no record has been written since the store was created or reset."""
        return not any(map(self.last_id, RECORD_TABLES))

    def commit(self) -> None:
        """Atomically publish all changes made since the last commit."""
        manifest = dict(
            folders=self.folders,
            revisions=self.revisions,
            last_ids=self._last_ids,
            notes=self.notes,
        )
        try:
            files.create_text(
                self.spark,
                self._manifest_path(self.version + 1),
                json.dumps(manifest, indent=1),
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"Another job has changed {self.root}; run this one again."
            ) from None
        self.version += 1
        for listener in list(COMMIT_LISTENERS):
            listener(self)


def _cast_to_schema(rows: DataFrame, *names: str) -> DataFrame:
    column_types = {
        field.name: field.dataType.simpleString()
        for name in names
        for field in SCHEMAS[name]
    }
    return rows.selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in column_types.items()
        ]
    )


def _get_sort_columns(name: str) -> list[str]:
    """Return the sort column followed by all columns, so that range partitioning can split a skewed value."""
    return [SORT_COLUMNS[name], *SCHEMAS[name].names]


def _sort_for_write(name: str, rows: DataFrame, ranged: bool = False) -> DataFrame:
    return (
        rows.orderBy(*_get_sort_columns(name))
        if ranged
        else rows.sortWithinPartitions(SORT_COLUMNS[name])
    )


def _get_write_count(folder: str) -> int:
    """Return the number of writes in a folder. Store-managed folders encode it as a name suffix."""
    return int(folder.partition("-")[2] or 1) if folder.startswith("tables/") else 1


def _tier_is_full(folders: list[str]) -> bool:
    return (
        len(folders) >= FOLDERS_PER_TIER
        and len(set(map(_get_write_count, folders[-FOLDERS_PER_TIER:]))) == 1
    )
