"""Import external records from unvalidated archives and other sites' call logs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wallchart.errors import StoreError
from wallchart.operators.integrity import (
    REFERENCES,
    Records,
    loadable,
    stack_tables,
    triage,
)
from wallchart.operators.replay import build_final_records, replay
from wallchart.plans.transactions import transact
from wallchart.runtime.scratch import materialize
from wallchart.runtime.skew import number_rows
from wallchart.schemas import ARCHIVE_TABLES, RECORD_TABLES
from wallchart.sources.store import Store


def _validate_and_quarantine(store: Store, archive: Records, label: str) -> Records:
    """Quarantine the archive's invalid rows, mark the archive as imported, and return its valid rows."""
    validated = triage(archive)
    store.append(
        "refused_archive_rows",
        stack_tables(validated, ARCHIVE_TABLES).where("status != 'loaded'"),
    )
    store.notes["archives"] = [*store.notes.get("archives", []), label]
    return {name: loadable(df) for name, df in validated.items()}


def populate_store(store: Store, records: Records) -> None:
    """Overwrite the record tables with valid rows, preserving ids and resuming each id sequence after its maximum."""
    for name, df in records.items():
        stored = store.replace(name, df)
        store.save_last_id(name, stored.agg(F.max("id")).first()[0] or 0)


def restore_archive(store: Store, archive: Records, label: str) -> None:
    """Load an archive's valid rows into an empty store, preserving ids. Skips an already imported ``label``."""
    if label in store.notes.get("archives", []):
        return
    if not store.is_unused():
        raise StoreError(
            f"The store at {store.root} is in use; merge the archive into it or restore elsewhere."
        )
    populate_store(store, _validate_and_quarantine(store, archive, label))
    store.commit()


def merge_archive(store: Store, archive: Records, label: str) -> None:
    """Append an archive's valid rows with new ids and remapped foreign keys. Skips an already imported ``label``.

    The ``archive_ids`` table maps each archive id to its new id.
    """
    transact(store, lambda store: _stage_merge(store, archive, label))


def _stage_merge(store: Store, archive: Records, label: str) -> None:
    if label in store.notes.get("archives", []):
        return
    valid_records = _validate_and_quarantine(store, archive, label)
    id_maps: Records = {}
    for name in RECORD_TABLES:
        df = valid_records[name].withColumnRenamed("id", "archive_id")
        for parent, foreign_keys in REFERENCES[name].items():
            for column in foreign_keys:
                df = df.join(id_maps[parent].toDF(column, "new_id"), column, "left")
                df = df.drop(column).withColumnRenamed("new_id", column)
        numbered, last_id = number_rows(
            df, ["archive_id"], "id", after=store.last_id(name)
        )
        store.save_last_id(name, last_id)
        store.append(
            name,
            numbered.withColumns({"archive": lit(label), "table_name": lit(name)}),
            "archive_ids",
        )
        id_maps[name] = numbered.select("archive_id", "id")


def rebuild_sites(store: Store, call_log: DataFrame) -> None:
    """Replay the call log, writing each site's final state to ``site_*`` and rejected calls to ``refused_calls``."""
    replayed = materialize(replay(call_log))
    for name, df in zip(
        ("site_tournaments", "site_players", "site_matches"),
        build_final_records(replayed),
    ):
        store.replace(name, df)
    store.replace("refused_calls", replayed.where("reason IS NOT NULL"))
    store.commit()
