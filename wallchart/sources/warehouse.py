"""Warehouse: a read-optimized snapshot of the record tables.

    <root>/tournaments
    <root>/players                 bucketed by tournament and id, so standings can join them without a shuffle
    <root>/match_records/era=<n>   partitioned by tournament id range, so reads list only the partitions they need
    <root>/layout.json             written last

All files are sorted by tournament and id. Bloom filters support looking up players by id alone.
"""

import hashlib
import json
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import shiftright

from wallchart.errors import StoreError
from wallchart.runtime import files
from wallchart.runtime.pruning import Ranges, in_ranges
from wallchart.runtime.session import get_shuffle_partitions, run_concurrently
from wallchart.schemas import RECORD_TABLES, SCHEMAS

MATCHES_PER_ERA = 20_000_000


def get_lookup_write_options(name: str) -> dict[str, str]:
    """Return Parquet options for selective reads: small pages for data skipping, and Bloom filters on player ids."""
    options = {"parquet.page.row.count.limit": "2048"}
    if name == "players":
        options |= {
            "parquet.bloom.filter.enabled#id": "true",
            "parquet.bloom.filter.adaptive.enabled": "true",
        }
        # Keep row groups small: a Bloom filter can only skip a whole row group, and is capped at one megabyte.
        options["parquet.block.size"] = str(16 << 20)
    return options


def _catalog_name(root: str, num_buckets: int) -> str:
    return f"wallchart_players_{hashlib.sha256(root.encode()).hexdigest()[:16]}_{num_buckets}"


class Warehouse(dict[str, list[str]]):
    """A mapping from table name to folders, usable in place of a data folder, with layout-aware readers."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        if not self.exists(spark, root):
            raise StoreError(f"There is no warehouse at {root}.")
        self.root = files.to_absolute_path(spark, root)
        layout = json.loads(files.read_text(spark, f"{self.root}/layout.json"))
        self.buckets = layout["buckets"]
        self._era_bits = layout["era_bits"]
        self._eras = layout["eras"]
        super().__init__(
            {name: [f"{self.root}/{name}"] for name in ("tournaments", "players")}
        )
        self["match_records"] = [
            f"{self.root}/match_records/era={era}" for era in self._eras
        ]

    @staticmethod
    def exists(spark: SparkSession, root: str) -> bool:
        """Return whether a fully written warehouse exists at ``root``."""
        return files.exists(spark, f"{root}/layout.json")

    @classmethod
    def write(
        cls,
        records: dict[str, DataFrame],
        root: str,
        num_buckets: int = 0,
        matches_per_era: int = MATCHES_PER_ERA,
    ) -> Self:
        """Write the records to the new folder ``root``. Era partitions average at least ``matches_per_era`` rows.

        Bucketing avoids shuffling players in sessions with at most ``num_buckets`` shuffle partitions. It defaults to
        the current session's shuffle partition count.
        """
        tournaments, players, matches = (records[name] for name in RECORD_TABLES)
        spark = players.sparkSession
        root, num_buckets = files.to_absolute_path(
            spark, root
        ), num_buckets or get_shuffle_partitions(spark)
        if files.exists(spark, root):
            raise StoreError(
                f"There is something at {root} already; write the warehouse into a new folder."
            )
        match_count, min_tournament, max_tournament = matches.selectExpr(
            "count(*)", "min(tournament)", "max(tournament)"
        ).first()
        era_bits = (
            min(
                (
                    (max_tournament - min_tournament) * matches_per_era // match_count
                ).bit_length(),
                63,
            )
            if match_count
            else 0
        )

        player_writer = players.repartition(
            num_buckets, "tournament", "id"
        ).write.options(**get_lookup_write_options("players"))
        player_writer = player_writer.bucketBy(num_buckets, "tournament", "id").sortBy(
            "tournament", "id"
        )
        # Range boundaries can fall within a tournament, so a very large one is written by multiple tasks.
        match_writer = matches.withColumn(
            "era", shiftright("tournament", era_bits)
        ).repartitionByRange("tournament", "id")
        match_writer = match_writer.sortWithinPartitions(
            "era", "tournament", "id"
        ).write.options(**get_lookup_write_options("match_records"))
        run_concurrently(
            spark,
            lambda: tournaments.orderBy("id").write.parquet(f"{root}/tournaments"),
            lambda: player_writer.saveAsTable(
                _catalog_name(root, num_buckets), "parquet", path=f"{root}/players"
            ),
            lambda: match_writer.parquet(f"{root}/match_records", partitionBy="era"),
        )
        folders = files.list_folder(spark, f"{root}/match_records")
        eras = sorted(
            int(name.removeprefix("era="))
            for name in folders
            if name.startswith("era=")
        )
        files.create_text(
            spark,
            f"{root}/layout.json",
            json.dumps(dict(buckets=num_buckets, era_bits=era_bits, eras=eras)),
        )
        return cls(spark, root)

    def players(self, spark: SparkSession) -> DataFrame:
        """Read players as a bucketed table. It is registered in the catalog, Spark's only source of bucket metadata."""
        name = _catalog_name(self.root, self.buckets)
        location = json.dumps(f"{self.root}/players", ensure_ascii=False)
        spark.sql(
            f"""
            CREATE TABLE IF NOT EXISTS {name} ({SCHEMAS["players"].toDDL()}) USING parquet
            CLUSTERED BY (tournament, id) SORTED BY (tournament, id) INTO {self.buckets} BUCKETS LOCATION {location}"""
        )
        return spark.table(name)

    def matches_in(self, spark: SparkSession, tournament_ranges: Ranges) -> DataFrame:
        """Read the matches in the given tournament id ranges, scanning only the overlapping partitions."""
        era_ranges = [
            (low >> self._era_bits, high >> self._era_bits)
            for low, high in tournament_ranges
        ]
        partitions = zip(self._eras, self["match_records"])
        partition_paths = [
            folder
            for era, folder in partitions
            if any(low <= era <= high for low, high in era_ranges)
        ]
        return (
            spark.read.schema(SCHEMAS["match_records"])
            .parquet(*partition_paths)
            .where(in_ranges("tournament", tournament_ranges))
        )
