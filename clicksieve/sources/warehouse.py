"""File-based warehouse for job tables, exports and models.

Tables are plain Parquet, named ``layer.table``. Each write stages data in a new folder and then publishes a commit
listing the table's current folders. Writes are therefore atomic, data files are never modified or deleted, and a read
needs only the latest commit. After each write the table's Spark catalog entry is updated to point at the current
folders, so SQL users and BI tools see the same rows.
"""

import logging
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicksieve.concurrency import map_concurrently
from clicksieve.sources import files
from clicksieve.sources.commits import (
    Commit,
    get_commit_path,
    get_latest_commit,
    publish,
)
from clicksieve.sources.scratch import make_unique_path

log = logging.getLogger(__name__)

# Tiered compaction merges this many versions at each level, which keeps the folder count of streaming tables low.
APPENDS_PER_MERGE = 32

_PARTITION_COLUMN = "part"
_PARTITION_PATH_PREFIX = f"/{_PARTITION_COLUMN}="
# Marks an empty version that preserves the table's schema even when no partition has rows.
_SCHEMA_ONLY_SUFFIX = "-schema"


def _parse_version(folder: str) -> str:
    return folder.partition(_PARTITION_PATH_PREFIX)[0]


def _parse_partition(folder: str) -> str | None:
    return folder.partition(_PARTITION_PATH_PREFIX)[2] or None


def _get_max_and_count(
    df: DataFrame, column: str, default: int | None
) -> tuple[int | None, int]:
    """Return the column's maximum (``default`` if there is none) and the row count in a single scan."""
    max_value, row_count = df.agg(F.max(column), F.count("*")).first()
    return default if max_value is None else max_value, row_count


@dataclass(frozen=True)
class Warehouse:
    """Manages job outputs under ``root``. Catalog databases are named ``prefix`` plus the layer.

    A write may carry a ``label`` such as "batch_17" as an idempotency key. The write is skipped if this matches the
    table's last label, so a replayed micro-batch does not create duplicates. A ``partition`` is a column expression
    such as the row's date; its values must be path-safe, non-null and low-cardinality, as they become folder names.
    """

    spark: SparkSession
    root: str
    prefix: str = ""

    @classmethod
    def fresh(cls, spark: SparkSession) -> "Warehouse":
        """Return an empty, isolated warehouse in the cluster's shared folder, for ad hoc runs."""
        return cls(
            spark, make_unique_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
        )

    def path(self, *parts: str) -> str:
        """Build a path under the warehouse root."""
        return "/".join([self.root.rstrip("/"), *parts])

    def catalog_name(self, table: str) -> str:
        """Return the Spark catalog name of a layer, table or view."""
        return f"{self.prefix}{table}"

    def tables(self) -> list[str]:
        """List the names of all stored tables."""
        commit_paths = files.find(self.spark, self.path(), get_commit_path("*/*", 1))
        return sorted(
            {".".join(commit_path.split("/")[:2]) for commit_path in commit_paths}
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, get_commit_path(self._folder(table), 1))

    def require(self, *tables: str) -> None:
        """Raise ``FileNotFoundError`` listing any of the tables that do not exist."""
        missing = [table for table in tables if not self.exists(table)]
        if missing:
            raise FileNotFoundError(f"missing in {self.root}: " + ", ".join(missing))

    def last_label(self, table: str) -> str | None:
        """Return the most recently committed label, if any."""
        return self._latest(table).label

    def last_id(self, table: str, id_column: str) -> int:
        """Return the table's maximum id, or 0. Scans the table only if the latest commit did not record it."""
        committed_id = self._latest(table).last_id
        return (
            _get_max_and_count(self.read(table), id_column, default=0)[0]
            if committed_id is None
            else committed_id
        )

    def read(self, table: str, partitions: Collection | None = None) -> DataFrame:
        """Read the table's latest snapshot, optionally pruned to the given partitions."""
        self.require(table)
        folders = self._latest(table).folders
        if partitions is not None:
            selected_partitions = {None, *map(str, partitions)}
            folders = [
                folder
                for folder in folders
                if _parse_partition(folder) in selected_partitions
            ]
        return self._read(table, folders)

    def read_all(self, *tables: str) -> list[DataFrame]:
        """Read the latest snapshot of each table, in the order given."""
        return [self.read(table) for table in tables]

    def create_layer(self, layer: str) -> None:
        """Create the layer's catalog database if it does not exist."""
        location = files.qualify_path(self.spark, self.path(layer)).replace("'", r"\'")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.catalog_name(layer)} LOCATION '{location}'"
        )

    def create_table(self, table: str, schema: StructType) -> None:
        """Create an empty table with the given schema if it does not exist."""
        if not self.exists(table):
            self._commit(table, Commit(), self._stage_schema(table, schema))

    def create_view(self, view: str, query: str) -> None:
        """Create or replace a named view, creating its layer if needed."""
        self.create_layer(view.split(".")[0])
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.catalog_name(view)} AS {query}")

    def register(self, table: str) -> None:
        """Point the table's catalog entry at its current folders. Needed after a write or in a new catalog."""
        table_path = files.qualify_path(self.spark, self._folder(table))
        folders = self._latest(table).folders
        pattern = folders[0] if len(folders) == 1 else "{" + ",".join(folders) + "}"
        self.create_view(table, f"SELECT * FROM parquet.`{table_path}/{pattern}`")

    def replace(self, table: str, df: DataFrame, label: str | None = None) -> None:
        """Overwrite the table with ``df``, which may be derived from the same table."""
        base = self._latest(table)
        if not label or label != base.label:
            self._commit(table, base, self._stage(table, df), label)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        map_concurrently(self.spark, tables.items(), lambda item: self.replace(*item))

    def append(
        self,
        table: str,
        df: DataFrame,
        label: str | None = None,
        partition: Column | None = None,
        id_column: str | None = None,
        count: bool = True,
    ) -> int | None:
        """Append ``df`` to the table. If ``count`` is set, return the number of rows in the written files.

        Pass ``id_column`` if the new ids are all greater than ``last_id``, so its next call can avoid a table scan.
        """
        base = self._latest(table)
        if label and label == base.label:
            return 0 if count else None
        existing_folders = (
            base.folders
            if partition is None
            else self._partitioned(table, base, df.schema)
        )
        new_folders = self._stage(table, df, partition)
        append_count = base.appends + 1
        last_id, row_count = None, 0
        if new_folders and id_column:
            last_id, row_count = _get_max_and_count(
                self._read(table, new_folders), id_column, base.last_id
            )
        elif new_folders and count:
            row_count = self._read(table, new_folders).count()
        self._commit(
            table,
            base,
            [*existing_folders, *new_folders],
            label,
            appends=append_count,
            last_id=last_id,
        )
        while append_count % APPENDS_PER_MERGE == 0:
            self.compact(table, newest=APPENDS_PER_MERGE)
            append_count //= APPENDS_PER_MERGE
        return row_count if count else None

    def replace_partitions(
        self,
        table: str,
        df: DataFrame,
        partition: Column,
        values: Collection = (),
        label: str | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df`` or listed in ``values``, leaving all others unchanged."""
        base = self._latest(table)
        if not label or label != base.label:
            existing_folders = self._partitioned(table, base, df.schema)
            new_folders = self._stage(table, df, partition)
            overwritten = {*map(str, values), *map(_parse_partition, new_folders)}
            retained_folders = [
                folder
                for folder in existing_folders
                if _parse_partition(folder) not in overwritten
            ]
            self._commit(table, base, [*retained_folders, *new_folders], label)

    def compact(self, table: str, newest: int = 0) -> None:
        """Compact the table's ``newest`` versions (all by default) into one, preserving the partitioning."""
        self.require(table)
        base = self._latest(table)
        versions = sorted(
            {
                _parse_version(folder)
                for folder in base.folders
                if not folder.endswith(_SCHEMA_ONLY_SUFFIX)
            }
        )[-newest:]
        if len(versions) < 2:
            return
        source_folders = [
            folder for folder in base.folders if _parse_version(folder) in versions
        ]
        retained_folders = [
            folder for folder in base.folders if _parse_version(folder) not in versions
        ]
        partition = F.regexp_extract(
            "_metadata.file_path", f"{_PARTITION_PATH_PREFIX}([^/]+)/[^/]+$", 1
        )
        new_folders = self._stage(
            table,
            self._read(table, source_folders),
            partition if all(map(_parse_partition, source_folders)) else None,
        )
        self._commit(
            table,
            base,
            [*retained_folders, *new_folders],
            appends=base.appends if newest else 0,
            last_id=base.last_id,
        )

    def superseded_folders(self, table: str) -> list[str]:
        """List the version folders that the latest commit does not reference, for the retention job to delete.

        Versions newer than the latest commit are excluded, as they may be writes in progress.
        """
        latest_commit = self._latest(table)
        active_versions = set(map(_parse_version, latest_commit.folders))
        return [
            f"{self._folder(table)}/{version}"
            for version in files.find(self.spark, self._folder(table), "[0-9]*-*")
            if int(version.split("-")[0]) <= latest_commit.number
            and version not in active_versions
        ]

    def _folder(self, table: str) -> str:
        return self.path(*table.split("."))

    def _latest(self, table: str) -> Commit:
        return get_latest_commit(self.spark, self._folder(table))

    def _read(self, table: str, folders: Sequence[str]) -> DataFrame:
        return self.spark.read.parquet(
            *(f"{self._folder(table)}/{folder}" for folder in folders)
        )

    def _partitioned(
        self, table: str, base: Commit, schema: StructType
    ) -> Sequence[str]:
        """Validate and return the base folders for a partitioned write, staging the schema if there are none."""
        if not all(
            _parse_partition(folder) or folder.endswith(_SCHEMA_ONLY_SUFFIX)
            for folder in base.folders
        ):
            raise ValueError(f"table {table} was written without partitions")
        return base.folders or self._stage_schema(table, schema)

    def _stage_schema(self, table: str, schema: StructType) -> list[str]:
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return self._stage(
            table, self.spark.range(0).select(*columns), suffix=_SCHEMA_ONLY_SUFFIX
        )

    def _stage(
        self,
        table: str,
        df: DataFrame,
        partition: Column | None = None,
        suffix: str = "",
    ) -> list[str]:
        """Write a new, uncommitted version and return its folders."""
        version = f"{self._latest(table).number + 1:08d}-{uuid.uuid4().hex[:8]}{suffix}"
        path = f"{self._folder(table)}/{version}"
        if partition is None:
            df.write.parquet(path)
            return [version]
        # Rebalancing coalesces a small partition into one file and splits a large one across many tasks.
        df.withColumn(_PARTITION_COLUMN, partition).hint(
            "rebalance", _PARTITION_COLUMN
        ).write.partitionBy(_PARTITION_COLUMN).parquet(path)
        return [
            f"{version}/{name}"
            for name in files.find(self.spark, path, f"{_PARTITION_COLUMN}=*")
        ]

    def _commit(
        self,
        table: str,
        base: Commit,
        folders: Sequence[str],
        label: str | None = None,
        **metadata: int | None,
    ) -> None:
        publish(
            self.spark,
            self._folder(table),
            Commit(base.number + 1, tuple(folders), label or base.label, **metadata),
        )
        log.info("wrote version %d of %s", base.number + 1, table)
        self.register(table)
