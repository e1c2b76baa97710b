"""A versioned store of Parquet tables with atomic multi-table commits.

Each write goes to a new directory and is committed by a numbered JSON manifest that lists every
table's directories. Readers use the latest manifest, so a failed job leaves the previous version
intact. Files are never overwritten or deleted, and earlier versions remain readable.

Daily tables are partitioned by month. Date filters can then skip other months' files using Parquet
statistics, and compaction rewrites only the affected partitions.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import reduce
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, rank, substring
from pyspark.sql.types import StructType

from daytally.errors import StoreError
from daytally.session import run_jobs_concurrently
from daytally.sources import files

SCHEMA_VERSION = 2
DELETED_COLUMN = "deleted"

# Compact a table once it exceeds either limit, to bound read amplification.
MAX_CHANGE_SETS = 16
MAX_PARTS = 256

_DATE_COLUMN = "log_date"
_MONTH_COLUMN = "log_month"
_UNDATED_PARTITION = "undated"


@dataclass(frozen=True)
class OverwritePartitioned:
    """Overwrite a table, partitioning the rows by the month of ``log_date``."""

    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append rows to a table."""

    rows: DataFrame


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by key. Only the changed rows are written (merge-on-read).

    A row whose optional ``deleted`` column is true is a tombstone that deletes its key.
    """

    rows: DataFrame
    key: Sequence[str]


@dataclass(frozen=True)
class LinkFiles:
    """Register existing Parquet files as a table without copying or modifying them."""

    path: str
    schema: str


TableChange = DataFrame | OverwritePartitioned | Append | Upsert | LinkFiles


@dataclass(frozen=True)
class _ManifestEntry:
    """Table metadata: month partitions, unpartitioned parts and change sets (oldest first)."""

    schema: dict[str, Any]
    months: dict[str, list[str]] = field(default_factory=dict)
    parts: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    change_sets: list[str] = field(default_factory=list)


class Store:
    """A store snapshot, by default the latest version. ``store["habits"]`` reads a table."""

    def __init__(
        self, spark: SparkSession, folder: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.version = self._latest_version() if version is None else version
        self.properties: dict[str, Any] = {}
        self._tables: dict[str, _ManifestEntry] = {}
        self._written: dict[str, str | None] = {}
        if self.version:
            self._read_manifest()

    @property
    def table_names(self) -> list[str]:
        return list(self._tables)

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise StoreError(f"the store in {self.folder} has no table {table}")
        return self._read(self._tables[table])

    def at(self, version: int) -> Store:
        """Return a snapshot of this store as of the given version."""
        return Store(self.spark, self.folder, version)

    def changes_since(
        self, version: int, tables: Sequence[str]
    ) -> dict[str, DataFrame] | None:
        """Return the rows written to each table after ``version``, including tombstones.

        Returns ``None`` if any of the tables was overwritten, as that leaves no change history.
        """
        commits = [self.at(v)._written for v in range(version + 1, self.version + 1)]
        parts = {
            name: [written[name] for written in commits if name in written]
            for name in tables
        }
        if any(None in paths for paths in parts.values()):
            return None
        return {
            name: self._scan(self._schema(self._tables[name]), parts[name])
            for name in tables
        }

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List store-owned directories referenced only before the latest ``keep_versions`` versions.

        The library never deletes them. A retention job may do so once no reader, refresh or open
        sync depends on the older versions.
        """
        dirs_by_version = [self.at(v)._folders() for v in range(self.version, 0, -1)]
        num_retained = max(keep_versions, 1)
        unused_dirs = (
            set()
            .union(*dirs_by_version[num_retained:])
            .difference(*dirs_by_version[:num_retained])
        )
        return sorted(
            self.path(name) for name in unused_dirs if self.path(name) != name
        )

    def publish(self, changes: Mapping[str, TableChange], **properties: Any) -> None:
        """Stage all changes, then commit them and the properties atomically as a new version.

        A plain DataFrame overwrites its table. Other tables and properties are left unchanged.
        Raises :class:`StoreError` if another job has committed since this version was opened.
        """
        staged = run_jobs_concurrently(
            self.spark, lambda item: self._stage(*item), changes.items()
        )
        entries = {name: entry for name, (entry, _) in zip(changes, staged)}
        self._commit(
            entries,
            {name: part for name, (_, part) in zip(changes, staged)},
            properties,
        )

    def compact(self) -> None:
        """Merge all change sets into their base tables, so that reads need no join."""
        if pending := {
            name: entry for name, entry in self._tables.items() if entry.change_sets
        }:
            compacted = run_jobs_concurrently(
                self.spark, lambda item: self._fold(*item), pending.items()
            )
            self._commit(dict(zip(pending, compacted)), {}, {})

    def new_folder(self, label: str) -> str:
        """Return a unique directory name, relative to the store, for the next version's files."""
        return f"{label}/{self.version + 1:08d}-{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        """Resolve a file or directory name from a manifest to its full path."""
        return name if ":/" in name else f"{self.folder}/{name}"

    def _latest_version(self) -> int:
        filenames = files.list_names(self.spark, f"{self.folder}/versions")
        stems = (name.removesuffix(".json") for name in filenames)
        return max((int(stem) for stem in stems if stem.isdigit()), default=0)

    def _manifest_path(self, version: int) -> str:
        return f"{self.folder}/versions/{version:08d}.json"

    def _read_manifest(self) -> None:
        manifest = files.read_json(self.spark, self._manifest_path(self.version))
        if manifest["schema_version"] > SCHEMA_VERSION:
            raise StoreError(
                f"the store in {self.folder} has schema version {manifest['schema_version']}; "
                f"this library knows versions up to {SCHEMA_VERSION}"
            )
        self.properties = manifest["properties"]
        self._tables = {
            name: _ManifestEntry(**entry) for name, entry in manifest["tables"].items()
        }
        self._written = manifest.get("written", dict.fromkeys(self._tables))

    def _commit(
        self,
        tables: Mapping[str, _ManifestEntry],
        written: Mapping[str, str | None],
        properties: Mapping[str, Any],
    ) -> None:
        manifest = {
            "schema_version": SCHEMA_VERSION,
            "properties": {**self.properties, **properties},
            "tables": {
                name: asdict(entry)
                for name, entry in {**self._tables, **tables}.items()
            },
            "written": written,
        }
        try:
            files.create_json(
                self.spark, self._manifest_path(self.version + 1), manifest
            )
        except FileExistsError as error:
            raise StoreError(
                f"another job has published to {self.folder} meanwhile"
            ) from error
        self.version += 1
        self._read_manifest()

    def _folders(self) -> set[str]:
        dirs_by_table = (
            chain(*entry.months.values(), entry.parts, entry.change_sets)
            for entry in self._tables.values()
        )
        return set(filter(None, self._written.values())).union(*dirs_by_table)

    def _stage(
        self, name: str, change: TableChange
    ) -> tuple[_ManifestEntry, str | None]:
        """Stage a change and return the new entry and data directory (``None`` for an overwrite)."""
        if isinstance(change, LinkFiles):
            schema = StructType.fromDDL(change.schema).jsonValue()
            return (
                _ManifestEntry(
                    schema, parts=[files.qualify_path(self.spark, change.path)]
                ),
                None,
            )
        if isinstance(change, DataFrame):
            return (
                _ManifestEntry(
                    change.schema.jsonValue(), parts=[self._write(name, change)]
                ),
                None,
            )
        df = change.rows
        if isinstance(change, OverwritePartitioned):
            return (
                _ManifestEntry(df.schema.jsonValue(), self._write_months(name, df)),
                None,
            )

        entry = self._tables.get(name) or _ManifestEntry(
            df.drop(DELETED_COLUMN).schema.jsonValue()
        )
        cast_columns = [col(f.name).cast(f.dataType) for f in self._schema(entry)]
        if isinstance(change, Append) and not entry.change_sets:
            part = self._write(name, df.select(*cast_columns))
            entry = replace(entry, parts=[*entry.parts, part])
        else:
            key = list(change.key) if isinstance(change, Upsert) else entry.key
            if entry.change_sets and key != entry.key:
                entry = self._fold(name, entry)
            is_deleted = (
                col(DELETED_COLUMN)
                if DELETED_COLUMN in df.columns
                else lit(False).alias(DELETED_COLUMN)
            )
            part = self._write(name, df.select(*cast_columns, is_deleted))
            entry = replace(entry, key=key, change_sets=[*entry.change_sets, part])
        if len(entry.change_sets) > MAX_CHANGE_SETS or len(entry.parts) > MAX_PARTS:
            entry = self._fold(name, entry)
        return entry, part

    def _fold(self, name: str, entry: _ManifestEntry) -> _ManifestEntry:
        """Compact a table's unpartitioned parts and any partitions its change sets may affect."""
        has_date_key = _DATE_COLUMN in entry.key
        affected_months = set(entry.months) if entry.change_sets else set()
        if has_date_key and affected_months:
            months_df = (
                self._scan(self._schema(entry), entry.change_sets)
                .select(_month_partition_column())
                .distinct()
            )
            affected_months = {
                _UNDATED_PARTITION,
                *(month for (month,) in months_df.collect()),
            }
        partitions = {
            month: parts
            for month, parts in entry.months.items()
            if month not in affected_months
        }
        affected_partitions = {
            month: parts
            for month, parts in entry.months.items()
            if month in affected_months
        }

        merged_df = self._read(replace(entry, months=affected_partitions))
        new_partitions = (
            self._write_months(name, merged_df)
            if has_date_key
            else {_UNDATED_PARTITION: [self._write(name, merged_df)]}
        )
        partitions |= {
            month: [*partitions.get(month, []), *parts]
            for month, parts in new_partitions.items()
        }
        return replace(entry, months=partitions, parts=[], change_sets=[])

    def _write_months(self, name: str, rows: DataFrame) -> dict[str, list[str]]:
        part = self.new_folder(name)
        sorted_df = rows.select("*", _month_partition_column()).sortWithinPartitions(
            _MONTH_COLUMN, _DATE_COLUMN
        )
        sorted_df.write.partitionBy(_MONTH_COLUMN).parquet(self.path(part))
        dir_names = files.list_names(self.spark, self.path(part))
        return {
            n.partition("=")[2]: [f"{part}/{n}"]
            for n in dir_names
            if n.startswith(_MONTH_COLUMN)
        }

    def _write(self, name: str, rows: DataFrame) -> str:
        part = self.new_folder(name)
        rows.write.parquet(self.path(part))
        return part

    def _read(self, entry: _ManifestEntry) -> DataFrame:
        parts = [*chain(*entry.months.values()), *entry.parts]
        if not entry.change_sets:
            return self._scan(self._schema(entry), parts)
        change_schema = self._schema(entry).add(DELETED_COLUMN, "boolean")
        change_dfs = [
            self._scan(change_schema, [path]).withColumn("_age", lit(age))
            for age, path in enumerate(reversed(entry.change_sets))
        ]
        changes_df = latest_df = reduce(DataFrame.unionByName, change_dfs)
        if len(change_dfs) > 1:
            recency_rank = rank().over(Window.partitionBy(*entry.key).orderBy("_age"))
            latest_df = changes_df.withColumn("_age", recency_rank).filter("_age = 1")
        upserts_df = latest_df.filter(~col(DELETED_COLUMN)).drop("_age", DELETED_COLUMN)
        if not parts:
            return upserts_df
        base_df = self._scan(self._schema(entry), parts)
        return upserts_df.unionByName(base_df.join(changes_df, entry.key, "left_anti"))

    def _scan(self, schema: StructType, parts: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*map(self.path, parts))

    @staticmethod
    def _schema(entry: _ManifestEntry) -> StructType:
        return StructType.fromJson(entry.schema).toNullable()


def publish_table(rows: DataFrame, folder: str, table: str) -> DataFrame:
    """Overwrite a table in the store at ``folder`` and read it back."""
    store = Store(rows.sparkSession, folder)
    store.publish({table: rows})
    return store[table]


def _month_partition_column() -> Column:
    month = substring(col(_DATE_COLUMN).cast("string"), 1, len("YYYY-MM"))
    return coalesce(month, lit(_UNDATED_PARTITION)).alias(_MONTH_COLUMN)
