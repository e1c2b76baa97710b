"""Read exports: directories that store each table as ``NAME.parquet``."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from daytally.errors import DataError
from daytally.sources import files
from daytally.sources.schemas import TABLE_SCHEMAS
from daytally.sources.store import Store


class TableSource(Protocol):
    """Interface for looking up tables by name, satisfied by an export, a store or a dict."""

    def __contains__(self, table: str, /) -> bool: ...

    def __getitem__(self, table: str, /) -> DataFrame: ...


@dataclass(frozen=True)
class Export:
    """A directory of Parquet tables read with their declared schemas, e.g. ``export["habits"]``."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def __contains__(self, table: str) -> bool:
        return table in TABLE_SCHEMAS and files.exists(self.spark, self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self:
            raise DataError(f"the export in {self.folder} has no table {table}")
        return self.spark.read.schema(TABLE_SCHEMAS[table].ddl).parquet(
            self.path(table)
        )

    def stream(self, table: str) -> DataFrame:
        """Return a streaming DataFrame over the files arriving in the table's directory."""
        files.make_folder(self.spark, self.path(table))
        return self.spark.readStream.schema(TABLE_SCHEMAS[table].ddl).parquet(
            self.path(table)
        )


@dataclass(frozen=True)
class ScopedTables:
    """A table source filtered to one user or one habit's records, using predicate pushdown."""

    tables: TableSource
    user_id: int | None = None
    habit_id: int | None = None

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def __getitem__(self, table: str) -> DataFrame:
        df = self.tables[table]
        if self.user_id is not None and "user_id" in df.columns:
            df = df.filter(df.user_id == self.user_id)
        if self.habit_id is not None and table == "habit_records":
            df = df.filter(df.habit_id == self.habit_id)
        return df


def open_tables(spark: SparkSession, source: str | TableSource) -> TableSource:
    """Open the latest store version at a path, or read the path as an export if there is none.

    An existing table source, such as :class:`ScopedTables`, is returned unchanged.
    """
    if not isinstance(source, str):
        return source
    store = Store(spark, source)
    return store if store.version else Export(spark, source)
