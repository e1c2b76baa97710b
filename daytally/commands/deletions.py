"""Resolve the delete commands of all three feeds to stored rows, including cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from daytally.commands.catalog import with_matches
from daytally.commands.checks import is_accepted
from daytally.measures import DAY_KEY
from daytally.operators.ordering import union_all
from daytally.sources.export import TableSource
from daytally.sources.schemas import COMMAND_FEEDS, STORED_TABLES, get_child_tables
from daytally.sources.store import DELETED_COLUMN


def find_deleted_rows(tables: TableSource, deletes: TableSource) -> DataFrame:
    """Return one row per deleted row, with the earliest command that matched it or its parent.

    ``deletes`` holds the validated delete commands of each feed.
    """
    habit_deletes, block_deletes, day_deletes = (
        deletes[feed].filter(is_accepted()) for feed in COMMAND_FEEDS
    )

    def match_by_key(commands: DataFrame, table: str, join_key: list[str]) -> DataFrame:
        earliest_df = commands.groupBy(*join_key).agg(
            F.min("command_order").alias("command_order")
        )
        return earliest_df.join(tables[table], join_key)

    matches_by_table = {
        "habits": with_matches(habit_deletes, tables["habits"]).withColumn(
            "habit_id", coalesce("by_id.habit_id", "by_name.habit_id")
        ),
        "time_blocks": match_by_key(
            block_deletes, "time_blocks", ["block_id", "user_id"]
        ),
        "daily_records": match_by_key(day_deletes, "daily_records", DAY_KEY),
    }

    deletion_logs = []
    for table, commands in matches_by_table.items():
        id_column = STORED_TABLES[table].id_column
        deleted_df = (
            commands.filter(isnotnull(id_column))
            .groupBy(id_column, "user_id")
            .agg(F.min("command_order")["command_id"].alias("command_id"))
        )
        deletion_logs.append(_to_deletion_log(table, deleted_df, cascaded=False))
        deletion_logs += [
            _to_deletion_log(
                child, tables[child].join(deleted_df, id_column), cascaded=True
            )
            for child in get_child_tables(table)
        ]
    return union_all(deletion_logs)


def build_tombstones(
    tables: TableSource, table: str, deletion_log: DataFrame
) -> DataFrame:
    """Return the rows of ``table`` listed by :func:`find_deleted_rows`, marked as deleted."""
    id_column = STORED_TABLES[table].id_column
    deleted_ids = deletion_log.filter(col("table_name") == table).select(
        col("row_id").alias(id_column)
    )
    return (
        tables[table]
        .join(deleted_ids, id_column, "left_semi")
        .withColumn(DELETED_COLUMN, lit(True))
    )


def _to_deletion_log(table: str, deleted_df: DataFrame, cascaded: bool) -> DataFrame:
    return deleted_df.select(
        lit(table).alias("table_name"),
        col(STORED_TABLES[table].id_column).alias("row_id"),
        "user_id",
        "command_id",
        lit(cascaded).alias("cascaded"),
    )
