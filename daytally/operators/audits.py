"""Audit stored tables for rule violations, orphaned rows and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from daytally.functions.numeric import in_range
from daytally.functions.rules import (
    all_matching_names,
    is_blank_or_too_long,
    is_too_long,
)
from daytally.functions.text import lower_ascii, parse_date
from daytally.operators.ordering import union_all
from daytally.period import date_literal
from daytally.sources.export import TableSource
from daytally.sources.schemas import COMMAND_FEEDS, TABLE_SCHEMAS, STORED_TABLES


def find_rule_violations(tables: TableSource, today: date) -> DataFrame:
    """Return one row per stored row and command validation rule that it violates."""
    is_future_date = col("log_date") > date_literal(today)
    habit_records = tables["habit_records"].join(
        tables["habits"].select("habit_id", "start_date"), "habit_id", "left"
    )
    rules = {
        "habits": {
            "bad_name": is_blank_or_too_long("habit_name"),
            "long_description": is_too_long("description"),
            "future_start_date": col("start_date") > date_literal(today),
        },
        "habit_records": {
            "long_note": is_too_long("note"),
            "future_date": is_future_date,
            "before_start": col("log_date") < col("start_date"),
        },
        "time_blocks": {"bad_task_name": is_blank_or_too_long("task_name")},
        "daily_records": {
            "bad_interruptions": ~in_range("interruptions"),
            "long_journal": is_too_long("journal"),
            "future_date": is_future_date,
        },
        "day_photos": {"long_caption": is_too_long("caption")},
    }
    return union_all(
        _find_table_violations(
            table,
            habit_records if table == "habit_records" else tables[table],
            table_rules,
        )
        for table, table_rules in rules.items()
    )


def find_orphans(tables: TableSource) -> DataFrame:
    """Return the stored rows whose direct parent row is missing."""

    def find_table_orphans(table: str, parent: str) -> DataFrame:
        parent_id_column = STORED_TABLES[parent].id_column
        return (
            tables[table]
            .join(tables[parent], parent_id_column, "left_anti")
            .select(
                *_row_identifier_columns(table),
                lit(parent).alias("parent_table"),
                col(parent_id_column).alias("parent_id"),
            )
        )

    return union_all(
        find_table_orphans(table, schema.parent)
        for table, schema in STORED_TABLES.items()
        if schema.parent
    )


def find_duplicates(tables: TableSource) -> DataFrame:
    """Return one row per group of rows that share a user and a natural key."""
    imports_df = tables["daily_imports"].withColumn("log_date", parse_date("log_date"))
    duplicate_checks = {
        "habits": (tables["habits"], [lower_ascii("habit_name")]),
        "time_blocks": (
            tables["time_blocks"],
            ["log_date", "start_time", "end_time", "task_name"],
        ),
        "daily_imports": (imports_df.filter(col("log_date").isNotNull()), ["log_date"]),
        **{feed: (tables[feed], ["command_id"]) for feed in COMMAND_FEEDS},
    }

    def find_table_duplicates(
        table: str, df: DataFrame, key_columns: list
    ) -> DataFrame:
        id_column = TABLE_SCHEMAS[table].id_column
        return (
            df.groupBy("user_id", *key_columns)
            .agg(
                F.min(id_column).alias("first_id"),
                F.max(id_column).alias("last_id"),
                count("*").alias("row_count"),
            )
            .filter(col("row_count") > 1)
            .select(
                lit(table).alias("table_name"),
                "user_id",
                "first_id",
                "last_id",
                "row_count",
            )
        )

    return union_all(
        find_table_duplicates(table, df, key_columns)
        for table, (df, key_columns) in duplicate_checks.items()
    )


def _find_table_violations(
    table: str, df: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    return df.select(
        *_row_identifier_columns(table),
        explode(all_matching_names(rules)).alias("rule_name"),
    )


def _row_identifier_columns(table: str) -> list[Column]:
    return [
        lit(table).alias("table_name"),
        col(TABLE_SCHEMAS[table].id_column).alias("row_id"),
    ]
