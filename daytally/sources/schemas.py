"""Explicit schemas for all input tables. Schema inference is never used."""

from __future__ import annotations

from dataclasses import dataclass

from daytally.measures import MEASURES, RECORD_MEASURE_TYPES, SCORE

OVERRIDE_FIELDS = [
    *(name for name in MEASURES if name != SCORE),
    "prev_productivity_score",
]


@dataclass(frozen=True)
class TableSchema:
    """Columns and constraints of a table. The first column is the primary key."""

    columns: dict[str, str]
    optional: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    parent: str | None = None

    @property
    def id_column(self) -> str:
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [name for name in self.columns if name not in self.optional]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )


def _feed_schema(
    id_column: str, required: dict[str, str], optional: dict[str, str]
) -> TableSchema:
    envelope = {
        id_column: "bigint",
        "user_id": "bigint",
        "issued_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    }
    return TableSchema({**envelope, **required, **optional}, optional=tuple(optional))


# Listed in dependency order: parent tables before their child tables.
STORED_TABLES = {
    "app_users": TableSchema(
        {"user_id": "bigint", "user_name": "string", "created_at": "timestamp_ntz"},
        unique=("user_name",),
    ),
    "habits": TableSchema(
        {
            "habit_id": "bigint",
            "user_id": "bigint",
            "habit_name": "string",
            "description": "string",
            "schedule": "string",
            "start_date": "date",
            "archived": "int",
            "created_at": "timestamp_ntz",
        },
        optional=("description",),
        unique=("user_id", "habit_name"),
        parent="app_users",
    ),
    "habit_records": TableSchema(
        {
            "habit_record_id": "bigint",
            "habit_id": "bigint",
            "log_date": "date",
            "completed": "int",
            "note": "string",
            "updated_at": "timestamp_ntz",
        },
        optional=("note",),
        unique=("habit_id", "log_date"),
        parent="habits",
    ),
    "time_blocks": TableSchema(
        {
            "block_id": "bigint",
            "user_id": "bigint",
            "log_date": "date",
            "start_time": "string",
            "end_time": "string",
            "task_name": "string",
            "category": "string",
            "priority": "int",
            "completed": "int",
            "created_at": "timestamp_ntz",
        },
        parent="app_users",
    ),
    "daily_records": TableSchema(
        {
            "daily_record_id": "bigint",
            "user_id": "bigint",
            "log_date": "date",
            "sleep_hours": "double",
            "energy_level": "int",
            "mood_score": "int",
            "exercise_minutes": "double",
            "interruptions": "int",
            "journal": "string",
            "productivity_score": "double",
            "created_at": "timestamp_ntz",
            "updated_at": "timestamp_ntz",
        },
        optional=(*RECORD_MEASURE_TYPES, "journal"),
        unique=("user_id", "log_date"),
        parent="app_users",
    ),
    "day_photos": TableSchema(
        {
            "photo_id": "bigint",
            "daily_record_id": "bigint",
            "file_path": "string",
            "caption": "string",
            "created_at": "timestamp_ntz",
        },
        optional=("caption",),
        parent="daily_records",
    ),
}

UPLOADS = {
    "daily_imports": TableSchema(
        {
            "line_id": "bigint",
            "user_id": "bigint",
            "log_date": "string",
            **dict.fromkeys(MEASURES, "string"),
        },
        optional=("log_date", *MEASURES),
    ),
    "model_files": TableSchema(
        {
            "file_id": "bigint",
            "user_id": "bigint",
            "model_mode": "string",
            "saved_at": "timestamp_ntz",
            "metadata_json": "string",
        },
        unique=("user_id", "model_mode"),
    ),
}

FEEDS = {
    "habit_commands": _feed_schema(
        "command_id",
        {"verb": "string"},
        {
            "habit_id": "bigint",
            "habit_ref": "string",
            "log_date": "string",
            "note": "string",
            "habit_name": "string",
            "description": "string",
            "schedule": "string",
            "start_date": "string",
            "archived": "int",
        },
    ),
    "block_commands": _feed_schema(
        "command_id",
        {"verb": "string"},
        {
            "block_id": "bigint",
            "log_date": "string",
            "start_time": "string",
            "end_time": "string",
            "task_name": "string",
            "category": "string",
            "priority": "int",
            "completed": "int",
        },
    ),
    "day_commands": _feed_schema(
        "command_id",
        {"verb": "string"},
        {
            "log_date": "string",
            **dict.fromkeys(RECORD_MEASURE_TYPES, "double"),
            "journal": "string",
            "clear_fields": "array<string>",
            "photo": "struct<file_name: string, size_bytes: bigint, caption: string>",
        },
    ),
    "predict_requests": _feed_schema(
        "request_id",
        {},
        {
            "log_date": "string",
            "model_mode": "string",
            "overrides": f"struct<{', '.join(f'{name}: double' for name in OVERRIDE_FIELDS)}>",
        },
    ),
}

COMMAND_FEEDS = ["habit_commands", "block_commands", "day_commands"]

TABLE_SCHEMAS = {**STORED_TABLES, **UPLOADS, **FEEDS}


def get_child_tables(table: str) -> list[str]:
    """Return the stored tables that have a foreign key to the given table."""
    return [name for name, schema in STORED_TABLES.items() if schema.parent == table]
