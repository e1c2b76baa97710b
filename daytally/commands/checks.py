"""Parse raw commands and apply row-level validation rules.

Each row is validated independently, so the checks work on both batch and streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat_ws,
    exists,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    size,
    split,
    struct,
    when,
)

from daytally.functions.numeric import all_of, any_of, in_range
from daytally.functions.rules import is_blank_or_too_long, is_too_long
from daytally.functions.text import (
    empty_as_null,
    lower_ascii,
    normalise_choice,
    parse_date,
    parse_minute,
    trimmed,
    trim_to_null,
)
from daytally.measures import (
    CATEGORIES,
    MAX_PHOTO_BYTES,
    PHOTO_EXTENSIONS,
    PRIORITY_LABELS,
    RECORD_MEASURE_TYPES,
    SCHEDULES,
)

# Fields that commands can set for each entity type.
HABIT_FIELDS = ["habit_name", "description", "schedule", "start_date", "archived"]
BLOCK_FIELDS = [
    "log_date",
    "start_time",
    "end_time",
    "task_name",
    "category",
    "priority",
]
RECORD_FIELDS = [*RECORD_MEASURE_TYPES, "journal"]

LOG_COLUMNS = ["command_id", "user_id", "issued_at", "verb", "reason"]

_PHOTO_NAME_PATTERN = rf"(?is).\.({'|'.join(PHOTO_EXTENSIONS)})\z"
_RULE_SEPARATOR = ","


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Drop redelivered rows by deduplicating on the id in the feed's first column.

    With string columns, batch ``dropDuplicates`` would sort and rebuild every row on both sides of
    the shuffle. Duplicates are rare, so a window is used to shuffle rows as is and sort them once.
    """
    key = feed.columns[:1]
    if feed.isStreaming:
        return feed.dropDuplicates(key)
    is_duplicate = lag(lit(True), default=False).over(
        Window.partitionBy(*key).orderBy(*key)
    )
    return (
        feed.withColumn("_repeats", is_duplicate)
        .filter(~col("_repeats"))
        .drop("_repeats")
    )


def has_verb(*verbs: str) -> Column:
    """Return whether the command's verb is one of ``verbs``."""
    return col("verb").isin(*verbs)


def is_accepted() -> Column:
    """Return whether the command has no rejection reason so far."""
    return col("reason").isNull()


def issue_day() -> Column:
    """Return the date on which a command or request was issued."""
    return col("issued_at").cast("date")


def parse_date_or_issue_day(column: str) -> Column:
    """Parse a date string, returning the issue date if it is missing and null if it is invalid."""
    return when(empty_as_null(column).isNull(), issue_day()).otherwise(
        parse_date(column)
    )


def mark_rejected(commands: DataFrame, reason: Column) -> DataFrame:
    """Reject commands where ``reason`` is not null, preserving any existing reason."""
    return commands.withColumn("reason", coalesce("reason", reason))


def explode_violations(validated_df: DataFrame) -> DataFrame:
    """Return one row per command and violated rule."""
    rule = explode(split("reason", _RULE_SEPARATOR))
    return validated_df.select(
        "command_id", "user_id", rule.alias("rule_name")
    ).distinct()


def check_habit_commands(feed: DataFrame) -> DataFrame:
    """Validate habit commands. A description that is empty after trimming clears the field."""
    is_add = has_verb("add")
    start_date = when(is_add, parse_date_or_issue_day("start_date")).otherwise(
        parse_date("start_date")
    )
    parsed_df = feed.withColumns(
        {
            "_day": parse_date_or_issue_day("log_date"),
            "_start": start_date,
            "_schedule": normalise_choice("schedule"),
        }
    )
    day = col("_day")
    start = col("_start")
    schedule = col("_schedule")
    rules = {
        **_scope_rules_to_verbs(
            has_verb("add", "edit"),
            bad_name=is_blank_or_too_long("habit_name")
            | (is_add & isnull("habit_name")),
            long_description=is_too_long("description"),
            bad_schedule=~schedule.isin(SCHEDULES),
            bad_start_date=isnotnull("start_date") & start.isNull(),
            future_start_date=start > issue_day(),
        ),
        **_scope_rules_to_verbs(
            has_verb("edit"), nothing_to_update=all_of(map(isnull, HABIT_FIELDS))
        ),
        **_scope_rules_to_verbs(
            has_verb("done", "missed", "undo"), bad_date=day.isNull()
        ),
        **_scope_rules_to_verbs(
            has_verb("done", "missed"),
            future_date=day > issue_day(),
            long_note=is_too_long("note"),
        ),
    }
    fields = {
        "habit_id": when(~is_add, col("habit_id")),
        "ref_key": when(~is_add, lower_ascii(trimmed("habit_ref"))),
        "log_date": day,
        "note": trim_to_null("note"),
        "habit_name": when(has_verb("add", "edit"), trimmed("habit_name")),
        "description": trimmed("description"),
        "schedule": coalesce(schedule, when(is_add, "daily")),
        "start_date": start,
        "archived": when(is_add, 0).otherwise(col("archived")),
    }
    return _apply_validation_rules(parsed_df, rules, fields)


def check_block_commands(feed: DataFrame) -> DataFrame:
    """Validate block commands, convert times to minutes of the day, and fill defaults for adds."""
    is_add = has_verb("add")
    is_add_or_edit = has_verb("add", "edit")
    parsed_df = feed.withColumns(
        {
            "_day": when(is_add, parse_date_or_issue_day("log_date")).otherwise(
                parse_date("log_date")
            ),
            "_start": parse_minute("start_time"),
            "_end": parse_minute("end_time"),
            "_category": normalise_choice("category"),
        }
    )
    day, start, end, category = map(col, ["_day", "_start", "_end", "_category"])
    rules = {
        **_scope_rules_to_verbs(
            is_add_or_edit,
            bad_date=day.isNull() & isnotnull("log_date"),
            bad_start_time=start.isNull() & (is_add | isnotnull("start_time")),
            bad_end_time=end.isNull() & (is_add | isnotnull("end_time")),
            end_not_after_start=end <= start,
            bad_task_name=is_blank_or_too_long("task_name")
            | (is_add & isnull("task_name")),
            bad_category=~category.isin(CATEGORIES),
            bad_priority=~col("priority").isin(*PRIORITY_LABELS),
        ),
        **_scope_rules_to_verbs(
            has_verb("edit"), nothing_to_update=all_of(map(isnull, BLOCK_FIELDS))
        ),
    }
    completed = (
        when(is_add, coalesce("completed", lit(0)))
        .when(has_verb("done"), 1)
        .when(has_verb("undo"), 0)
    )
    fields = {
        "block_id": when(~is_add, col("block_id")),
        "log_date": when(is_add_or_edit, day),
        "start_minute": when(is_add_or_edit, start),
        "end_minute": when(is_add_or_edit, end),
        "task_name": when(is_add_or_edit, trimmed("task_name")),
        "category": when(is_add_or_edit, coalesce(category, when(is_add, "other"))),
        "priority": when(is_add_or_edit, coalesce("priority", when(is_add, 2))),
        "completed": completed,
    }
    return _apply_validation_rules(parsed_df, rules, fields)


def validate_day_commands(feed: DataFrame) -> DataFrame:
    """Validate daily-record and photo commands. A journal that is empty once trimmed is cleared."""
    day = col("_day")
    clear_fields = coalesce("clear_fields", array())
    has_required_date = ~has_verb("delete") | empty_as_null("log_date").isNotNull()
    rules = {
        "bad_date": day.isNull() | ~has_required_date,
        **_scope_rules_to_verbs(
            has_verb("record"),
            future_date=day > issue_day(),
            **{
                f"bad_{name}": _is_invalid_number(name) for name in RECORD_MEASURE_TYPES
            },
            long_journal=is_too_long("journal"),
            unknown_clear_field=exists(
                clear_fields, lambda name: _is_not_true(name.isin(RECORD_FIELDS))
            ),
            set_and_cleared=any_of(
                array_contains(clear_fields, name) & isnotnull(name)
                for name in RECORD_FIELDS
            ),
            nothing_to_update=all_of(map(isnull, RECORD_FIELDS))
            & (size(clear_fields) == 0),
        ),
        **_scope_rules_to_verbs(
            has_verb("photo_add"),
            bad_photo_type=_is_not_true(
                col("photo.file_name").rlike(_PHOTO_NAME_PATTERN)
            ),
            bad_photo_size=_is_not_true(
                col("photo.size_bytes").between(0, MAX_PHOTO_BYTES)
            ),
            long_caption=is_too_long("photo.caption"),
        ),
    }
    fields = {
        "log_date": day,
        **{
            name: col(name).try_cast(data_type)
            for name, data_type in RECORD_MEASURE_TYPES.items()
        },
        "journal": trimmed("journal"),
        "clear_fields": clear_fields,
        "file_name": col("photo.file_name"),
        "caption": trim_to_null("photo.caption"),
    }
    return _apply_validation_rules(
        feed.withColumn("_day", parse_date_or_issue_day("log_date")), rules, fields
    )


def _scope_rules_to_verbs(verb_filter: Column, **rules: Column) -> dict[str, Column]:
    return {name: verb_filter & is_violated for name, is_violated in rules.items()}


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def _is_invalid_number(name: str) -> Column:
    out_of_range = ~in_range(name)
    return (
        out_of_range | (col(name) % 1 != 0)
        if RECORD_MEASURE_TYPES[name] == "int"
        else out_of_range
    )


def _apply_validation_rules(
    parsed_df: DataFrame, rules: Mapping[str, Column], fields: Mapping[str, Column]
) -> DataFrame:
    violations = concat_ws(
        _RULE_SEPARATOR,
        *(when(is_violated, name) for name, is_violated in rules.items()),
    )
    return parsed_df.select(
        "command_id",
        "user_id",
        "issued_at",
        "received_at",
        struct("issued_at", "command_id").alias("command_order"),
        "verb",
        empty_as_null(violations).alias("reason"),
        *(value.alias(name) for name, value in fields.items()),
    )
