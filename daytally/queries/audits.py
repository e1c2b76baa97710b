"""Data quality audits of stored rows, command feeds and device model files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from daytally.commands import catalog, checks
from daytally.models import device_files
from daytally.operators import audits
from daytally.queries import TODAY
from daytally.sources.export import open_tables


def stored_rule_audit(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return stored rows that violate a validation rule.

    The store does not enforce text length or date constraints, so rows may contain values that
    command validation would reject. Returns one row per stored row and violated rule.
    """
    return audits.find_rule_violations(open_tables(spark, folder), today)


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return stored rows whose parent row is missing.

    Tables are exported sequentially, so referential integrity is not guaranteed. Only the direct
    parent is checked.
    """
    return audits.find_orphans(open_tables(spark, folder))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate habit names, blocks, dataset days and commands.

    Covers duplicates that no unique key prevents: names that differ only in case, blocks saved
    twice, days listed twice and redelivered commands. Returns one row per duplicate group.
    """
    return audits.find_duplicates(open_tables(spark, folder))


def habit_command_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stateless validation failures of each habit command.

    The checks do not read stored rows, so a device could have caught these errors. Returns one row
    per command and violated rule.
    """
    feed = open_tables(spark, folder)["habit_commands"]
    return checks.explode_violations(checks.check_habit_commands(feed))


def block_command_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stateless validation failures of each block command.

    Validates dates, times, task name, category and priority. Returns one row per command and
    violated rule.
    """
    feed = open_tables(spark, folder)["block_commands"]
    return checks.explode_violations(checks.check_block_commands(feed))


def day_command_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stateless validation failures of each daily-record or photo command.

    Validates ranges, cleared fields, and photo type and size. Returns one row per command and
    violated rule.
    """
    feed = open_tables(spark, folder)["day_commands"]
    return checks.explode_violations(checks.validate_day_commands(feed))


def habit_ref_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each command's habit reference to a stored habit, by id or by name.

    Name matching is ASCII case-insensitive, so several habits may match. The oldest is selected,
    and the match count flags ambiguous references.
    """
    tables = open_tables(spark, folder)
    validated_df = checks.check_habit_commands(
        checks.deduplicate_feed(tables["habit_commands"])
    )
    return catalog.resolution_report(validated_df, tables["habits"])


def model_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether the saved model is usable and up to date, per user and mode.

    Identifies devices that should retrain: the model file may be missing, unreadable, incompatible,
    or older than the user's latest records.
    """
    tables = open_tables(spark, folder)
    return device_files.audit_model_files(
        tables["app_users"], tables["model_files"], tables["daily_records"]
    )


def model_reselection(spark: SparkSession, folder: str) -> DataFrame:
    """Select the simplest candidate within tolerance of the best one for each saved run.

    An improvement of up to 2% in cross-validation error does not justify a more complex model. Test
    metrics are not used for selection.
    """
    return device_files.reselect_models(open_tables(spark, folder)["model_files"])
