"""Streaming jobs that apply commands, handling late, out-of-order and duplicate delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from daytally.commands import admission, checks, marks, records
from daytally.commands.catalog import with_matches
from daytally.commands.checks import has_verb
from daytally.commands.history import (
    build_date_filter,
    rejections,
    merge_earlier_writes,
)
from daytally.commands.marks import MARK_KEY
from daytally.measures import DAY_KEY
from daytally.sources.export import Export, TableSource
from daytally.sources.schemas import STORED_TABLES
from daytally.sources.scratch import materialize
from daytally.sources.store import Append, TableChange, LinkFiles, Store, Upsert
from daytally.streaming.sink import create_store_writer

REJECTED_COMMANDS_TABLE = "rejected_commands"
LAST_WRITES_TABLE = "last_marks"
BLOCK_DECISIONS_TABLE = "block_decisions"


def habit_record_stream(
    inbox: Export, snapshot: Export, store_path: str
) -> DataStreamWriter:
    """Build a stream that upserts marks into ``habit_records``, bootstrapped from ``snapshot``.

    The state for each habit and date is its latest mark, note and undo in command order. A late
    command only replaces values older than itself, and redelivery is idempotent. The state is kept
    in a store table because a stateful stream could not handle hot-key skew in the habit lookup join.
    """
    snapshot_df = _bootstrap_table(snapshot, "habit_records", store_path)

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        summary_df = marks.summarise_marks(
            marks.decide_marks(with_matches(batch_df, snapshot["habits"]))
        )
        summary_df = materialize(summary_df)
        date_filter = build_date_filter(summary_df)
        if LAST_WRITES_TABLE in store:
            previous_df = store[LAST_WRITES_TABLE].filter(date_filter)
            summary_df = materialize(
                merge_earlier_writes(summary_df, previous_df, MARK_KEY)
            )
        return {
            "habit_records": Upsert(
                marks.mark_changes(summary_df, snapshot_df.filter(date_filter)),
                MARK_KEY,
            ),
            LAST_WRITES_TABLE: Upsert(summary_df.filter(isnull("rejection")), MARK_KEY),
            REJECTED_COMMANDS_TABLE: Upsert(rejections(summary_df), ["command_id"]),
        }

    commands_df = inbox.stream("habit_commands").filter(has_verb(*marks.MARK_VERBS))
    return create_store_writer(
        checks.check_habit_commands(commands_df), store_path, build_changes
    )


def daily_record_stream(
    inbox: Export, snapshot: Export, store_path: str
) -> DataStreamWriter:
    """Build a stream that upserts updates into ``daily_records``, bootstrapped from ``snapshot``.

    The state for each user and date is last-write-wins per field, so a late command still applies
    to fields that no later command has set, cleared or deleted.
    """
    snapshot_df = _bootstrap_table(snapshot, "daily_records", store_path)

    def build_changes(batch_df: DataFrame, _: Store) -> dict[str, TableChange]:
        summary_df = materialize(batch_df)
        changes_df = records.record_changes(
            summary_df, snapshot_df.filter(build_date_filter(summary_df))
        )
        return {
            "daily_records": Upsert(changes_df, DAY_KEY),
            REJECTED_COMMANDS_TABLE: Upsert(rejections(summary_df), ["command_id"]),
        }

    validated_df = checks.validate_day_commands(inbox.stream("day_commands"))
    return create_store_writer(
        records.summarise_records(validated_df), store_path, build_changes
    )


def block_admission_stream(
    inbox: Export, tables: TableSource, store_path: str
) -> DataStreamWriter:
    """Build a stream that accepts or rejects new time blocks in arrival order.

    Decisions are appended to ``block_decisions`` and are final.
    """
    add_commands_df = checks.deduplicate_feed(
        inbox.stream("block_commands").filter(has_verb("add"))
    )
    arrival_order = struct("received_at", "command_id")

    def build_changes(batch_df: DataFrame, store: Store) -> dict[str, TableChange]:
        accepted_df = None
        if BLOCK_DECISIONS_TABLE in store:
            accepted_df = store[BLOCK_DECISIONS_TABLE].filter(
                col("outcome") == admission.ACCEPTED
            )
        return {
            BLOCK_DECISIONS_TABLE: Append(
                admission.admit(
                    batch_df, tables["time_blocks"], arrival_order, accepted_df
                )
            )
        }

    return create_store_writer(
        checks.check_block_commands(add_commands_df), store_path, build_changes
    )


def _bootstrap_table(snapshot: Export, table: str, store_path: str) -> DataFrame:
    """Register an exported table in the stream's store if absent, and return the exported rows.

    The store table omits the surrogate ID because its rows are identified by natural key.
    """
    snapshot_df = snapshot[table]
    store = Store(snapshot.spark, store_path)
    if table not in store:
        ddl = snapshot_df.drop(STORED_TABLES[table].id_column).schema.toDDL()
        store.publish(
            {table: LinkFiles(snapshot.path(table), f"{ddl}, last_command_id bigint")}
        )
    return snapshot_df
