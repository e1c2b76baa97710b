"""Backfill imported days into the store, so that past data appears in agendas and streaks.

The same job can seed a demo store from a synthetic dataset.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, count, count_if, isnull, lit, translate

from daytally.measures import DAY_KEY
from daytally.operators import daily, layout
from daytally.operators.ordering import union_all
from daytally.period import Period, moment_literal
from daytally.plans.updating import StoreUpdate
from daytally.session import run_jobs_concurrently
from daytally.sources.scratch import write_scratch_table
from daytally.sources.store import DELETED_COLUMN, Store, Upsert

REJECTED_DAYS = "refused_days"


def backfill_days(store: Store, days_df: DataFrame, now: datetime) -> DataFrame:
    """Insert cleaned days as daily records, time blocks and habit records; return per-user counts.

    Days of unknown users, future days and days with any logged data are skipped, so nothing is
    overwritten and the job is idempotent. New rows are timestamped with ``now``.

    A day's non-null hours must round-trip through the store to the minute. Days that would not are
    rejected and recorded with a reason in the ``refused_days`` table.
    """
    candidates_df = write_scratch_table(
        layout.with_storable_minutes(days_df.filter(Period(end=now.date()).covers()))
        .join(store["app_users"], "user_id", "left_semi")
        .join(
            daily.logged_contributions(store).select(*DAY_KEY).distinct(),
            DAY_KEY,
            "left_anti",
        )
    )
    valid_df = candidates_df.filter(isnull("reason"))
    task_name = concat(lit("Imported "), translate("category", "_", " "))
    rows_by_table = {
        "daily_records": layout.to_daily_records(valid_df),
        "time_blocks": layout.build_exact_blocks(valid_df).withColumn(
            "task_name", task_name
        ),
        "habit_records": layout.allocate_marks(valid_df, store["habits"]),
    }
    timestamp = moment_literal(now)
    update = StoreUpdate(store)

    def stage_inserts(table: str) -> DataFrame:
        timestamped_df = rows_by_table[table].withColumns(
            {"created_at": timestamp, "updated_at": timestamp}
        )
        inserts_df = update.with_ids(
            table, union_all([store[table].limit(0), timestamped_df])
        )
        update.change(table, inserts_df)
        return inserts_df.select("user_id", lit(table).alias("table_name"))

    inserted_dfs = run_jobs_concurrently(store.spark, stage_inserts, rows_by_table)
    validation_df = candidates_df.select(*DAY_KEY, "reason")
    if REJECTED_DAYS in store:
        validation_df = validation_df.join(
            store[REJECTED_DAYS], validation_df.columns, "left_anti"
        )
    if not validation_df.isEmpty():
        rejected_upsert = Upsert(
            validation_df.withColumn(DELETED_COLUMN, isnull("reason")), DAY_KEY
        )
        update.publish(**{REJECTED_DAYS: rejected_upsert})
    counts = (
        count_if(col("table_name") == table).alias(f"{table}_added")
        for table in rows_by_table
    )
    by_user = union_all([*inserted_dfs, validation_df]).groupBy("user_id")
    return by_user.agg(*counts, count("reason").alias("days_refused"))
