"""Streaming inference for prediction requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from daytally.commands.checks import deduplicate_feed
from daytally.commands.history import build_date_filter
from daytally.models import MODES
from daytally.models.features import HISTORY_DAYS
from daytally.models.requests import check_requests
from daytally.operators.daily import (
    habit_contributions,
    logged_contributions,
    sum_contributions,
)
from daytally.operators.ordering import union_all
from daytally.plans.forecasting import Forecaster
from daytally.sources.export import Export, TableSource
from daytally.sources.scratch import materialize, new_scratch_path
from daytally.sources.store import Append, OverwritePartitioned, TableChange, Store
from daytally.streaming.sink import create_store_writer

ANSWERS_TABLE = "answers"


def forecast_stream(
    inbox: Export, tables: TableSource, model_path: str, store_path: str
) -> DataStreamWriter:
    """Build a stream that appends one row to ``answers`` per deduplicated request.

    Models are loaded and daily history is aggregated and partitioned by month once, before the
    stream starts. Each micro-batch then reads only the lookback window of its requests.
    """
    forecaster = Forecaster.load(inbox.spark, model_path, MODES)
    agg_store = Store(inbox.spark, new_scratch_path(inbox.spark, "days"))
    daily_df = sum_contributions([logged_contributions(tables)])
    habits_df = sum_contributions([habit_contributions(tables["habits"])])
    agg_store.publish({"days": OverwritePartitioned(daily_df), "habits": habits_df})

    def predict_batch(batch_df: DataFrame, _: Store) -> dict[str, TableChange]:
        validated_df = materialize(batch_df)
        contributions_df = union_all(
            [
                agg_store["days"].filter(build_date_filter(validated_df, HISTORY_DAYS)),
                agg_store["habits"],
            ]
        )
        user_contributions_df = contributions_df.join(
            validated_df.select("user_id").distinct(), "user_id", "left_semi"
        )
        return {
            ANSWERS_TABLE: Append(
                forecaster.answer(validated_df, user_contributions_df)
            )
        }

    requests_df = check_requests(deduplicate_feed(inbox.stream("predict_requests")))
    return create_store_writer(requests_df, store_path, predict_batch)
