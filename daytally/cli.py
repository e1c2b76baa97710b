"""Command-line interface: ``python -m daytally JOB ...``."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from daytally import queries
from daytally.errors import DataError, ModelError, StoreError
from daytally.models import MODES, SEED
from daytally.models.splits import TEST_FRACTION
from daytally.models.trees import override_forest_settings
from daytally.operators import daily, synthetic
from daytally.period import Period
from daytally.plans import (
    backfilling,
    daily_table,
    evaluating,
    forecasting,
    importing,
    loading,
    lookups,
    nightly,
    preparing,
    reporting,
    revising,
    syncing,
    training,
)
from daytally.session import build_session
from daytally.sources import dataset_csv
from daytally.sources.export import Export, ScopedTables, TableSource, open_tables
from daytally.sources.scratch import scratch_scope
from daytally.sources.store import Store, publish_table
from daytally.streaming import commands, forecasts, sink, totals, uploads

Options = argparse.Namespace
Job = Callable[[SparkSession, Options], DataFrame | None]

_ARGUMENTS = {
    "export": {"help": "folder with one NAME.parquet per table"},
    "tables": {"help": "a store, or an export folder"},
    "store": {"help": "folder of the versioned store"},
    "feeds": {"help": "folder with the feeds, one NAME.parquet each"},
    "inbox": {"help": "folder in which new files appear"},
    "dataset": {"help": "CSV file, or folder of CSV files"},
    "models": {"help": "folder of the saved models"},
    "output": {"help": "folder to publish the results in"},
    "imports": {"help": "folder that a dataset was imported to"},
    "user": {"type": int, "help": "a user's id"},
    "habit": {"help": "a habit's id or name"},
    "query": {
        "choices": sorted(queries.by_name()),
        "metavar": "query",
        "help": "%(choices)s",
    },
    "report": {"choices": [*reporting.PERIOD_REPORTS, "models"]},
    "stream": {
        "choices": [
            "habit-records",
            "daily-records",
            "block-admission",
            "block-totals",
            "streaks",
            "daily-table",
            "uploads",
            "forecasts",
        ]
    },
    "--today": {"type": date.fromisoformat, "help": "the date to take for today"},
    "--start": {"type": date.fromisoformat, "help": "first day, YYYY-MM-DD"},
    "--end": {"type": date.fromisoformat, "help": "last day, YYYY-MM-DD"},
    "--since": {
        "type": datetime.fromisoformat,
        "help": "start a new table from this cut-off",
    },
    "--cut-off": {
        "type": datetime.fromisoformat,
        "help": "only commands received before this",
    },
    "--habit": {"type": int, "help": "only the rows of the habit with this id"},
    "--block": {"type": int, "help": "only the rows of the block with this id"},
    "--archived": {"action": "store_true", "help": "include archived habits"},
    "--forest-depth": {"type": int, "help": "levels of each tree of the forest"},
    "--forest-bins": {
        "type": int,
        "help": "split points that the forest tries per input",
    },
    "--keep": {
        "type": int,
        "default": 1,
        "help": "how many of the latest versions are needed",
    },
    "--splittable": {
        "action": "store_true",
        "help": "no cell holds a line break; split big files",
    },
    "--user": {"type": int, "help": "only the rows of this user"},
    "--output": {"help": "folder to publish the whole result in"},
    "--mode": {"choices": MODES, "help": "just one of the two modes"},
    "--source": {
        "choices": list(preparing.MIN_SCORED_DAYS),
        "default": preparing.LOGGED,
    },
    "--dataset": {"help": "CSV dataset to use in place of the daily_imports table"},
    "--models": {"help": "folder of the saved models, where they are needed"},
    "--test-fraction": {"type": float, "default": TEST_FRACTION},
    "--seed": {"type": int, "default": SEED},
    "--overwrite": {"action": "store_true", "help": "replace an existing dataset"},
    "--personal": {"action": "store_true", "help": "one planning model per user"},
    "--follow": {"action": "store_true", "help": "keep running once caught up"},
}

# Query modules whose results are independent per user or per habit, so inputs can be pre-filtered.
_PER_USER_QUERY_MODULES = ("blocks", "days", "habits", "reports")
_PER_HABIT_QUERY_MODULES = ("habits",)

_JOBS: dict[str, tuple[Job, Sequence[str]]] = {}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job, show the first rows of its result, and remove its scratch tables."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            if (result := options.run(spark, options)) is not None:
                result.show()
    except (DataError, ModelError, StoreError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="daytally", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, (job, arguments) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for argument in arguments:
            job_parser.add_argument(argument, **_ARGUMENTS[argument])
        job_parser.set_defaults(run=job, today=date.today())
    return parser


def _register_job(name: str, *arguments: str) -> Callable[[Job], Job]:
    def register(job: Job) -> Job:
        _JOBS[name] = job, arguments
        return job

    return register


@_register_job("load", "export", "store")
def _load(spark: SparkSession, options: Options) -> DataFrame:
    """Load an export into an empty store."""
    return loading.load_store(spark, options.export, options.store)


@_register_job("sync", "store", "feeds")
def _sync(spark: SparkSession, options: Options) -> DataFrame:
    """Apply all pending commands to a store."""
    return syncing.sync_store(spark, options.store, options.feeds)


@_register_job("sync-in-order", "store", "feeds", "output", "--cut-off")
def _sync_in_order(spark: SparkSession, options: Options) -> DataFrame:
    """Apply new and late-arriving commands in event-time order, and refresh the daily table."""
    folders = options.store, options.feeds, options.output
    return revising.sync_and_refresh(spark, *folders, options.cut_off)


@_register_job("tidy", "store", "--keep")
def _compact(spark: SparkSession, options: Options) -> None:
    """Finalise all command decisions, compact a store, and list its unused folders."""
    store = Store(spark, options.store)
    revising.settle(store)
    store.compact()
    print(*store.unused_folders(options.keep), sep="\n")


@_register_job("daily", "tables", "output", "--start", "--end")
def _daily(spark: SparkSession, options: Options) -> DataFrame:
    """Write the daily table."""
    tables = open_tables(spark, options.tables)
    period = Period(options.start, options.end)
    return daily_table.write_daily_table(spark, tables, options.output, period)


@_register_job("refresh", "tables", "output", "--since")
def _refresh(spark: SparkSession, options: Options) -> DataFrame:
    """Refresh an existing daily table."""
    tables = open_tables(spark, options.tables)
    if options.since:
        daily_table.write_daily_table_before(
            spark, tables, options.output, options.since
        )
    return daily_table.refresh_daily_table(spark, tables, options.output)


@_register_job("report", "report", "tables", "output", "--start", "--end", "--today")
def _report(spark: SparkSession, options: Options) -> DataFrame:
    """Write a report, by default for the 30 days ending today."""
    tables = open_tables(spark, options.tables)
    if options.report == "models":
        return reporting.write_model_report(tables, options.output)
    period = Period.for_report(options.today, options.start, options.end)
    return reporting.PERIOD_REPORTS[options.report](tables, options.output, period)


@_register_job(
    "habit", "tables", "user", "habit", "output", "--start", "--end", "--today"
)
def _habit(spark: SparkSession, options: Options) -> DataFrame:
    """Report the completion rate and streaks of one habit, even if it is archived."""
    period = Period(options.start, options.end or options.today)
    lookup_df = lookups.build_single_lookup(
        spark, options.user, options.habit, period.end
    )
    tables = ScopedTables(open_tables(spark, options.tables), options.user)
    return lookups.write_habit_reports(tables, lookup_df, options.output, period.start)


@_register_job("validate", "dataset", "output", "--splittable")
def _validate(spark: SparkSession, options: Options) -> DataFrame:
    """Validate a CSV dataset."""
    return importing.validate_dataset(
        spark, options.dataset, options.output, options.splittable
    )


@_register_job("import", "dataset", "output", "--splittable")
def _import(spark: SparkSession, options: Options) -> DataFrame:
    """Clean and store a CSV dataset, and quarantine its invalid files."""
    return importing.import_dataset(
        spark, options.dataset, options.output, options.splittable
    )


@_register_job("backfill", "store", "imports")
def _backfill(spark: SparkSession, options: Options) -> DataFrame:
    """Backfill daily records, time blocks and habit records from imported days never logged."""
    imported_days = Store(spark, options.imports)[importing.IMPORTED_DAYS]
    now = datetime.now(UTC).replace(tzinfo=None)
    return backfilling.backfill_days(Store(spark, options.store), imported_days, now)


@_register_job("export", "tables", "output", "--start", "--end", "--overwrite")
def _export(spark: SparkSession, options: Options) -> None:
    """Write the daily table as a CSV dataset."""
    daily_df = daily.daily_table(
        open_tables(spark, options.tables), Period(options.start, options.end)
    )
    print(importing.export_dataset(daily_df, options.output, options.overwrite))


@_register_job(
    "generate",
    "tables",
    "output",
    "--start",
    "--end",
    "--today",
    "--seed",
    "--overwrite",
)
def _generate(spark: SparkSession, options: Options) -> None:
    """Write a synthetic starter dataset for every user."""
    users = open_tables(spark, options.tables)["app_users"]
    period = Period.for_report(options.today, options.start, options.end)
    daily_df = synthetic.with_missing_values(
        synthetic.generate_days(users, period, options.seed), options.seed
    )
    print(importing.export_dataset(daily_df, options.output, options.overwrite))


@_register_job(
    "train",
    *("tables", "models", "--mode", "--source", "--dataset", "--test-fraction"),
    *("--forest-depth", "--forest-bins"),
)
def _train(spark: SparkSession, options: Options) -> DataFrame:
    """Train, select and save the pooled models shared by all users."""
    tables = _load_tables_with_dataset(spark, options)
    modes = _get_modes(options)
    tree_settings = override_forest_settings(options.forest_depth, options.forest_bins)
    return training.train_models(
        spark,
        tables,
        options.models,
        modes,
        options.source,
        options.test_fraction,
        tree_settings,
    )


@_register_job("train-personal", "tables", "models")
def _train_personal(spark: SparkSession, options: Options) -> DataFrame:
    """Train, select and save a planning model for each user with enough history."""
    return training.train_personal_models(
        spark, open_tables(spark, options.tables), options.models
    )


@_register_job("retrain", "tables", "models")
def _retrain(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate the personal models, and retrain those whose user's daily data has changed."""
    return training.retrain_stale_models(
        spark, open_tables(spark, options.tables), options.models
    )


@_register_job("cold-start", "dataset", "tables", "feeds", "models", "output")
def _cold_start(spark: SparkSession, options: Options) -> DataFrame:
    """Train the planning models on a dataset alone, and serve all prediction requests with them."""
    tables = _load_tables_with_dataset(spark, options)
    feeds = Export(spark, options.feeds)
    return forecasting.start_serving(
        tables, feeds["predict_requests"], options.models, options.output
    )


@_register_job("compare", "models", "--mode")
def _compare(spark: SparkSession, options: Options) -> DataFrame:
    """Show the metrics recorded when the saved models were trained."""
    return training.saved_comparison(spark, options.models, _get_modes(options))


@_register_job("evaluate", "tables", "models", "output", "--mode", "--dataset")
def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Evaluate saved models on the current data."""
    tables = _load_tables_with_dataset(spark, options)
    modes = _get_modes(options)
    return evaluating.evaluate_models(
        spark, tables, options.models, options.output, modes
    )


@_register_job("predict", "tables", "feeds", "models", "output")
def _predict(spark: SparkSession, options: Options) -> DataFrame:
    """Serve all prediction requests."""
    tables = open_tables(spark, options.tables)
    feeds = Export(spark, options.feeds)
    return forecasting.answer_requests(
        tables, feeds["predict_requests"], options.models, options.output
    )


@_register_job("forecast", "tables", "models", "output", "--today", "--personal")
def _forecast(spark: SparkSession, options: Options) -> DataFrame:
    """Forecast today's score for every user."""
    write_pooled = forecasting.write_morning_forecast
    write_personal = forecasting.write_personal_forecast
    return (write_personal if options.personal else write_pooled)(
        spark,
        open_tables(spark, options.tables),
        options.today,
        options.models,
        options.output,
    )


@_register_job(
    "stream", "stream", "inbox", "export", "output", "--models", "--today", "--follow"
)
def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming query that updates a table from new files in an inbox folder."""
    if options.stream == "forecasts" and not options.models:
        raise DataError("the forecasts stream needs --models")
    inbox = Export(spark, options.inbox)
    export = Export(spark, options.export)
    output = options.output
    writer = {
        "habit-records": lambda: commands.habit_record_stream(inbox, export, output),
        "daily-records": lambda: commands.daily_record_stream(inbox, export, output),
        "block-admission": lambda: commands.block_admission_stream(
            inbox, export, output
        ),
        "block-totals": lambda: totals.block_total_stream(inbox, output),
        "streaks": lambda: totals.streak_stream(
            inbox, export["habits"], options.today, output
        ),
        "daily-table": lambda: totals.daily_table_stream(
            inbox, export["habits"], output
        ),
        "uploads": lambda: uploads.upload_stream(spark, inbox.folder, output),
        "forecasts": lambda: forecasts.forecast_stream(
            inbox, export, options.models, output
        ),
    }[options.stream]()
    if options.follow:
        writer.start().awaitTermination()
    else:
        sink.catch_up(writer)


@_register_job("nightly", "export", "output", "--today")
def _nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Run the full nightly pipeline, resuming after the last completed stage."""
    return nightly.run_nightly(spark, options.export, options.output, options.today)


@_register_job(
    "query",
    *("query", "tables", "--start", "--end", "--today", "--models", "--output"),
    *("--user", "--habit", "--block", "--archived"),
)
def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run any listing, audit or other query by name."""
    query = queries.by_name()[options.query]
    source = options.tables
    module_name = query.__module__.rpartition(".")[2]
    if module_name in _PER_USER_QUERY_MODULES:
        habit_id = options.habit if module_name in _PER_HABIT_QUERY_MODULES else None
        source = ScopedTables(open_tables(spark, source), options.user, habit_id)
    result_df = query(spark, source, **_get_query_arguments(query, options))
    for entity in ("user", "habit", "block"):
        if (entity_id := getattr(options, entity)) is not None:
            if f"{entity}_id" not in result_df.columns:
                raise DataError(f"{options.query} has no rows per {entity}")
            result_df = result_df.filter(result_df[f"{entity}_id"] == entity_id)
    return (
        publish_table(result_df, options.output, options.query)
        if options.output
        else result_df
    )


def _get_query_arguments(
    query: Callable[..., DataFrame], options: Options
) -> dict[str, object]:
    """Map CLI options to query kwargs. A bound set in the default period is never left open."""
    parameters = inspect.signature(query).parameters
    if (options.start or options.end) and not parameters.keys() & {"period", "start"}:
        raise DataError(f"{options.query} takes no period")
    if options.archived and "include_archived" not in parameters:
        raise DataError(f"{options.query} has no choice about archived habits")
    end = options.end or options.today
    if "period" in parameters:
        default_period = parameters["period"].default
        if default_period.start:
            return {"period": Period.for_report(options.today, options.start, end)}
        return {
            "period": Period(options.start, end if default_period.end else options.end)
        }
    available_args = {
        "today": end,
        "day": end,
        "start": options.start,
        "model_folder": options.models,
    }
    available_args["include_archived"] = options.archived
    return {name: value for name, value in available_args.items() if name in parameters}


def _get_modes(options: Options) -> list[str]:
    return [options.mode] if options.mode else MODES


def _load_tables_with_dataset(spark: SparkSession, options: Options) -> TableSource:
    tables = open_tables(spark, options.tables)
    if not options.dataset:
        return tables
    lines = dataset_csv.read_lines(spark, options.dataset)
    return {name: tables[name] for name in daily.SOURCE_TABLES} | {
        "daily_imports": lines
    }
