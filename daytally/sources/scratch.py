"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from daytally.errors import StoreError
from daytally.session import is_local
from daytally.sources.files import temporary_folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCOPE_PROPERTY = "daytally.scratch.scope"


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    sc = rows.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def write_scratch_table(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This is slightly more expensive than :func:`materialize`, but enables column pruning and date
    filter pushdown, and gives Spark accurate size statistics for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path that is accessible to all executors."""
    parent_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY) or _shared_folder(
        spark
    )
    return f"{parent_dir.rstrip('/')}/daytally-{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place scratch tables in a temporary directory that is deleted on exit.

    DataFrames created inside the scope cannot be read after it exits, so write results first. The
    scope applies to the current thread and the concurrent jobs it submits, not to other users of
    the session. This is a no-op on a cluster with no checkpoint directory configured.
    """
    if not is_local(spark) and not _get_checkpoint_dir(spark):
        yield
        return
    sc = spark.sparkContext
    previous_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    with temporary_folder(spark, _shared_folder(spark), "daytally-job-") as scope_dir:
        sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_PROPERTY, previous_scope)


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if checkpoint_dir := _get_checkpoint_dir(spark):
        return checkpoint_dir
    if not is_local(spark):
        raise StoreError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="daytally-"))
    return sc.getCheckpointDir()
