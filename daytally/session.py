"""SparkSession setup and helpers for running Spark jobs."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import explode, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_SERVICE_PREFIXES = ("yarn.", "mapreduce.jobhistory.", "hadoop.http.", "ha.")


def build_session(
    master: str | None = None, configs: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("daytally").config(
        map={**_SETTINGS, **(configs or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark):
        _unset_cluster_service_configs(spark)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def run_jobs_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark jobs in a thread pool to improve core utilization.

    The jobs inherit the caller's job group and are cancelled with it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def collect_all(dfs: Sequence[DataFrame]) -> list[list[Row]]:
    """Collect several small aggregate DataFrames concurrently."""
    return run_jobs_concurrently(dfs[0].sparkSession, lambda df: df.collect(), dfs)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for stages whose cost is not reflected in data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema, for UDFs that build their own record batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few in-memory records. Missing fields become null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema(ddl)), ddl
    )


def create_names_df(
    spark: SparkSession, names: Sequence[str], column: str
) -> DataFrame:
    """Create one row per name, to union in before a ``groupBy`` so that every name has a group."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(names))).alias(column)
    )


def register_pickle_by_value() -> None:
    """Pickle this package's functions by value, so executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[__package__])


def _unset_cluster_service_configs(spark: SparkSession) -> None:
    """Unset Hadoop configs unused in local mode, since every scan and write serializes them all."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for prefix in _CLUSTER_SERVICE_PREFIXES:
        for suffix in list(hadoop_conf.getPropsWithPrefix(prefix)):
            hadoop_conf.unset(prefix + suffix)
