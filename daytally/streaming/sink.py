"""Exactly-once streaming sink that writes to a store."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from daytally.sources.store import TableChange, Store

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def create_store_writer(
    updates_df: DataFrame,
    store_path: str,
    build_changes: Callable[[DataFrame, Store], Mapping[str, TableChange]],
) -> DataStreamWriter:
    """Create an unstarted stream writer that commits each micro-batch as one store version.

    Each version records its batch ID for idempotency. If the query stops between the store commit
    and Spark's own commit, the replayed batch only rebuilds Spark's state and is not published again.
    """
    spark = updates_df.sparkSession

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(spark, store_path)
        if batch_id <= store.properties.get("last_batch", -1):
            batch_df.write.format("noop").mode("append").save()
            return
        with _inherit_aqe_setting(spark, batch_df.sparkSession):
            store.publish(build_changes(batch_df, store), last_batch=batch_id)

    writer = updates_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return writer.option("checkpointLocation", f"{store_path}/checkpoint")


def catch_up(writer: DataStreamWriter) -> None:
    """Run a stream until it has processed all currently available files."""
    writer.trigger(availableNow=True).start().awaitTermination()


@contextmanager
def _inherit_aqe_setting(
    spark: SparkSession, stream_session: SparkSession
) -> Iterator[None]:
    """Temporarily apply the parent session's AQE setting to the stream's session.

    Spark disables AQE for stateful streams, but the joins within a micro-batch need it.
    """
    previous_value = stream_session.conf.get(_AQE_ENABLED_KEY)
    stream_session.conf.set(_AQE_ENABLED_KEY, spark.conf.get(_AQE_ENABLED_KEY))
    try:
        yield
    finally:
        stream_session.conf.set(_AQE_ENABLED_KEY, previous_value)
