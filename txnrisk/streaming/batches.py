"""Helpers for applying batch operators to streaming micro-batches."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.session import overridden

# Overrides for a streaming query's private session. Caches last only one micro-batch, so compression is not worth
# the cost, and caching must not prevent a small batch from being coalesced into a few files.
MICRO_BATCH_SETTINGS = {
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join opens four state stores per partition, and each would preallocate megabytes of disk regardless of size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

_AQE_ENABLED_KEY = "spark.sql.adaptive.enabled"


def configure_state_store(spark: SparkSession) -> None:
    """Apply RocksDB state store defaults to unset options, since state that never expires outgrows the heap."""
    for key, value in STATE_STORE_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def force_state_commit(batch_df: DataFrame) -> None:
    """Consume the whole micro-batch so the state store commits. Required even on a retry with nothing to write."""
    batch_df.count()


def aggregate_while_caching(batch_df: DataFrame, *agg_exprs: Column) -> Row:
    """Aggregate a micro-batch in the stage that populates its cache. AQE is disabled to avoid a second pass."""
    with overridden(batch_df.sparkSession, {_AQE_ENABLED_KEY: "false"}):
        return batch_df.agg(*agg_exprs).first()


def for_each_batch(
    stream_df: DataFrame,
    progress_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call `batch_handler` with each micro-batch and a label for its outputs, checkpointing under `progress_dir`.

    Labels are stable across retries and unique across micro-batches and queries. Spark disables AQE for stateful
    queries, so the session's original setting is restored for the batch queries in `batch_handler`.
    """
    conf_overrides = {
        **MICRO_BATCH_SETTINGS,
        _AQE_ENABLED_KEY: stream_df.sparkSession.conf.get(_AQE_ENABLED_KEY),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with overridden(spark, conf_overrides):
            batch_handler(
                batch_df,
                f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
            )

    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{progress_dir}/checkpoint"
    )
