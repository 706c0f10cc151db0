"""Traffic monitoring for the transaction stream, to detect producer stalls, volume spikes and invalid records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.deployment import Deployment
from txnrisk.functions.times import millis_between, window_start
from txnrisk.operators.validation import is_valid
from txnrisk.schemas import INT, LONG, TIMESTAMP, build_struct
from txnrisk.sources.outputs import KeyedTable
from txnrisk.streaming.batches import (
    force_state_commit,
    for_each_batch,
    configure_state_store,
)

WINDOW_MINUTES = 60

TRAFFIC = build_struct(
    window_start=TIMESTAMP,
    log_partition=INT,
    record_count=LONG,
    invalid_count=LONG,
    max_lag_ms=LONG,
)


def get_traffic_table(deployment: Deployment) -> KeyedTable:
    """Return the traffic monitor's output table."""
    return KeyedTable(
        deployment.spark,
        deployment.path("traffic"),
        TRAFFIC,
        ["window_start", "log_partition"],
    )


def build_traffic_monitor(
    transactions_df: DataFrame,
    deployment: Deployment,
    window_minutes: int = WINDOW_MINUTES,
) -> DataStreamWriter:
    """Build a job that upserts traffic metrics per record-time window and log partition.

    The metrics are the record count, the invalid record count and the maximum lag from event time to record time.

    No watermark is set, since it would drop the very records that reveal a stalled producer or clock skew.
    Windows stay open instead, at a cost of one state row each.
    """
    configure_state_store(deployment.spark)
    deployment.require_unchanged("traffic_monitor.window_minutes", window_minutes)
    metrics_df = transactions_df.groupBy(
        window_start("record_ts", window_minutes).alias("window_start"), "log_partition"
    ).agg(
        count("*").alias("record_count"),
        count_if(~is_valid()).alias("invalid_count"),
        F.max(millis_between("ts", "record_ts")).alias("max_lag_ms"),
    )

    def process_batch(batch_df: DataFrame, batch_label: str) -> None:
        table = get_traffic_table(deployment)
        if table.has(batch_label):
            force_state_commit(batch_df)
        else:
            table.upsert(batch_df, batch_label)

    return for_each_batch(
        metrics_df, deployment.progress("traffic_monitor"), process_batch
    ).outputMode("update")
