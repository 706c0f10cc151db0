"""Streaming jobs that store, publish, list, count and throttle alerts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.deployment import Deployment
from txnrisk.operators import alert_search, alert_stats, cooldown
from txnrisk.operators.alert_upkeep import latest_versions
from txnrisk.operators.keyed import latest_by_key
from txnrisk.schemas import (
    ALERT_LOG,
    DOUBLE,
    LONG,
    STRING,
    get_field_types,
    build_struct,
)
from txnrisk.session import cached, run_concurrently
from txnrisk.sources.json_lines import ALERT_EVENT, to_alert_events
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable, SnapshotTable
from txnrisk.sources.tables import read_files
from txnrisk.streaming.batches import for_each_batch
from txnrisk.streaming.state import StatefulBatch, with_keyed_state

LISTED_ALERT = build_struct(
    list_position=LONG, **get_field_types(ALERT_LOG), severity=STRING, risk_label=STRING
)
ALERT_COUNT_STATE = build_struct(
    alert_id=STRING, seq=LONG, reason=STRING, severity=STRING
)
LIVE_COUNT = build_struct(
    reason=STRING, severity=STRING, alert_count=LONG, share=DOUBLE
)


def store_alerts(
    alerts: DataFrame, table: KeyedTable, deployment: Deployment, label: str
) -> None:
    """Upsert alerts into `table` by ID, then append them to the deployment's feed once the upsert succeeds."""
    table.upsert(latest_versions(alerts), label)
    deployment.feed.append(to_alert_events(alerts), label)


def build_alert_consumer(
    alerts: DataFrame, table: KeyedTable, deployment: Deployment, name: str = "consumer"
) -> DataStreamWriter:
    """Run `store_alerts` on a stream. Each `name` has its own checkpoint; a new one starts from the earliest record."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            store_alerts(batch_df, table, deployment, label)

    return for_each_batch(
        alerts, deployment.progress(f"consumers/{name}"), process_batch
    )


def build_alert_subscription(
    alerts: DataFrame, deployment: Deployment, subscriber: str, connected_at: datetime
) -> DataStreamWriter:
    """Send alerts published at or after `connected_at` to a subscriber as JSON events, without deduplication."""
    events_df = to_alert_events(alerts.filter(col("record_ts") >= lit(connected_at)))
    return events_df.writeStream.format("parquet").options(
        path=deployment.path(f"subscribers/{subscriber}"),
        checkpointLocation=deployment.progress(f"subscribers/{subscriber}"),
    )


def read_sent_events(deployment: Deployment, subscriber: str) -> DataFrame:
    """Read all events sent to a subscriber by `build_alert_subscription`."""
    return read_files(
        deployment.spark, deployment.path(f"subscribers/{subscriber}"), ALERT_EVENT
    )


def get_latest_alerts_table(deployment: Deployment) -> SnapshotTable:
    """Return the output table of `build_latest_alerts_writer`."""
    return SnapshotTable(
        deployment.spark, deployment.path("latest_alerts"), LISTED_ALERT
    )


def build_latest_alerts_writer(
    alerts: DataFrame,
    deployment: Deployment,
    limit: int = alert_search.FEED_LENGTH,
    by_record_time: bool = False,
) -> DataStreamWriter:
    """Maintain a snapshot of the most recently received alerts. The snapshot is the job's only state.

    Set `by_record_time` if `seq` is derived from offsets, which are not comparable across partitions.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table = get_latest_alerts_table(deployment)
        candidates_df = batch_df.select(ALERT_LOG.names).unionByName(
            table.read().select(ALERT_LOG.names)
        )
        table.replace(
            alert_stats.with_display_labels(
                alert_search.latest(candidates_df, limit, by_record_time)
            ),
            label,
        )

    return for_each_batch(alerts, deployment.progress("latest_lister"), process_batch)


def live_counts(deployment: Deployment) -> SnapshotTable:
    """Return the output table of `counter`."""
    return SnapshotTable(deployment.spark, deployment.path("live_counts"), LIVE_COUNT)


def counter(alerts: DataFrame, deployment: Deployment) -> DataStreamWriter:
    """Maintain alert counts by reason and severity. Each alert ID is counted once, under its latest version."""
    group_cols = ["reason", "severity"]

    def process_batch(batch: StatefulBatch) -> None:
        table = live_counts(deployment)
        latest_df = latest_by_key(batch.rows, ["alert_id"])
        superseded_df = batch.state.join(latest_df, "alert_id", "left_semi")
        counts_df = (
            latest_df.select(*group_cols, lit(1).alias("alert_count"))
            .unionByName(
                superseded_df.select(*group_cols, lit(-1).alias("alert_count"))
            )
            .unionByName(table.read().drop("share"))
            .groupBy(*group_cols)
            .agg(F.sum("alert_count").alias("alert_count"))
            .filter(col("alert_count") > 0)
        )
        run_concurrently(
            counts_df.sparkSession,
            lambda: table.replace(alert_stats.with_share(counts_df), batch.label),
            lambda: batch.save(latest_df),
        )

    versions_df = alert_stats.with_severity(alerts).select(ALERT_COUNT_STATE.names)
    return with_keyed_state(
        versions_df,
        ["alert_id"],
        ALERT_COUNT_STATE,
        deployment.progress("counter"),
        process_batch,
    )


def notification_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the output log of `notifier`."""
    return AppendOnlyLog(
        deployment.spark, deployment.path("notifications"), cooldown.NOTIFICATION_SCHEMA
    )


def notifier(
    alerts: DataFrame,
    deployment: Deployment,
    pause_minutes: int = cooldown.COOLDOWN_MINUTES,
) -> DataStreamWriter:
    """Notify at most once per cooldown period for each account and reason, including the suppressed alert count."""

    def process_batch(batch: StatefulBatch) -> None:
        notifications_df, state_df = cooldown.throttle(
            batch.rows, batch.state, pause_minutes
        )
        run_concurrently(
            state_df.sparkSession,
            lambda: notification_log(deployment).append(notifications_df, batch.label),
            lambda: batch.save(state_df),
        )

    return with_keyed_state(
        alerts,
        cooldown.COOLDOWN_KEYS,
        cooldown.COOLDOWN_STATE_SCHEMA,
        deployment.progress("notifier"),
        process_batch,
    )
