"""Broker-based monitoring for one environment: process raw records into the alert table and publish the results.

Each job defaults to the topics named after its environment.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, max_by
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.config import DEFAULT_RULES, RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.operators.alert_stats import counts_per_rule
from txnrisk.session import cached, run_concurrently
from txnrisk.sources.outputs import AppendOnlyLog
from txnrisk.sources.records import (
    ALERTS_TOPIC,
    STATUS_OK,
    PROFILES_TOPIC,
    Topics,
    decode_transaction_log,
)
from txnrisk.streaming.alerts import build_alert_consumer, store_alerts
from txnrisk.streaming.batches import for_each_batch
from txnrisk.streaming.detector import build_detector
from txnrisk.streaming.topics import TopicWriter


def build_record_detector(
    records: DataFrame,
    deployment: Deployment,
    environment: str,
    settings: RuleSettings = DEFAULT_RULES,
    topics: Topics | None = None,
) -> DataStreamWriter:
    """Build a detector for an environment's transaction topic, with its own outputs, state and checkpoint."""
    decoded_df = decode_transaction_log(
        records, topics or Topics.of_environment(environment)
    )
    return build_detector(
        decoded_df.drop("record_key", "payload_account_id"),
        deployment.environment(environment),
        settings,
    )


def build_monitoring_writers(
    records: DataFrame,
    deployment: Deployment,
    environment: str,
    settings: RuleSettings = DEFAULT_RULES,
    topics: Topics | None = None,
) -> list[DataStreamWriter]:
    """Build an environment's detector and the consumer that stores its alerts, each with its own checkpoint."""
    env_deployment = deployment.environment(environment)
    alert_consumer = build_alert_consumer(
        env_deployment.alert_log.stream(), env_deployment.alert_table, env_deployment
    )
    return [
        build_record_detector(records, deployment, environment, settings, topics),
        alert_consumer,
    ]


def build_topic_publishers(
    deployment: Deployment,
    environment: str,
    brokers: str | None = None,
    topics: Topics | None = None,
) -> list[DataStreamWriter]:
    """Publish an environment's profile changelog and alert log as binary records, to `brokers` or to topic logs."""
    env_deployment = deployment.environment(environment)
    writer = TopicWriter(
        deployment, topics or Topics.of_environment(environment), brokers
    )

    def build_publisher(topic_kind: str, source_log: AppendOnlyLog) -> DataStreamWriter:
        progress_dir = env_deployment.progress(f"relays/{topic_kind}")
        return for_each_batch(
            source_log.stream(),
            progress_dir,
            lambda batch_df, label: writer.send(batch_df, topic_kind, label),
        )

    return [
        build_publisher(PROFILES_TOPIC, env_deployment.profile_changelog),
        build_publisher(ALERTS_TOPIC, env_deployment.alert_log),
    ]


def build_alert_topic_consumer(
    records: DataFrame,
    deployment: Deployment,
    environment: str,
    topics: Topics | None = None,
) -> DataStreamWriter:
    """Store alerts from any producer on an environment's alert topic, quarantining records that cannot be decoded."""
    env_deployment = deployment.environment(environment)
    is_decoded = col("status") == STATUS_OK

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            rejected_df = batch_df.filter(~is_decoded).select(
                *records.columns, "status"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: store_alerts(
                    batch_df.filter(is_decoded),
                    env_deployment.alert_table,
                    env_deployment,
                    label,
                ),
                lambda: env_deployment.quarantine(
                    "record_consumer", rejected_df, label
                ),
            )

    alerts_df = (topics or Topics.of_environment(environment)).decode(
        records, ALERTS_TOPIC
    )
    return for_each_batch(
        alerts_df, env_deployment.progress("record_consumer"), process_batch
    )


def get_account_status(deployment: Deployment) -> DataFrame:
    """Summarize detector output per account: profile update count, latest profile and alert counts per rule."""
    latest_exprs = (
        max_by(name, "seq").alias(name)
        for name in ("txn_count", "avg_amount", "stddev", "last_country")
    )
    updates_df = deployment.profile_changelog.read()
    profiles_df = updates_df.groupBy("account_id").agg(
        count("*").alias("profile_updates"), *latest_exprs
    )
    alert_counts_df = (
        deployment.alert_log.read().groupBy("account_id").agg(*counts_per_rule())
    )
    return profiles_df.join(alert_counts_df, "account_id", "left").fillna(
        0, alert_counts_df.drop("account_id").columns
    )
