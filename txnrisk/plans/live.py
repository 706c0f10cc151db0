"""Plans that run the streaming jobs to completion over a replay of the stored logs.

A replay stops its jobs after each batch and resumes them from their checkpoints for the next one.
"""

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, lower, unix_millis

from txnrisk.deployment import Deployment
from txnrisk.jobs.detection import account_state, detect_load
from txnrisk.operators.alert_stats import reason_summary
from txnrisk.operators.supplied import current_profiles
from txnrisk.plans.alerts import FEED_COLUMNS
from txnrisk.plans.detection import FINDING_COLUMNS
from txnrisk.plans.ingest import TOPIC_FINDING_COLUMNS
from txnrisk.schemas import SEQUENCED_PROFILE
from txnrisk.session import run_concurrently
from txnrisk.sources.records import (
    ALERTS_TOPIC,
    DEFAULT_TOPICS,
    TRANSACTIONS_TOPIC,
    Topics,
    filter_by_topic,
)
from txnrisk.sources.replay import Replay, split_by_seq_range
from txnrisk.sources.tables import read_table
from txnrisk.streaming import alerts, detector, enrichment, monitor, supplied, traffic
from txnrisk.streaming.topics import (
    get_keyed_alert_log,
    get_injected_anomaly_log,
    build_transaction_producer,
    build_topic_detector,
    get_topic_log,
    build_topic_scorer,
)

ENVIRONMENTS = ("prod", "staging")
PRODUCTION_TOPICS = Topics.of_environment("prod")
SUBSCRIBER = "dashboard"
CONNECTED_AT = datetime(2026, 3, 16, tzinfo=UTC)


def _create_replay(spark: SparkSession, data_dir: str, *tables: str) -> Replay:
    """Create a replay of the given tables in `seq` order."""
    return Replay(*(read_table(spark, data_dir, table) for table in tables))


def _create_topic_replay(
    spark: SparkSession, data_dir: str, kind: str, environment: str
) -> Replay:
    """Create a replay that simulates a subscription to a single topic."""
    return Replay(
        filter_by_topic(read_table(spark, data_dir, "topic_records"), kind, environment)
    )


def _create_input_topics_replay(
    spark: SparkSession, data_dir: str, topics: Topics
) -> Replay:
    """Create a combined replay of the transaction and profile topics."""
    is_input = col("topic").isin(topics.transactions_topic, topics.profiles_topic)
    return Replay(read_table(spark, data_dir, "topic_records").filter(is_input))


def detect_fraud_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud on the transaction stream, keeping a profile per account, and return the written alerts."""
    deployment = Deployment.scratch(spark, "detector")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(detector.build_detector(*replay.streams, deployment))
    return deployment.alert_log.read().drop("record_ts")


def detect_fraud_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the detector halfway through the replay and return each account's status across both runs."""
    deployment = Deployment.scratch(spark, "restart")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(detector.build_detector(*replay.streams, deployment), up_to=0.5)
        replay.feed(detector.build_detector(*replay.streams, deployment))
    return monitor.get_account_status(deployment)


def detect_fraud_handover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the older half of the log in batch, stream the rest from that state and return the shared alert log."""
    deployment = Deployment.scratch(spark, "handover")
    backfill_log, live_log = split_by_seq_range(
        read_table(spark, data_dir, "txn_log"), 2
    )
    replay, _ = run_concurrently(
        spark,
        lambda: Replay(live_log),
        lambda: detect_load(backfill_log, "backfill", deployment),
    )
    with replay:
        replay.feed(
            detector.build_detector(
                *replay.streams,
                deployment,
                initial_state=account_state(deployment).read()
            )
        )
    return deployment.alert_log.read().drop("record_ts")


def records_to_dashboard_stream(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Decode raw records, detect fraud, store the alerts and return the alert table's statistics per reason."""
    deployment = Deployment.scratch(spark, "monitor")
    with _create_topic_replay(
        spark, data_dir, TRANSACTIONS_TOPIC, environment
    ) as replay:
        replay.feed(
            *monitor.build_monitoring_writers(*replay.streams, deployment, environment)
        )
    return reason_summary(deployment.environment(environment).alert_table.read())


def isolated_environments_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run isolated production and staging detectors concurrently and return account status per environment."""
    deployment = Deployment.scratch(spark, "environments")

    def run_detector(environment: str) -> None:
        with _create_topic_replay(
            spark, data_dir, TRANSACTIONS_TOPIC, environment
        ) as replay:
            replay.feed(
                monitor.build_record_detector(*replay.streams, deployment, environment)
            )

    def read_account_status(environment: str) -> DataFrame:
        accounts = monitor.get_account_status(deployment.environment(environment))
        return accounts.select(lit(environment).alias("environment"), "*")

    run_concurrently(
        spark, *(partial(run_detector, environment) for environment in ENVIRONMENTS)
    )
    combined_status = reduce(
        DataFrame.unionByName, map(read_account_status, ENVIRONMENTS)
    )
    return combined_status.drop("profile_updates", "stddev", "last_country")


def transaction_producer_stream(
    spark: SparkSession, data_dir: str, topics: Topics = DEFAULT_TOPICS
) -> DataFrame:
    """Stream transactions to their topic, injecting anomalies into some, and return the published records."""
    deployment = Deployment.scratch(spark, "producer")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(build_transaction_producer(*replay.streams, deployment, topics))
    published = topics.decode(
        get_topic_log(deployment, topics.transactions_topic).read(), TRANSACTIONS_TOPIC
    )
    injection_flags = (
        col(name).eqNullSafe(True).alias(name)
        for name in ("amount_injected", "geo_injected")
    )
    payload_hex = lower(F.hex("payload")).alias("payload_hex")
    return published.join(
        get_injected_anomaly_log(deployment).read(), "seq", "left"
    ).select(
        "seq",
        "topic",
        "record_key",
        "log_partition",
        "amount",
        "city",
        "country",
        *injection_flags,
        payload_hex
    )


def detect_fraud_topics_stream(
    spark: SparkSession, data_dir: str, topics: Topics = PRODUCTION_TOPICS
) -> DataFrame:
    """Run topic-to-topic detection, sharing the profile topic with other producers, and return the published alerts."""
    deployment = Deployment.scratch(spark, "topic-detector")
    with _create_input_topics_replay(spark, data_dir, topics) as replay:
        replay.feed(build_topic_detector(*replay.streams, deployment, topics))
    published = topics.decode(
        get_topic_log(deployment, topics.alerts_topic).read(), ALERTS_TOPIC
    )
    return published.select(
        *TOPIC_FINDING_COLUMNS[:3], "alert_id", *TOPIC_FINDING_COLUMNS[3:]
    )


def score_with_profile_topic_stream(
    spark: SparkSession, data_dir: str, topics: Topics = PRODUCTION_TOPICS
) -> DataFrame:
    """Score the raw transaction topic stream against the raw profile topic stream and return the written alerts."""
    deployment = Deployment.scratch(spark, "topic-scoring")
    with _create_input_topics_replay(spark, data_dir, topics) as replay:
        replay.feed(build_topic_scorer(*replay.streams, deployment, topics))
    return (
        get_keyed_alert_log(deployment)
        .read()
        .select(*TOPIC_FINDING_COLUMNS, "profile_seq")
    )


def profile_changelog_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a profile per account with no state timeout, publish every update and return the changelog."""
    deployment = Deployment.scratch(spark, "profiler")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(
            detector.build_profile_changelog_writer(*replay.streams, deployment)
        )
    return deployment.profile_changelog.read()


def velocity_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions per account and two-minute window, with no grace period, and return the final counts."""
    deployment = Deployment.scratch(spark, "windows")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(detector.window_counter(*replay.streams, deployment))
    return detector.window_table(deployment).read()


def transaction_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the transaction stream and return the resulting log."""
    deployment = Deployment.scratch(spark, "dedup")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(detector.deduplicator(*replay.streams, deployment))
    return detector.clean_log(deployment).read()


def traffic_monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track hourly record counts, invalid record counts and lag per log partition, and return the final metrics."""
    deployment = Deployment.scratch(spark, "traffic")
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(traffic.build_traffic_monitor(*replay.streams, deployment))
    return traffic.get_traffic_table(deployment).read()


def profile_table_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current profile table from the changelog stream and return the final table."""
    deployment = Deployment.scratch(spark, "profile-table")
    with _create_replay(spark, data_dir, "profile_log") as replay:
        replay.feed(supplied.build_profile_table_writer(*replay.streams, deployment))
    return supplied.profile_table(deployment).read().select(SEQUENCED_PROFILE.names)


def score_with_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transaction stream against a static snapshot of external profiles and return the written alerts."""
    deployment = Deployment.scratch(spark, "snapshot-scoring")
    profiles = current_profiles(read_table(spark, data_dir, "profile_log"))
    with _create_replay(spark, data_dir, "txn_log") as replay:
        replay.feed(
            supplied.build_snapshot_scorer(*replay.streams, profiles, deployment)
        )
    return deployment.alert_log.read().select(*FINDING_COLUMNS)


def score_with_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the transaction stream against the profile changelog stream and return the written alerts."""
    deployment = Deployment.scratch(spark, "history-scoring")
    with _create_replay(spark, data_dir, "txn_log", "profile_log") as replay:
        replay.feed(supplied.build_history_scorer(*replay.streams, deployment))
    return (
        supplied.get_traced_alert_log(deployment)
        .read()
        .select(*FINDING_COLUMNS, "profile_seq")
    )


def alert_consumer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming alerts into a copy of the alert table, forward them to the feed and return the final table."""
    deployment = Deployment.scratch(spark, "consumer")
    table = deployment.alert_table
    table.rewrite(read_table(spark, data_dir, "stored_alerts"))
    with _create_replay(spark, data_dir, "alert_log") as replay:
        replay.feed(
            alerts.build_alert_consumer(*replay.streams, table, deployment), up_to=0.5
        )
        replay.feed(alerts.build_alert_consumer(*replay.streams, table, deployment))
    return table.read()


def alert_topic_consumer_stream(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Decode an environment's raw alert topic, write it to an empty alert table and the feed, and return the table."""
    deployment = Deployment.scratch(spark, "record-consumer")
    with _create_topic_replay(spark, data_dir, ALERTS_TOPIC, environment) as replay:
        replay.feed(
            monitor.build_alert_topic_consumer(*replay.streams, deployment, environment)
        )
    return deployment.environment(environment).alert_table.read()


def alert_feed_stream(
    spark: SparkSession, data_dir: str, connected_at: datetime = CONNECTED_AT
) -> DataFrame:
    """Push alerts to a subscriber as JSON events, skipping those before `connected_at`, and return the events."""
    deployment = Deployment.scratch(spark, "feed")
    with _create_replay(spark, data_dir, "alert_log") as replay:
        replay.feed(
            alerts.build_alert_subscription(
                *replay.streams, deployment, SUBSCRIBER, connected_at
            )
        )
    return alerts.read_sent_events(deployment, SUBSCRIBER)


def latest_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest 50 alerts by arrival order and return the final table."""
    deployment = Deployment.scratch(spark, "latest")
    with _create_replay(spark, data_dir, "alert_log") as replay:
        replay.feed(alerts.build_latest_alerts_writer(*replay.streams, deployment))
    return alerts.get_latest_alerts_table(deployment).read().select(*FEED_COLUMNS)


def alert_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain alert counts by reason and severity, deduplicated by alert ID, and return the final counts."""
    deployment = Deployment.scratch(spark, "counts")
    with _create_replay(spark, data_dir, "alert_log") as replay:
        replay.feed(alerts.counter(*replay.streams, deployment))
    return alerts.live_counts(deployment).read()


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle notifications to one every 30 minutes per account and reason, and return the notification log."""
    deployment = Deployment.scratch(spark, "cooldown")
    with _create_replay(spark, data_dir, "alert_log") as replay:
        replay.feed(alerts.notifier(*replay.streams, deployment))
    return alerts.notification_log(deployment).read()


def alert_transaction_join_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming alerts with details from the transaction stream and return every alert, matched or not."""
    deployment = Deployment.scratch(spark, "enrichment")
    alert_log = read_table(spark, data_dir, "alert_log")
    txn_log = read_table(spark, data_dir, "txn_log")
    with Replay(alert_log, txn_log, order=unix_millis("record_ts")) as replay:
        replay.feed(enrichment.build_alert_enricher(*replay.streams, deployment))
    enrichment.flush_pending_alerts(deployment, alert_log, txn_log)
    return enrichment.get_enriched_alert_log(deployment).read()
