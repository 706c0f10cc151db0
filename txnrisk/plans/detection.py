"""Batch queries that apply the three fraud rules to the transaction log."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.deployment import Deployment
from txnrisk.jobs.detection import backfill, detect_load
from txnrisk.operators import baselines, detection, velocity
from txnrisk.sources.replay import split_by_seq_range
from txnrisk.sources.tables import read_table

# Alert columns returned by the single-rule queries, which omit the alert ID.
FINDING_COLUMNS = (
    "seq",
    "reason",
    "transaction_id",
    "account_id",
    "risk_score",
    "detected_at",
)

INCREMENTAL_LOADS = 3


def detect_fraud_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill alerts and account profiles from the full history. Return the written alerts."""
    return backfill(
        read_table(spark, data_dir, "txn_log"), Deployment.scratch(spark, "backfill")
    )


def detect_fraud_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run detection in three incremental loads, each using only its own rows and saved state. Return all alerts."""
    log = read_table(spark, data_dir, "txn_log")
    deployment = Deployment.scratch(spark, "loads")
    for load_index, load_df in enumerate(split_by_seq_range(log, INCREMENTAL_LOADS)):
        detect_load(load_df, f"load-{load_index}", deployment)
    return deployment.alert_log.read().select(*FINDING_COLUMNS)


def velocity_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late transactions per account and two-minute window, with the last on-time transaction ID."""
    return velocity.window_counts(read_table(spark, data_dir, "txn_log"))


def velocity_running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's running count within its account's window, or flag it as late."""
    return velocity.running_counts(read_table(spark, data_dir, "txn_log"))


def velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on an account's fifth and subsequent transactions within a two-minute window."""
    alerts = velocity.velocity_alerts(read_table(spark, data_dir, "txn_log"))
    return alerts.select(*FINDING_COLUMNS, "window_start", "txn_count")


def velocity_alerts_partition_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return velocity alerts using record-time windows and a watermark shared by all accounts in a log partition."""
    return velocity.partition_clock_alerts(read_table(spark, data_dir, "txn_log"))


def sliding_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in a two-minute sliding window, flagging those missed due to window boundaries or late data."""
    return velocity.sliding_alerts(read_table(spark, data_dir, "txn_log"))


def amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the account's prior amounts."""
    return detection.amount_zscores(read_table(spark, data_dir, "txn_log"))


def amount_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on amounts more than three standard deviations from the mean of the account's prior amounts."""
    return detection.amount_alerts(read_table(spark, data_dir, "txn_log")).select(
        *FINDING_COLUMNS, "amount", "z_score"
    )


def rolling_amount_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against the account's trailing seven-day window."""
    return baselines.rolling_zscores(read_table(spark, data_dir, "txn_log"))


def geo_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with the account's previous location and the elapsed minutes."""
    return detection.geo_transitions(read_table(spark, data_dir, "txn_log"))


def geo_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert when an account's consecutive transactions are in different countries and less than an hour apart."""
    return detection.geo_alerts(read_table(spark, data_dir, "txn_log")).select(
        *FINDING_COLUMNS, "last_country", "country"
    )
