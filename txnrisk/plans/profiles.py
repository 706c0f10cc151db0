"""Plans for account profiles, either built from transactions or supplied by an external system."""

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.deployment import Deployment
from txnrisk.jobs.detection import merge_profile_load, profile_summaries
from txnrisk.operators import baselines, profiles, supplied
from txnrisk.plans.detection import FINDING_COLUMNS
from txnrisk.session import get_unique_work_dir
from txnrisk.sources.outputs import publish
from txnrisk.sources.tables import read_table

# Inclusive `record_ts` lower bounds of the second and third incremental loads.
LOAD_BOUNDARIES = (datetime(2026, 3, 11, tzinfo=UTC), datetime(2026, 3, 21, tzinfo=UTC))


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's all-time spending statistics and last known location."""
    return profiles.account_profiles(read_table(spark, data_dir, "txn_log"))


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the account's updated profile after each transaction."""
    return profiles.profile_history(read_table(spark, data_dir, "txn_log"))


def profiles_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    boundaries: tuple[datetime, ...] = LOAD_BOUNDARIES,
) -> DataFrame:
    """Merge the log into a stored profile table in incremental loads split by `record_ts`, and return the result."""
    txn_log = read_table(spark, data_dir, "txn_log")
    deployment = Deployment.scratch(spark, "profile-loads")
    boundary_filters = [
        lit(False),
        *(col("record_ts") < lit(boundary) for boundary in boundaries),
        lit(True),
    ]
    for load_index, (before_start, before_end) in enumerate(pairwise(boundary_filters)):
        merge_profile_load(
            txn_log.filter(~before_start & before_end), f"load-{load_index}", deployment
        )
    return profiles.to_profiles(profile_summaries(deployment).read()).select(
        "account_id",
        "txn_count",
        "total_amount",
        "avg_amount",
        "stddev",
        "last_seq",
        "last_city",
        "last_country",
        "last_transaction_ts",
    )


def clipped_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-account baselines, removing outliers by sigma clipping."""
    return baselines.clipped_baselines(read_table(spark, data_dir, "txn_log"))


def profile_table_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the external changelog into the current profile table, applying deletes, and write it."""
    snapshot = supplied.current_profiles(read_table(spark, data_dir, "profile_log"))
    return publish(snapshot, get_unique_work_dir(spark, "current-profiles"))


def score_with_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amount and travel rules using each account's current external profile."""
    snapshot = supplied.current_profiles(read_table(spark, data_dir, "profile_log"))
    return supplied.score_with_snapshot(
        read_table(spark, data_dir, "txn_log"), snapshot
    ).select(*FINDING_COLUMNS)


def score_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the amount and travel rules using the external profile as of each transaction's arrival."""
    txn_log = read_table(spark, data_dir, "txn_log")
    changelog = read_table(spark, data_dir, "profile_log")
    return supplied.score_with_history(txn_log, changelog).select(
        *FINDING_COLUMNS, "profile_seq"
    )


def profile_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count external profile updates with state loss, missing locations or inconsistent statistics, per account."""
    return supplied.audit_changelog(read_table(spark, data_dir, "profile_log"))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each account's external profile with its observed spending to find stale or missing baselines."""
    snapshot = supplied.current_profiles(read_table(spark, data_dir, "profile_log"))
    return supplied.profile_drift(read_table(spark, data_dir, "txn_log"), snapshot)
