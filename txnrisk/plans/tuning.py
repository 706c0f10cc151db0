"""Rule evaluation and parameter tuning."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import (
    DEFAULT_INJECTION,
    DEFAULT_RULES,
    InjectionSettings,
    RuleSettings,
)
from txnrisk.jobs.evaluation import run_backtest
from txnrisk.operators import injection, investigation, tuning, velocity
from txnrisk.session import get_unique_work_dir
from txnrisk.sources.outputs import publish
from txnrisk.sources.tables import read_table

CANDIDATE_RULES = RuleSettings(
    velocity_threshold=6, window_minutes=7, z_threshold=3.5, max_travel_minutes=90
)


def inject_anomalies(
    spark: SparkSession, data_dir: str, settings: InjectionSettings = DEFAULT_INJECTION
) -> DataFrame:
    """Inject labelled amount and location anomalies into a subset of transactions and write the result."""
    injected_df = injection.inject_anomalies(
        read_table(spark, data_dir, "txn_log"), settings
    )
    return publish(injected_df, get_unique_work_dir(spark, "injected"))


def injection_backtest(
    spark: SparkSession, data_dir: str, settings: InjectionSettings = DEFAULT_INJECTION
) -> DataFrame:
    """Backtest the rules against injected anomalies and return each row with its injection labels and alerts."""
    return run_backtest(
        read_table(spark, data_dir, "txn_log"),
        get_unique_work_dir(spark, "backtest"),
        settings,
    )


def rule_settings_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert volume per rule for each candidate setting."""
    candidates = tuning.iter_candidate_settings(
        read_table(spark, data_dir, "rule_settings")
    )
    return tuning.settings_sweep(read_table(spark, data_dir, "txn_log"), candidates)


def rule_change_impact(
    spark: SparkSession, data_dir: str, candidate: RuleSettings = CANDIDATE_RULES
) -> DataFrame:
    """Return the alerts gained and lost by switching from the default to the candidate settings."""
    return tuning.change_impact(
        read_table(spark, data_dir, "txn_log"), DEFAULT_RULES, candidate
    )


def stale_profile_impact(
    spark: SparkSession,
    data_dir: str,
    refresh_seconds: int = tuning.PROFILE_REFRESH_SECONDS,
) -> DataFrame:
    """Return the amount and travel alerts gained and lost if profiles refresh only every `refresh_seconds`."""
    return tuning.stale_profile_impact(
        read_table(spark, data_dir, "txn_log"), refresh_seconds
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and total transaction amount for each combination of triggered rules."""
    return tuning.rule_overlap(read_table(spark, data_dir, "txn_log"))


def rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against reviewed fraud labels."""
    return tuning.rule_quality(
        read_table(spark, data_dir, "txn_log"),
        read_table(spark, data_dir, "txn_labels"),
    )


def fraud_detection_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and amount of fraudulent transactions before the first alert, per defrauded account."""
    log_df = read_table(spark, data_dir, "txn_log")
    labels_df = read_table(spark, data_dir, "txn_labels")
    return investigation.detection_delay(log_df, labels_df)


def z_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount rule's precision and recall at z-score thresholds from 2 to 10."""
    return tuning.threshold_curve(
        read_table(spark, data_dir, "txn_log"),
        read_table(spark, data_dir, "txn_labels"),
    )


def event_time_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify alerts caused or suppressed by late and duplicate records."""
    return tuning.event_time_replay(read_table(spark, data_dir, "txn_log"))


def late_data_grace_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late transactions dropped by the velocity rule for grace periods from zero to one day."""
    return velocity.grace_report(read_table(spark, data_dir, "txn_log"))


def country_corridors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize travel rule violations and time between transactions for each country pair."""
    return investigation.country_corridors(read_table(spark, data_dir, "txn_log"))
