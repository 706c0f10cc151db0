"""Approximate aggregations with bounded error, for capacity planning and initial baselines."""

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import sketches
from txnrisk.sources.tables import read_table


def amount_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per country, as baselines for accounts with no history."""
    return sketches.amount_quantiles(read_table(spark, data_dir, "txn_log"))


def alert_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the latency from transaction to alert publication, per reason."""
    return sketches.alert_latency(
        read_table(spark, data_dir, "alert_log"), read_table(spark, data_dir, "txn_log")
    )


def active_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and all-time distinct account counts to size the detector's state."""
    return sketches.active_accounts(read_table(spark, data_dir, "txn_log"))


def hot_accounts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts (hot keys) in each log partition."""
    return sketches.hot_accounts(read_table(spark, data_dir, "txn_log"))


def z_threshold_for_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the z-score thresholds that keep the amount rule within given alert rate budgets."""
    return sketches.thresholds_for_budgets(read_table(spark, data_dir, "txn_log"))
