"""Queries and maintenance jobs for the alert table."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from txnrisk.config import AMOUNT_ANOMALY
from txnrisk.deployment import Deployment
from txnrisk.jobs import alert_table
from txnrisk.operators import alert_search, alert_stats, alert_upkeep, investigation
from txnrisk.operators.detection import detect
from txnrisk.operators.segments import SortKey
from txnrisk.session import get_unique_work_dir
from txnrisk.sources.outputs import publish
from txnrisk.sources.tables import read_table

REPORT_TIME = datetime(2026, 3, 30, 18, tzinfo=UTC)

# Alert columns displayed in the live feed.
FEED_COLUMNS = (
    "list_position",
    "seq",
    "alert_id",
    "account_id",
    "reason",
    "detected_at",
    "severity",
    "risk_label",
)


def alerts_by_account(
    spark: SparkSession, data_dir: str, account_id: str = "acct_000000001"
) -> DataFrame:
    """Return all stored alerts for an account, without pagination."""
    return alert_search.filter_by_account(
        read_table(spark, data_dir, "stored_alerts"), account_id
    )


def alerts_by_reason_and_risk(
    spark: SparkSession,
    data_dir: str,
    reason: str | None = AMOUNT_ANOMALY,
    min_risk_pct: float | str | None = 57,
) -> DataFrame:
    """Filter stored alerts by reason and minimum risk percentage (inclusive). An empty value disables that filter."""
    return alert_search.filter_by_reason_and_risk(
        read_table(spark, data_dir, "stored_alerts"), reason, min_risk_pct
    )


def alerts_page(
    spark: SparkSession,
    data_dir: str,
    page: int = 2,
    size: int = alert_search.PAGE_SIZE,
    sort: Sequence[SortKey] = alert_search.NEWEST_FIRST,
) -> DataFrame:
    """Return one page of sorted alerts, with the total element and page counts."""
    return alert_search.page(
        read_table(spark, data_dir, "stored_alerts"), page, size, sort
    )


def account_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the dashboard's account lookups, each with its own filters and sort order."""
    alerts = read_table(spark, data_dir, "stored_alerts")
    lookups = read_table(spark, data_dir, "alert_lookups")
    return alert_search.drilldown(alerts, lookups)


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 alerts by arrival order, for the dashboard's initial load."""
    return alert_stats.with_display_labels(
        alert_search.latest(read_table(spark, data_dir, "alert_log"))
    ).select(*FEED_COLUMNS)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dashboard's alert counts and shares per reason and the overall total. Return the per-reason rows."""
    return alert_table.refresh_dashboard(
        read_table(spark, data_dir, "stored_alerts"),
        get_unique_work_dir(spark, "dashboard"),
    )


def alert_report(
    spark: SparkSession, data_dir: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Write every stored alert with its severity band, risk percentage label and age."""
    report = alert_stats.build_report(
        read_table(spark, data_dir, "stored_alerts"), as_of
    )
    return publish(report, get_unique_work_dir(spark, "alert-report"))


def alert_counts_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored alerts per account and rule, and rank the accounts for investigation."""
    return alert_stats.account_ranking(read_table(spark, data_dir, "stored_alerts"))


def alert_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily alert volume by reason and severity, with the day-over-day change."""
    return alert_stats.daily_trend(read_table(spark, data_dir, "stored_alerts"))


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw an equal-allocation stratified sample for manual review, reproducible from the alert IDs alone."""
    return alert_stats.review_sample(read_table(spark, data_dir, "stored_alerts"))


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each account's alerts into cases."""
    return investigation.group_into_cases(read_table(spark, data_dir, "stored_alerts"))


def alert_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each stored alert with its transaction and the account's previous payment."""
    return investigation.with_evidence(
        read_table(spark, data_dir, "stored_alerts"),
        read_table(spark, data_dir, "txn_log"),
    )


def alert_review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerted transactions that have no verdict yet, ordered by descending exposure."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("stored_alerts", "txn_log", "txn_labels")
    )
    return investigation.review_queue(*tables)


def merchant_alert_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate for each merchant."""
    log = read_table(spark, data_dir, "txn_log")
    alerts = read_table(spark, data_dir, "stored_alerts")
    return investigation.merchant_alert_rates(log, alerts)


def alerts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the alert log into a copy of the alert table by ID. Return each row with its merge outcome."""
    table = Deployment.scratch(spark, "alert-merge").alert_table
    table.rewrite(read_table(spark, data_dir, "stored_alerts"))
    return alert_table.merge_alerts(read_table(spark, data_dir, "alert_log"), table)


def alert_store_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alert table without the duplicates that reprocessing stored under new IDs."""
    alerts = read_table(spark, data_dir, "stored_alerts")
    return alert_table.remove_duplicates(
        alerts, get_unique_work_dir(spark, "alert-dedup")
    )


def alert_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the alert table against a rerun of the rules to find missing, extra and duplicate alerts."""
    expected = detect(read_table(spark, data_dir, "txn_log"))
    return alert_upkeep.reconcile(
        expected, read_table(spark, data_dir, "stored_alerts")
    )
