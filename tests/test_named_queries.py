"""Tests that every named query handles empty tables and matches its reference SQL, where one exists."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LOW_THRESHOLD_CONF, assert_matches_sql
from txnrisk.cli import get_named_queries
from txnrisk.plans import (
    alerts,
    alerts_sql,
    detection,
    detection_sql,
    estimates,
    ingest,
    ingest_sql,
    learning,
    learning_sql,
    live,
    live_sql,
    profiles,
    profiles_sql,
    tuning,
    tuning_sql,
)

MAX_CONCURRENT_QUERIES = 6

SQL_BY_QUERY = {
    detection.detect_fraud_batch: detection_sql.FRAUD_ALERTS,
    detection.detect_fraud_incremental: detection_sql.FRAUD_FINDINGS,
    detection.velocity_windows: detection_sql.VELOCITY_WINDOWS,
    detection.velocity_running_counts: detection_sql.VELOCITY_RUNNING_COUNTS,
    detection.velocity_alerts: detection_sql.VELOCITY_ALERTS,
    detection.velocity_alerts_partition_clock: detection_sql.PARTITION_CLOCK_ALERTS,
    detection.sliding_velocity_alerts: detection_sql.SLIDING_VELOCITY_ALERTS,
    detection.amount_zscores: detection_sql.AMOUNT_ZSCORES,
    detection.amount_alerts: detection_sql.AMOUNT_ALERTS,
    detection.rolling_amount_zscores: detection_sql.ROLLING_AMOUNT_ZSCORES,
    detection.geo_transitions: detection_sql.GEO_TRANSITIONS,
    detection.geo_alerts: detection_sql.GEO_ALERTS,
    profiles.account_profiles: profiles_sql.ACCOUNT_PROFILES,
    profiles.profile_history: profiles_sql.PROFILE_HISTORY,
    profiles.profiles_incremental_merge: profiles_sql.MERGED_PROFILES,
    profiles.clipped_baselines: profiles_sql.CLIPPED_BASELINES,
    profiles.profile_table_latest: profiles_sql.CURRENT_PROFILES,
    profiles.score_with_snapshot: profiles_sql.SNAPSHOT_ALERTS,
    profiles.score_with_history: profiles_sql.HISTORY_ALERTS,
    profiles.profile_log_audit: profiles_sql.PROFILE_LOG_AUDIT,
    profiles.profile_drift: profiles_sql.PROFILE_DRIFT,
    ingest.transactions_validate: ingest_sql.VALIDATION_VERDICTS,
    ingest.transaction_json_roundtrip: ingest_sql.VALID_TRANSACTIONS,
    ingest.resent_transactions: ingest_sql.RESENT_TRANSACTIONS,
    alerts.alerts_by_account: alerts_sql.ALERTS_OF_ACCOUNT,
    alerts.alerts_by_reason_and_risk: alerts_sql.ALERTS_OF_REASON_AND_RISK,
    alerts.alerts_page: alerts_sql.ALERTS_PAGE,
    alerts.account_drilldown: alerts_sql.ACCOUNT_DRILLDOWN,
    alerts.latest_alerts: alerts_sql.LATEST_ALERTS,
    alerts.dashboard_refresh: alerts_sql.REASON_CHART,
    alerts.alert_report: alerts_sql.ALERT_REPORT,
    alerts.alert_counts_by_account: alerts_sql.ACCOUNT_RANKING,
    alerts.alert_daily_trend: alerts_sql.DAILY_TREND,
    alerts.alert_review_sample: alerts_sql.REVIEW_SAMPLE,
    alerts.alert_cases: alerts_sql.ALERT_CASES,
    alerts.alert_evidence: alerts_sql.ALERT_EVIDENCE,
    alerts.alert_review_queue: alerts_sql.REVIEW_QUEUE,
    alerts.merchant_alert_rates: alerts_sql.MERCHANT_ALERT_RATES,
    alerts.alerts_upsert: alerts_sql.MERGED_ALERTS,
    alerts.alert_store_dedup: alerts_sql.DEDUPLICATED_ALERTS,
    alerts.alert_reconciliation: alerts_sql.ALERT_RECONCILIATION,
    tuning.rule_settings_sweep: tuning_sql.SETTINGS_SWEEP,
    tuning.rule_change_impact: tuning_sql.CHANGE_IMPACT,
    tuning.stale_profile_impact: tuning_sql.STALE_PROFILE_IMPACT,
    tuning.rule_overlap: tuning_sql.RULE_OVERLAP,
    tuning.rule_quality: tuning_sql.RULE_QUALITY,
    tuning.fraud_detection_delay: tuning_sql.DETECTION_DELAY,
    tuning.z_threshold_curve: tuning_sql.THRESHOLD_CURVE,
    tuning.event_time_replay: tuning_sql.EVENT_TIME_REPLAY,
    tuning.late_data_grace_report: tuning_sql.GRACE_REPORT,
    tuning.country_corridors: tuning_sql.COUNTRY_CORRIDORS,
    learning.fraud_rings: learning_sql.FRAUD_RINGS,
    learning.common_points_of_purchase: learning_sql.COMMON_POINTS_OF_PURCHASE,
    learning.risk_propagation: learning_sql.PROPAGATED_RISK,
    live.detect_fraud_stream: detection_sql.FRAUD_ALERTS,
    live.detect_fraud_restart: live_sql.ACCOUNT_STATUS,
    live.detect_fraud_handover: detection_sql.FRAUD_ALERTS,
    live.profile_changelog_stream: profiles_sql.PROFILE_HISTORY,
    live.velocity_windows_stream: live_sql.NON_EMPTY_VELOCITY_WINDOWS,
    live.transaction_dedup_stream: live_sql.DEDUPLICATED_TRANSACTIONS,
    live.traffic_monitor_stream: live_sql.HOURLY_TRAFFIC,
    live.profile_table_stream: profiles_sql.CURRENT_PROFILES,
    live.score_with_snapshot_stream: profiles_sql.SNAPSHOT_ALERTS,
    live.score_with_history_stream: profiles_sql.HISTORY_ALERTS,
    live.alert_consumer_stream: live_sql.CONSUMED_ALERTS,
    live.latest_alerts_stream: alerts_sql.LATEST_ALERTS,
    live.alert_stats_stream: live_sql.LIVE_COUNTS,
    live.alert_cooldown_stream: live_sql.NOTIFICATIONS,
    live.alert_transaction_join_stream: live_sql.ENRICHED_ALERTS,
}


@pytest.fixture(scope="module")
def result_of(request, spark, medium_dir, odd_dir, empty_dir):
    """Yield a function that returns a query's result on a dataset, along with the dataset's directory.

    Query planning dominates the runtime on inputs this small, so the selected test cases run concurrently.
    """
    data_dirs = {"stored": medium_dir, "odd": odd_dir, "empty": empty_dir}

    def run_query(query, tables):
        session = spark.newSession()
        for key, value in LOW_THRESHOLD_CONF.items() if tables == "odd" else ():
            session.conf.set(key, value)
        return query(session, data_dirs[tables]).toArrow(), data_dirs[tables]

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_QUERIES)
    futures = {
        (case["query"], case["tables"]): pool.submit(run_query, **case)
        for case in selected_cases
    }
    yield lambda query, tables: futures[query, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["stored", "odd"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_matches_reference_sql(result_of, query, tables):
    assert_matches_sql(*result_of(query, tables), SQL_BY_QUERY[query], least_rows=1)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("query", get_named_queries().values())
def test_handles_empty_tables(result_of, query, tables):
    result, input_dir = result_of(query, tables)
    rows = result.to_pylist()
    if query in SQL_BY_QUERY:
        assert_matches_sql(result, input_dir, SQL_BY_QUERY[query])
    elif query is estimates.z_threshold_for_budget:
        assert [(row["scored_count"], row["z_threshold"]) for row in rows] == [
            (0, None)
        ] * 5
    else:
        assert rows == []
