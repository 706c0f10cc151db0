"""Tests for searching, labelling and maintaining stored alerts."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from tests.samples import DAY, START, make_alert, make_payment
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
)
from txnrisk.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, VELOCITY
from txnrisk.jobs.alert_table import merge_alerts, refresh_dashboard, remove_duplicates
from txnrisk.operators import (
    alert_search,
    alert_stats,
    alert_upkeep,
    cooldown,
    investigation,
)
from txnrisk.operators.segments import SortKey
from txnrisk.plans import alerts_sql
from txnrisk.schemas import ALERT, ALERT_LOG, ALERT_LOOKUP, TXN_LABEL, TXN_LOG
from txnrisk.session import overridden
from txnrisk.sources.tables import read_table

THREE_ALERTS = [
    make_alert(1, 0, reason=VELOCITY, risk_score=0.5),
    make_alert(2, DAY, reason=AMOUNT_ANOMALY, risk_score=0.95),
    make_alert(3, 2 * DAY, reason=IMPOSSIBLE_GEO, risk_score=0.2),
]


def column(df, name):
    return [row[name] for row in collect_rows(df)]


@pytest.mark.parametrize(
    ("reason", "minimum", "expected"),
    [
        (None, None, "a1 a2 a3 a4"),
        ("ALL", "", "a1 a2 a3 a4"),
        ("", "70", "a2"),
        (VELOCITY, None, "a1"),
        (None, 50, "a1 a2 a4"),
        (None, 57, "a2"),
    ],
)
def test_filters_by_reason_and_risk(spark, reason, minimum, expected):
    alerts_df = create_df(
        spark, [*THREE_ALERTS, make_alert(4, reason=None, risk_score=0.57)], ALERT
    )
    assert (
        column(
            alert_search.filter_by_reason_and_risk(alerts_df, reason, minimum),
            "alert_id",
        )
        == expected.split()
    )


def test_drilldown_counts_before_filtering_and_defaults_to_newest_first(spark):
    searches = [{}, {"min_risk_pct": 70.0}, {"sort_column": "risk_score"}]
    searches += [{"sort_column": "reason", "sort_order": "asc"}]
    lookups_df = create_df(
        spark,
        [{"lookup_id": n, "account_id": "a"} | row for n, row in enumerate(searches)],
        ALERT_LOOKUP,
    )
    result_df = alert_search.drilldown(
        create_df(spark, THREE_ALERTS, ALERT), lookups_df
    ).orderBy("lookup_id", "list_position")
    assert column(result_df, "alert_id") == "a3 a2 a1  a2  a2 a1 a3  a2 a3 a1".split()
    assert set(column(result_df, "account_total")) == {3}


def test_latest_breaks_ties_by_alert_id(spark):
    records = [
        make_alert(1, alert_id="a"),
        *(make_alert(2, alert_id=alert_id) for alert_id in "zxy"),
    ]
    latest_df = alert_search.latest(
        create_df(spark, records, ALERT_LOG), length=2
    ).orderBy("list_position")
    assert column(latest_df, "alert_id") == ["x", "y"]


def test_drilldown_matches_sql_above_broadcast_threshold(
    spark, odd_dir, fine_grained, monkeypatch
):
    monkeypatch.setattr(alert_search, "MAX_BROADCAST_SEARCHES", 1)
    alerts_df = read_table(spark, odd_dir, "stored_alerts")
    lookups_df = read_table(spark, odd_dir, "alert_lookups")
    assert_matches_sql(
        alert_search.drilldown(alerts_df, lookups_df),
        odd_dir,
        alerts_sql.ACCOUNT_DRILLDOWN,
        least_rows=1,
    )


@pytest.mark.parametrize("top_k_rows", [alert_search.TOP_K_ROWS, 0])
def test_pagination_returns_each_alert_exactly_once(
    spark, odd_dir, fine_grained, monkeypatch, top_k_rows
):
    monkeypatch.setattr(alert_search, "TOP_K_ROWS", top_k_rows)
    reference_sql = "SELECT alert_id FROM stored_alerts ORDER BY reason DESC NULLS LAST, risk_score, alert_id"
    expected = run_sql(odd_dir, reference_sql)["alert_id"].to_pylist()
    alerts_df = read_table(spark, odd_dir, "stored_alerts")
    page_size = len(expected) // 3 + 1
    sort_keys = [SortKey("reason", descending=True), SortKey("risk_score")]
    pages = [
        collect_rows(
            alert_search.page(alerts_df, page_number, page_size, sort_keys).orderBy(
                "list_position"
            )
        )
        for page_number in range(4)
    ]
    assert [
        (row["list_position"], row["alert_id"]) for page in pages for row in page
    ] == [
        *enumerate(expected, 1),
        (None, None),
    ]
    assert {
        (row["total_elements"], row["total_pages"]) for page in pages for row in page
    } == {(len(expected), 3)}


@pytest.mark.parametrize(
    "request_", [{"number": -1}, {"size": 0}, {"sort": [SortKey("amount")]}]
)
def test_rejects_invalid_page_request(spark, request_):
    with pytest.raises(ValueError, match="page|sort"):
        alert_search.page(create_df(spark, THREE_ALERTS, ALERT), **request_)


def test_report_formats_severity_risk_and_age(spark):
    expected = [
        (0.95, 30, "risk-critical", "95%", "30s ago"),
        (0.9, 59.999, "risk-critical", "90%", "59s ago"),
        (0.89, 60, "risk-warning", "89%", "1m ago"),
        (0.8, 600, "risk-warning", "80%", "10m ago"),
        (0.7, 3599.999, "risk-warning", "70%", "59m ago"),
        (0.69, 3 * 3600, "risk-caution", "69%", "3h ago"),
        (0.625, 1200 * 3600, "risk-caution", "63%", "1200h ago"),
        (0.0, -89.5, "risk-caution", "0%", "-90s ago"),
    ]
    alerts_df = create_df(
        spark,
        [make_alert(0, -age, risk_score=risk) for risk, age, *_ in expected],
        ALERT,
    )
    report = collect_rows(alert_stats.build_report(alerts_df, START))
    actual = [(row["severity"], row["risk_label"], row["age_label"]) for row in report]
    assert actual == [row[2:] for row in expected]


def test_dashboard_writes_total_even_for_empty_input(spark, tmp_path):
    alerts_df = create_df(
        spark,
        [make_alert(0)] * 700 + [make_alert(0, reason=AMOUNT_ANOMALY)] * 300,
        ALERT,
    )
    chart_rows = [
        {
            "reason": VELOCITY,
            "alert_count": 700,
            "share_label": "70%",
            "total_label": "1,000 total alerts",
        },
        {
            "reason": AMOUNT_ANOMALY,
            "alert_count": 300,
            "share_label": "30%",
            "total_label": "1,000 total alerts",
        },
    ]
    for name, input_df, expected, total in [
        ("full", alerts_df, chart_rows, 1000),
        ("empty", alerts_df.limit(0), [], 0),
    ]:
        assert_same_rows(refresh_dashboard(input_df, f"{tmp_path}/{name}"), expected)
        assert column(
            spark.read.parquet(f"{tmp_path}/{name}/total"), "total_alerts"
        ) == [total]


def test_merge_alerts_is_idempotent(spark, odd_dir, deployment):
    table = deployment.alert_table
    batch_df = read_table(spark, odd_dir, "alert_log")
    table.rewrite(read_table(spark, odd_dir, "stored_alerts"))
    first_merge_df = merge_alerts(batch_df, table)
    second_merge_df = merge_alerts(batch_df, table)
    assert set(column(first_merge_df, "outcome")) == {
        "inserted",
        "updated",
        "same",
        "untouched",
    }
    assert set(column(second_merge_df, "outcome")) == {"same", "untouched"}
    assert_same_rows(table.read(), first_merge_df.drop("outcome"))


def test_deduplication_maps_removed_ids_to_retained_ids(
    spark, odd_dir, fine_grained, tmp_path
):
    alerts_df = read_table(spark, odd_dir, "stored_alerts")
    deduplicated_df = remove_duplicates(alerts_df, str(tmp_path))
    retained_ids = column(deduplicated_df, "alert_id")
    id_mappings = collect_rows(spark.read.parquet(f"{tmp_path}/removed_ids"))
    dedup_key_by_id = {
        row["alert_id"]: (row["transaction_id"], row["reason"])
        for row in collect_rows(alerts_df)
    }
    assert sorted(
        retained_ids + [row["removed_alert_id"] for row in id_mappings]
    ) == sorted(dedup_key_by_id)
    assert all(
        dedup_key_by_id[row["removed_alert_id"]]
        == dedup_key_by_id[row["kept_alert_id"]]
        for row in id_mappings
    )
    assert {row["kept_alert_id"] for row in id_mappings} <= set(retained_ids)
    assert set(column(alert_upkeep.deduplicate(deduplicated_df), "copies")) == {1}


def test_new_case_starts_after_30_minutes_of_inactivity(spark):
    alerts_df = create_df(
        spark,
        [
            make_alert(n, seconds)
            for n, seconds in enumerate([0, 0, 1799.999, 3599, 5399])
        ],
        ALERT,
    )
    assert column(
        investigation.group_into_cases(alerts_df).orderBy("opened_at"), "alert_count"
    ) == [4, 1]


def test_review_queue_ranks_unmatched_or_invalid_payments_last(spark):
    alerts_df = create_df(spark, [make_alert(seq) for seq in range(1, 6)], ALERT)
    txn_log_df = create_df(
        spark,
        [
            make_payment(2, amount=None),
            make_payment(3, amount=5.0),
            make_payment(4),
            make_payment(5),
        ],
        TXN_LOG,
    )
    labels_df = create_df(
        spark,
        [{"transaction_id": "t5", "is_fraud": False, "labelled_at": START}],
        TXN_LABEL,
    )
    queue = collect_rows(
        investigation.review_queue(alerts_df, txn_log_df, labels_df).orderBy(
            "queue_position"
        )
    )
    assert [row["transaction_id"] for row in queue] == ["t4", "t3", "t1", "t2"]
    assert [row["exposure"] for row in queue] == [50, 5, None, None]
    assert {row["account_id"] for row in queue} == {"a"}


def test_suppressed_alerts_do_not_extend_cooldown(spark):
    alerts_df = create_df(
        spark,
        [
            make_alert(n, seconds)
            for n, seconds in enumerate([0, 1799.999, -9000, 1800, 3600])
        ],
        ALERT_LOG,
    )
    notifications_df, _ = cooldown.throttle(alerts_df)
    assert {
        row["seq"]: row["suppressed_before"] for row in collect_rows(notifications_df)
    } == {0: 0, 3: 2, 4: 0}


@pytest.mark.parametrize("resolution", [1, 600])
def test_hot_key_throttling_matches_sequential_reference(
    spark, fine_grained, resolution
):
    rng = random.Random(3)
    event_times = (
        (60 * n + rng.randrange(-900, 900)) // resolution * resolution
        for n in range(200)
    )
    records = [
        make_alert(n, seconds, account_id=rng.choice("aaaab"))
        for n, seconds in enumerate(event_times)
    ]
    expected = []
    last_notified_at = {}
    suppressed_counts = Counter()
    for row in records:
        account_id = row["account_id"]
        if account_id in last_notified_at and row["detected_at"] - last_notified_at[
            account_id
        ] < timedelta(minutes=30):
            suppressed_counts[account_id] += 1
        else:
            expected.append(
                {
                    "seq": row["seq"],
                    "suppressed_before": suppressed_counts.pop(account_id, 0),
                }
            )
            last_notified_at[account_id] = row["detected_at"]
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        first_result_df, state = cooldown.throttle(
            create_df(spark, records[:110], ALERT_LOG)
        )
    second_result_df, _ = cooldown.throttle(
        create_df(spark, records[110:], ALERT_LOG), state
    )
    assert_same_rows(first_result_df.union(second_result_df), expected)
