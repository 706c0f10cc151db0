"""Boundary tests for the three detection rules, using handcrafted transaction histories."""

import math
import random
import subprocess
import sys
from dataclasses import asdict
from pathlib import Path

import pytest

from tests import sequential
from tests.samples import at, make_payment, make_profile
from tests.support import (
    LOW_THRESHOLD_CONF,
    assert_same_rows,
    create_df,
    write_next_file,
    collect_rows,
    read_table_rows,
)
from txnrisk.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, VELOCITY, RuleSettings
from txnrisk.operators import baselines, profiles, supplied, tuning
from txnrisk.operators.detection import detect, geo_transitions
from txnrisk.schemas import PROFILE_LOG, TABLES, TXN_LOG
from txnrisk.session import CHECKPOINT_DIR, SHUFFLE_PARTITIONS, overridden
from txnrisk.sources.tables import read_table

SETTINGS = RuleSettings(velocity_threshold=3, window_minutes=1)


def payments_at_times(*seconds):
    return [make_payment(seq, second) for seq, second in enumerate(seconds, 1)]


def payments_with_amounts(*amounts):
    return [
        make_payment(seq, 100 * seq, float(amount))
        for seq, amount in enumerate(amounts, 1)
    ]


def payments_in_countries(*country_time_pairs):
    return [
        make_payment(seq, second, country=country)
        for seq, (country, second) in enumerate(country_time_pairs, 1)
    ]


RULE_CASES = {
    "threshold reached": (payments_at_times(0, 1, 2), {(3, VELOCITY): 1}),
    "threshold not reached": (payments_at_times(0, 1), {}),
    "every row from the threshold on": (
        payments_at_times(0, 1, 2, 3, 4),
        {(3, VELOCITY): 1, (4, VELOCITY): 1, (5, VELOCITY): 1},
    ),
    "burst across a window edge": (payments_at_times(58, 59.999, 60, 61), {}),
    "out of order in an open window": (
        payments_at_times(10, 30, 20),
        {(3, VELOCITY): 1},
    ),
    "late for a closed window": (payments_at_times(10, 20, 60, 30), {}),
    "late rows do not count in the open window": (
        payments_at_times(60, 10, 61, 20, 62),
        {(5, VELOCITY): 1},
    ),
    "exactly three deviations": (payments_with_amounts(100, 200, 300), {}),
    "just above three deviations": (
        payments_with_amounts(100, 200, 301),
        {(3, AMOUNT_ANOMALY): 0.302},
    ),
    "low outlier": (payments_with_amounts(90, 110, 50), {(3, AMOUNT_ANOMALY): 0.5}),
    "constant history": (
        payments_with_amounts(0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 0.1, 5000),
        {},
    ),
    "invalid amounts are no history": (
        payments_with_amounts(100, math.nan, 200, math.inf, 301),
        {(5, AMOUNT_ANOMALY): 0.302},
    ),
    "just under the travel limit": (
        payments_in_countries(("US", 0), ("FR", 3599.999)),
        {(2, IMPOSSIBLE_GEO): 1},
    ),
    "at the travel limit": (payments_in_countries(("US", 0), ("FR", 3600)), {}),
    "negative gap": (
        payments_in_countries(("US", 36000), ("FR", 0)),
        {(2, IMPOSSIBLE_GEO): 1},
    ),
    "case of the country": (
        payments_in_countries(("US", 0), ("us", 600)),
        {(2, IMPOSSIBLE_GEO): 1},
    ),
    "out and back": (
        payments_in_countries(("US", 0), ("FR", 600), ("US", 1200)),
        {(2, IMPOSSIBLE_GEO): 1, (3, IMPOSSIBLE_GEO): 1},
    ),
    "all three at once": (
        [
            make_payment(1, 0, 100.0),
            make_payment(2, 1, 200.0),
            make_payment(3, 2, 1000.0, country="FR"),
        ],
        {(3, VELOCITY): 1, (3, AMOUNT_ANOMALY): 1, (3, IMPOSSIBLE_GEO): 1},
    ),
}


@pytest.mark.parametrize("is_split", [False, True])
def test_rule_cases_produce_expected_alerts(spark, request, is_split):
    if is_split:
        request.getfixturevalue("fine_grained")
    txns = [
        row | {"account_id": case}
        for case, (rows, _) in RULE_CASES.items()
        for row in rows
    ]
    alerts = collect_rows(detect(create_df(spark, txns, TXN_LOG), SETTINGS))
    for case, (_, expected) in RULE_CASES.items():
        actual = {
            (row["seq"], row["reason"]): row["risk_score"]
            for row in alerts
            if row["account_id"] == case
        }
        assert actual == pytest.approx(expected), case
    assert len({row["alert_id"] for row in alerts}) == len(alerts)


@pytest.mark.parametrize(
    "settings",
    [RuleSettings(), RuleSettings(2, 7, 1.7, 1), RuleSettings(10**10, 1, math.nan, -5)],
)
def test_detection_matches_sequential_reference(spark, data_dir, settings):
    expected = sequential.alerts(read_table_rows(data_dir, "txn_log"), settings)
    assert_same_rows(
        detect(read_table(spark, data_dir, "txn_log").repartition(5), settings),
        expected,
    )


def test_profile_is_updated_after_each_transaction(spark):
    history = collect_rows(
        profiles.profile_history(
            create_df(spark, payments_with_amounts(100, 200), TXN_LOG)
        ).orderBy("seq")
    )
    stats = [
        (row["txn_count"], row["total_amount"], row["avg_amount"], row["stddev"])
        for row in history
    ]
    assert stats == [(1, 100, 100, 0), (2, 300, 150, 50)]


def test_late_row_moves_last_seen_timestamp_backward(spark):
    [row] = collect_rows(
        profiles.account_profiles(
            create_df(spark, payments_at_times(10, 20, 60, 30), TXN_LOG)
        )
    )
    assert (row["txn_count"], row["last_updated"], row["last_transaction_ts"]) == (
        4,
        at(30),
        at(30),
    )


def test_constant_amounts_have_exactly_zero_variance_regardless_of_partitioning(
    spark, fine_grained
):
    txn_df = create_df(spark, payments_with_amounts(*[0.1] * 97), TXN_LOG).repartition(
        7
    )
    for result_df, mean_col, dispersion_col in [
        (profiles.account_profiles(txn_df), "avg_amount", "stddev"),
        (profiles.profile_history(txn_df), "avg_amount", "sum_squared_diff"),
        (
            baselines.rolling_zscores(txn_df, hours=1).filter("seq > 1"),
            "baseline_avg",
            "baseline_stddev",
        ),
        (baselines.clipped_baselines(txn_df), "clipped_avg", "clipped_stddev"),
    ]:
        assert {
            (row[mean_col], row[dispersion_col]) for row in collect_rows(result_df)
        } == {(0.1, 0.0)}


def test_gap_is_floored_to_seconds_then_truncated_to_minutes(spark):
    transitions_df = geo_transitions(
        create_df(spark, payments_at_times(0, 3599.999, 3540.999, 3481.499), TXN_LOG)
    ).orderBy("seq")
    assert [row["gap_minutes"] for row in collect_rows(transitions_df)] == [59, 0, -1]


def test_rolling_baseline_includes_window_start_and_excludes_equal_timestamps(spark):
    txns = [
        make_payment(1, 0, 10.0),
        make_payment(2, 3600, 20.0),
        make_payment(3, 3600, 40.0),
        make_payment(4, 3600.001, 60.0),
    ]
    scored = collect_rows(
        baselines.rolling_zscores(create_df(spark, txns, TXN_LOG), hours=1).orderBy(
            "seq"
        )
    )
    assert [(row["baseline_avg"], row["z_score"]) for row in scored] == [
        (None, 0),
        (10, 0),
        (10, 0),
        (30, 3),
    ]


@pytest.mark.parametrize("is_split", [False, True])
def test_clipping_stops_after_ten_passes_and_retains_values_at_three_sigma(
    spark, request, is_split
):
    if is_split:
        request.getfixturevalue("fine_grained")
    exponential_txns = payments_with_amounts(
        *[0] * 20, *(10**power for power in range(1, 13))
    )
    boundary_txns = [
        row | {"account_id": "edge"} for row in payments_with_amounts(*[0] * 9, 10)
    ]
    clipped = collect_rows(
        baselines.clipped_baselines(
            create_df(spark, exponential_txns + boundary_txns, TXN_LOG)
        )
    )
    counts = {
        row["account_id"]: (row["txn_count"], row["kept_count"], row["clip_rounds"])
        for row in clipped
    }
    assert counts == {"a": (32, 22, 10), "edge": (10, 10, 0)}


def test_clipping_hot_account_as_first_query_in_new_jvm(tmp_path):
    """Spark assigns expression IDs per JVM, and only the very first columns can collide with lambda arguments."""
    write_next_file(
        tmp_path / "txn_log.parquet",
        payments_with_amounts(*[5] * 40, 1000, 1_000_000),
        TXN_LOG,
    )
    spark_conf = LOW_THRESHOLD_CONF | {
        CHECKPOINT_DIR: str(tmp_path / "shared"),
        SHUFFLE_PARTITIONS: "2",
    }
    script = f"""
from txnrisk.plans.profiles import clipped_baselines
from txnrisk.session import build_session
spark = build_session(master="local[2]", settings={spark_conf!r})
print([tuple(row) for row in clipped_baselines(spark, {str(tmp_path)!r}).collect()])
"""
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[1], timeout=300
    )
    assert stdout.decode().splitlines()[-1] == str([("a", 42, 40, 2, 5.0, 0.0)])


def test_clipping_hot_account_keeps_partition_count_constant_across_passes(
    spark, fine_grained
):
    txn_df = create_df(
        spark,
        payments_with_amounts(*[0] * 20, *(10**power for power in range(1, 13))),
        TXN_LOG,
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        one_pass_df, three_pass_df = (
            baselines.clipped_baselines(txn_df, max_passes=passes) for passes in (1, 3)
        )
        assert [
            (row["kept_count"], row["clip_rounds"])
            for row in collect_rows(three_pass_df)
        ] == [(29, 3)]
        assert (
            three_pass_df.rdd.getNumPartitions() == one_pass_df.rdd.getNumPartitions()
        )


def test_clipping_excludes_hot_account_with_no_valid_amounts(spark, fine_grained):
    txns = [
        *payments_with_amounts(*[math.nan] * 40),
        make_payment(41, 0, 7.0) | {"account_id": "quiet"},
    ]
    clipped_df = baselines.clipped_baselines(create_df(spark, txns, TXN_LOG))
    assert [tuple(row) for row in clipped_df.collect()] == [
        ("quiet", 1, 1, 0, 7.0, 0.0)
    ]


def test_scores_transactions_against_profile_snapshot(spark):
    txns = [
        make_payment(1, 1, 1000.0),
        make_payment(2, 1, 105.0),
        make_payment(3, 600, 105.0, city="Paris", country="FR"),
        make_payment(4, 7200, 105.0, city="Paris", country="FR"),
        make_payment(5, 600, 105.0, city="Chicago"),
        make_payment(6, 1, 1000.0, account_id="without a profile"),
    ]
    snapshot_df = supplied.current_profiles(
        create_df(spark, [make_profile(0)], PROFILE_LOG)
    )
    alerts = collect_rows(
        supplied.score_with_snapshot(create_df(spark, txns, TXN_LOG), snapshot_df)
    )
    actual = {(row["seq"], row["reason"], row["risk_score"]) for row in alerts}
    assert actual == {(1, AMOUNT_ANOMALY, 1.0), (3, IMPOSSIBLE_GEO, 1.0)}


@pytest.mark.parametrize("is_split", [False, True])
def test_profile_applies_only_to_strictly_later_transactions_until_deleted(
    spark, request, is_split
):
    if is_split:
        request.getfixturevalue("fine_grained")
    changelog_df = create_df(
        spark,
        [make_profile(2), make_profile(4, is_deleted=True), make_profile(6)],
        PROFILE_LOG,
    )
    alerts = collect_rows(
        supplied.score_with_history(
            create_df(spark, payments_with_amounts(*[1000] * 7), TXN_LOG), changelog_df
        )
    )
    assert {(row["seq"], row["profile_seq"]) for row in alerts} == {
        (3, 2),
        (4, 2),
        (7, 6),
    }


def test_sweep_handles_settings_and_windows_exceeding_single_pass_limits(spark):
    rng = random.Random(2)
    z_thresholds = (-1.0, 0.7123, 1.3456, 2.5678, math.inf, math.nan)
    txns = [
        make_payment(
            seq,
            50 * seq + rng.randrange(200),
            float(rng.randrange(99)),
            account_id=rng.choice("ab"),
        )
        | {"country": rng.choice(["US", "FR"])}
        for seq in range(25)
    ]
    candidates = [
        RuleSettings(n % 7, 1 + n // 60, z_thresholds[n % 6], n % 5 - 1)
        for n in range(1025)
    ]
    settings_df = create_df(
        spark,
        [
            {"setting_id": n} | asdict(candidate)
            for n, candidate in enumerate(candidates)
        ],
        TABLES["rule_settings"],
    )
    expected = []
    for setting_id, settings in enumerate(candidates):
        alerts = sequential.alerts(txns, settings)
        for reason in sequential.REASONS:
            account_ids = [
                row["account_id"] for row in alerts if row["reason"] == reason
            ]
            counts = {
                "alert_count": len(account_ids),
                "account_count": len(set(account_ids)),
            }
            expected.append({"setting_id": setting_id, "reason": reason} | counts)
    assert_same_rows(
        tuning.settings_sweep(
            create_df(spark, txns, TXN_LOG), tuning.iter_candidate_settings(settings_df)
        ),
        expected,
    )


def test_rejects_zero_length_window():
    with pytest.raises(ValueError, match="window_minutes"):
        RuleSettings(window_minutes=0)
