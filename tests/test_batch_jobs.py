"""Tests that batch jobs write all their outputs and are idempotent."""

import math
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests import sequential
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from txnrisk.config import RULE_NAMES, InjectionSettings
from txnrisk.jobs import detection
from txnrisk.jobs.evaluation import run_backtest
from txnrisk.jobs.ingest import validate_transactions
from txnrisk.operators.injection import DISTANT_LOCATIONS
from txnrisk.operators.profiles import account_profiles, to_profiles
from txnrisk.plans import detection_sql, profiles_sql, tuning
from txnrisk.schemas import TRANSACTION
from txnrisk.sources.outputs import KeyedTable
from txnrisk.sources.replay import split_by_seq_range
from txnrisk.sources.tables import read_table


@pytest.fixture
def log(spark, odd_dir):
    return read_table(spark, odd_dir, "txn_log")


def test_backfill_rerun_overwrites_previous_output(log, odd_dir, deployment):
    detection.backfill(log, deployment)
    assert_matches_sql(
        detection.backfill(log, deployment), odd_dir, detection_sql.FRAUD_ALERTS
    )
    assert_matches_sql(
        detection.backfilled_profiles(deployment).read(),
        odd_dir,
        profiles_sql.ACCOUNT_PROFILES,
    )


def test_incremental_loads_recover_from_failure_and_are_idempotent(
    log, odd_dir, deployment, monkeypatch
):
    def simulate_crash(*_):
        raise RuntimeError("simulated crash")

    loads = split_by_seq_range(log, 5)
    for load_index, load_df in enumerate(loads):
        if load_index == 2:
            with monkeypatch.context() as patch, pytest.raises(RuntimeError):
                patch.setattr(KeyedTable, "upsert", simulate_crash)
                detection.detect_load(load_df, str(load_index), deployment)
            detection.account_state(deployment).compact()
        detection.detect_load(load_df, str(load_index), deployment)
    assert_same_rows(
        deployment.alert_log.read(),
        sequential.alerts(read_table_rows(odd_dir, "txn_log")),
    )

    paths_before = set(Path(deployment.root).rglob("*"))
    detection.detect_load(loads[1], "1", deployment)
    assert set(Path(deployment.root).rglob("*")) == paths_before


def test_overlapping_load_is_rejected_without_writing(log, fine_grained, deployment):
    older_df, _ = split_by_seq_range(log, 2)
    detection.detect_load(older_df, "older", deployment)
    paths_before = set(Path(deployment.root).rglob("*"))
    with pytest.raises(
        SparkRuntimeException, match="load everything overlaps an earlier one"
    ):
        detection.detect_load(log, "everything", deployment)
    assert set(Path(deployment.root).rglob("*")) == paths_before


def test_profile_merge_handles_overlapping_duplicate_and_out_of_order_loads(
    log, deployment
):
    for remainder in (2, 0, 2, 1):
        detection.merge_profile_load(
            log.filter(f"pmod(seq, 3) = {remainder}"), str(remainder), deployment
        )
    assert_same_rows(
        to_profiles(detection.profile_summaries(deployment).read()),
        account_profiles(log),
    )


def test_union_of_accepted_and_rejected_rows_equals_input(spark, log, tmp_path):
    validate_transactions(log, str(tmp_path))
    accepted_df, rejected_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("accepted", "quarantine")
    )
    assert_same_rows(accepted_df.unionByName(rejected_df.drop("bad_fields")), log)


def test_injection_modifies_only_target_columns_at_configured_rates(spark, data_dir):
    originals = {
        row["seq"]: row
        for row in sequential.get_valid_transactions(
            read_table_rows(data_dir, "txn_log")
        )
    }
    result = collect_rows(tuning.inject_anomalies(spark, data_dir))
    assert sorted(row["seq"] for row in result) == sorted(originals)
    for row in result:
        changed_columns = {
            name
            for name in TRANSACTION.names
            if row[name] != originals[row["seq"]][name]
        }
        assert changed_columns <= {
            *["amount"] * row["amount_injected"],
            *["city", "country"] * row["geo_injected"],
        }

    draws = {
        (row["transaction_id"], row["amount_injected"], row["geo_injected"])
        for row in result
    }
    assert len(draws) == len({row["transaction_id"] for row in result})
    for flag_index, rate in [(1, 0.02), (2, 0.01)]:
        injected_count = sum(draw[flag_index] for draw in draws)
        assert (
            abs(injected_count - rate * len(draws))
            <= 5 * math.sqrt(len(draws) * rate * (1 - rate)) + 1
        )


def test_injection_sampling_is_uniform_independent_and_seeded(spark, medium_dir):
    result = collect_rows(
        tuning.inject_anomalies(spark, medium_dir, InjectionSettings(0.5, 0.5, seed=1))
    )
    flag_counts = Counter(
        (row["amount_injected"], row["geo_injected"]) for row in result
    )
    location_counts = Counter(
        (row["city"], row["country"]) for row in result if row["geo_injected"]
    )
    bucket_counts = Counter(
        row["amount"] // 500 for row in result if row["amount_injected"]
    )
    assert (len(flag_counts), set(location_counts), set(bucket_counts)) == (
        4,
        set(DISTANT_LOCATIONS),
        {6, 7, 8, 9},
    )
    for counts in (flag_counts, location_counts, bucket_counts):
        assert min(counts.values()) > 0.85 * max(counts.values())
    assert result == collect_rows(
        tuning.inject_anomalies(spark, medium_dir, InjectionSettings(0.5, 0.5, seed=1))
    )
    assert result != collect_rows(
        tuning.inject_anomalies(spark, medium_dir, InjectionSettings(0.5, 0.5, seed=2))
    )


def test_backtest_applies_rules_after_anomaly_injection(spark, data_dir, tmp_path):
    rows = collect_rows(
        run_backtest(read_table(spark, data_dir, "txn_log"), str(tmp_path))
    )
    expected = sequential.alerts(
        [dict.fromkeys(TRANSACTION.names, "") | row for row in rows]
    )
    triggered = {
        (row["seq"], reason)
        for row in rows
        for reason, name in RULE_NAMES.items()
        if row[f"{name}_alert"]
    }
    assert triggered == {(row["seq"], row["reason"]) for row in expected}

    outcomes = {
        kind: [row[f"{kind}_alert"] for row in rows if row[f"{kind}_injected"]]
        for kind in ("amount", "geo")
    }
    expected_counts = [
        {
            "anomaly": kind,
            "planted": len(detected),
            "caught": detected.count(True),
            "missed": detected.count(False),
        }
        for kind, detected in outcomes.items()
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/catch_counts"), expected_counts)
