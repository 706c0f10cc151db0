"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from tests.support import create_df
from txnrisk.models.features import build_feature_table
from txnrisk.operators import alert_stats, cooldown, detection, supplied, tuning
from txnrisk.plans import alerts, ingest
from txnrisk.session import overridden
from txnrisk.sources.json_lines import parse_alert_events
from txnrisk.sources.tables import read_table
from txnrisk.streaming import enrichment

# The JVM interprets longer methods instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    with overridden(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield explain


def test_all_three_rules_share_one_scan_one_shuffle_and_one_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(detection.detect(read_table(spark, small_dir, "txn_log")))
    assert [plan.count(node) for node in ("FileScan", "Exchange", " Sort ")] == [
        1,
        1,
        1,
    ]
    assert not re.search("Join|Python", plan)


def test_hot_account_is_repartitioned_by_segment_without_join(
    spark, odd_dir, fine_grained, plan_of
):
    plan = plan_of(detection.detect(read_table(spark, odd_dir, "txn_log")))
    assert re.search(
        r"hashpartitioning\(account_id#\d+, _segment#\d+, \d+\), REPARTITION", plan
    )
    assert not re.search("Join|Python|Broadcast|SinglePartition", plan)


def test_as_of_join_uses_one_shuffle_and_no_join_operator(spark, small_dir, plan_of):
    txn_df = read_table(spark, small_dir, "txn_log")
    changelog_df = read_table(spark, small_dir, "profile_log")
    plan = plan_of(supplied.score_with_history(txn_df, changelog_df))
    assert plan.count("Exchange") == 1
    assert "Join" not in plan


def test_codegen_methods_stay_below_jit_size_limit(
    spark, odd_dir, small_dir, fine_grained, plan_of
):
    txn_df = read_table(spark, odd_dir, "txn_log")
    candidates = tuning.iter_candidate_settings(
        read_table(spark, small_dir, "rule_settings")
    )
    sweep_df = tuning.settings_sweep(txn_df, candidates)
    for df in (
        detection.detect(txn_df),
        detection.amount_zscores(txn_df),
        sweep_df,
        build_feature_table(txn_df),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen"))
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_alert_filters_are_pushed_down(spark, small_dir, plan_of):
    assert "EqualTo(account_id,someone)" in plan_of(
        alerts.alerts_by_account(spark, small_dir, "someone")
    )
    assert "EqualTo(reason,AMOUNT_ANOMALY)" in plan_of(
        alerts.alerts_by_reason_and_risk(spark, small_dir)
    )


def test_reason_counts_prunes_unused_columns(spark, small_dir, plan_of):
    counts_df = alert_stats.reason_counts(read_table(spark, small_dir, "stored_alerts"))
    assert "ReadSchema: struct<reason:string>" in plan_of(counts_df)


def test_pagination_and_sampling_apply_limit_before_shuffle(spark, small_dir, plan_of):
    assert "TakeOrderedAndProject" in plan_of(alerts.alerts_page(spark, small_dir))
    assert re.search(
        r"WindowGroupLimit .* Partial",
        plan_of(alerts.alert_review_sample(spark, small_dir)),
    )


def test_filtering_parsed_records_does_not_repeat_parsing(spark, small_dir, plan_of):
    assert (
        plan_of(ingest.profile_topic_table(spark, small_dir)).count("ArrowEvalPython")
        == 1
    )
    events_df = parse_alert_events(read_table(spark, small_dir, "feed_events"))
    assert plan_of(events_df.where("is_valid")).count("from_json") == 1


def test_cooldown_avoids_python_udfs_for_non_hot_keys(
    spark, small_dir, plan_of, monkeypatch
):
    monkeypatch.setattr(cooldown, "checkpointed", lambda df: df)
    notifications_df, _ = cooldown.throttle(read_table(spark, small_dir, "alert_log"))
    assert not re.search("Python|Pandas|Arrow", plan_of(notifications_df))


def test_stream_join_matches_are_not_reshuffled(spark, tmp_path, plan_of):
    create_df(spark, [{"alert_seq": 1}], enrichment.ENRICHED_ALERT).write.parquet(
        f"{tmp_path}/joined"
    )
    matched_plan, unmatched_plan = plan_of(
        enrichment.merge_salted_matches(spark.read.parquet(f"{tmp_path}/joined"), 4)
    ).split("\n+- ")
    assert "Exchange" not in matched_plan
    assert "IsNull(txn_seq)" in unmatched_plan
