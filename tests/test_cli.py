"""End-to-end tests that chain CLI commands in typical operational workflows."""

import shutil

import pytest

from tests import sequential
from tests.samples import HOT_ACCOUNT
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from txnrisk.cli import main
from txnrisk.config import RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.jobs.detection import backfilled_alerts, profile_summaries
from txnrisk.plans import detection_sql
from txnrisk.sources.replay import split_by_seq_range
from txnrisk.sources.tables import read_table
from txnrisk.streaming.alerts import read_sent_events
from txnrisk.streaming.serving import get_score_log
from txnrisk.streaming.topics import get_topic_log


@pytest.fixture
def run(deployment):
    return lambda command: main([*command.split(), "--root", deployment.root])


def create_input_dir(data_dir, table_name, tmp_path):
    (tmp_path / table_name).mkdir()
    shutil.copy(f"{data_dir}/{table_name}.parquet", tmp_path / table_name)
    return tmp_path / table_name


def to_stored_alerts(alerts):
    """Drop the `seq` field, which the alert table does not store."""
    return [
        {name: value for name, value in row.items() if name != "seq"} for row in alerts
    ]


def test_backfill_applies_all_rule_options(run, odd_dir, deployment):
    rule_args = "--velocity-threshold 3 --window-minutes 5 --z-threshold 2.2 --max-travel-minutes 10"
    run(f"backfill --input {odd_dir}/txn_log.parquet {rule_args}")
    expected = sequential.alerts(
        read_table_rows(odd_dir, "txn_log"), RuleSettings(3, 5, 2.2, 10)
    )
    assert_same_rows(backfilled_alerts(deployment).read(), expected)


def test_pipeline_from_initial_load_to_dashboard(
    spark, run, odd_dir, deployment, tmp_path
):
    older_df, newer_df = split_by_seq_range(read_table(spark, odd_dir, "txn_log"), 2)
    older_df.write.orc(f"{tmp_path}/older")
    newer_df.write.json(f"{tmp_path}/inbox")
    run(f"load --input {tmp_path}/older --format orc --load-id history")
    run(f"detect --input {tmp_path}/inbox --format json --after-loads")
    run(f"consume --input {deployment.alert_log.path}")
    run(f"subscribe --input {deployment.alert_log.path} --name desk --since 2000-01-01")
    run("compact")
    run("dashboard")

    expected = sequential.alerts(read_table_rows(odd_dir, "txn_log"))
    assert_same_rows(deployment.alert_table.read(), to_stored_alerts(expected))
    assert (
        read_sent_events(deployment, "desk").count()
        == deployment.feed.read().count()
        == len(expected)
    )
    assert_same_rows(
        spark.read.parquet(deployment.path("dashboard/total")),
        [{"total_alerts": len(expected)}],
    )


def test_monitor_stores_alerts_and_relay_publishes_topic_records(
    spark, run, odd_dir, deployment, tmp_path
):
    run(
        f"monitor --input {create_input_dir(odd_dir, 'topic_records', tmp_path)} --environment staging"
    )
    transactions = sequential.decode_transaction_log(
        read_table_rows(odd_dir, "topic_records"), "transactions-staging"
    )
    staging = deployment.environment("staging")
    assert_same_rows(
        staging.alert_table.read(), to_stored_alerts(sequential.alerts(transactions))
    )

    run("relay --environment staging")
    updates = collect_rows(get_topic_log(deployment, "account-profiles-staging").read())
    assert_same_rows(
        [row | sequential.decode(row["payload"], 3) for row in updates],
        staging.profile_changelog.read(),
    )

    downstream = Deployment(spark, f"{tmp_path}/elsewhere")
    topic_log = get_topic_log(deployment, "alerts-staging")
    main(
        [
            "consume-topic",
            "--input",
            topic_log.path,
            "--environment",
            "staging",
            "--root",
            downstream.root,
        ]
    )
    assert_same_rows(
        downstream.environment("staging").alert_table.read(), staging.alert_table.read()
    )


def test_alerts_command_filters_sorts_and_paginates(
    spark, run, odd_dir, deployment, tmp_path
):
    deployment.alert_table.rewrite(read_table(spark, odd_dir, "stored_alerts"))
    search_args = f"--account {HOT_ACCOUNT} --reason AMOUNT_ANOMALY --min-risk 60 --sort risk_score,desc"
    run(f"alerts {search_args} --page 1 --size 7 --output {tmp_path}/page")
    matches = sorted(
        (-row["risk_score"], row["alert_id"])
        for row in read_table_rows(odd_dir, "stored_alerts")
        if (row["account_id"], row["reason"]) == (HOT_ACCOUNT, "AMOUNT_ANOMALY")
        and row["risk_score"] * 100 >= 60
    )
    expected = [
        {
            "list_position": position,
            "alert_id": alert_id,
            "total_elements": len(matches),
        }
        for position, (_, alert_id) in enumerate(matches, 1)
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/page"), expected[7:14])


def test_serve_uses_requested_model_version(run, odd_dir, deployment, tmp_path):
    input_dir = create_input_dir(odd_dir, "txn_log", tmp_path)
    run(
        f"train --input {input_dir} --labels {odd_dir}/txn_labels.parquet --cutoff 2026-03-21 --version spring"
    )
    run(f"serve --input {input_dir} --version spring")
    txns_by_id = sequential.first_transactions_by_id(
        read_table_rows(odd_dir, "txn_log")
    )
    assert_same_rows(
        get_score_log(deployment).read(),
        [{"transaction_id": t, "model_version": "spring"} for t in txns_by_id],
    )


def test_merge_and_publish_commands(spark, run, odd_dir, deployment):
    run(f"merge-alerts --input {odd_dir}/alert_log.parquet")
    run(f"merge-profiles --input {odd_dir}/txn_log.parquet --load-id all")
    run(f"publish --input {odd_dir}/txn_log.parquet")
    valid_txns = sequential.get_valid_transactions(read_table_rows(odd_dir, "txn_log"))
    assert deployment.alert_table.read().count() == len(
        {row["alert_id"] for row in read_table_rows(odd_dir, "alert_log")}
    )
    assert sum(
        row["spending"]["count"]
        for row in collect_rows(profile_summaries(deployment).read())
    ) == len(valid_txns)
    assert spark.read.parquet(deployment.path("published/records")).count() == len(
        valid_txns
    )


def test_listed_query_runs_by_name(spark, odd_dir, tmp_path, capsys):
    main(["list"])
    assert "geo_alerts" in capsys.readouterr().out.split()
    main(["query", "geo_alerts", "--data-dir", odd_dir, "--output", str(tmp_path)])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path)).drop("commit"),
        odd_dir,
        detection_sql.GEO_ALERTS,
    )
