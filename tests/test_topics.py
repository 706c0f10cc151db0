"""Tests for topic-to-topic jobs against a record-at-a-time reference implementation."""

import math
import random
import re
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests import sequential
from tests.samples import make_alert, at, make_payment, make_profile
from tests.support import (
    assert_same_rows,
    inject_write_failure,
    create_df,
    write_next_file,
    to_epoch_millis,
    collect_rows,
    read_table_rows,
)
from txnrisk.cli import main
from txnrisk.config import DEFAULT_RULES, RuleSettings
from txnrisk.operators.alert_search import latest
from txnrisk.plans import ingest, live, tuning
from txnrisk.schemas import (
    ALERT_LOG,
    BINARY,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    TOPIC_RECORD,
    TXN_LOG,
    build_struct,
)
from txnrisk.sources.connectors import from_kafka_rows, to_kafka_rows
from txnrisk.sources.outputs import AppendOnlyLog
from txnrisk.sources.records import Topics
from txnrisk.sources.replay import Replay, drain
from txnrisk.sources.tables import stream_files
from txnrisk.streaming.topics import (
    get_keyed_alert_log,
    get_injected_anomaly_log,
    build_topic_detector,
    get_topic_log,
    build_topic_scorer,
)

KAFKA_SCHEMA = build_struct(
    topic=STRING,
    partition=INT,
    offset=LONG,
    timestamp=TIMESTAMP,
    key=BINARY,
    value=BINARY,
)


def process_topic_records(records, settings=DEFAULT_RULES):
    """Return the expected alerts, published profiles and invalid records for the production topics."""
    alerts = []
    published_profiles = []
    invalid_records = []
    profiles = {}
    amounts_by_key = defaultdict(list)
    latest_windows = {}
    window_counts = Counter()
    for record in records:
        key, partition = record["record_key"], record["log_partition"]
        if record["topic"] == "account-profiles-prod":
            update = sequential.decode(record["payload"], 2, 3)
            if key is None or update["status"] not in ("ok", "no_value"):
                invalid_records.append(record)
            else:
                profiles[key] = record["payload"] and update
        if record["topic"] != "transactions-prod":
            continue
        txn = sequential.decode(record["payload"], 1)
        if key is None or txn["status"] != "ok" or not math.isfinite(txn["amount"]):
            invalid_records.append(record)
            continue

        risk_by_reason, window = {}, to_epoch_millis(record["record_ts"]) // (
            60_000 * settings.window_minutes
        )
        latest_windows[partition] = max(latest_windows.get(partition, window), window)
        if window == latest_windows[partition]:
            window_counts[partition, key, window] += 1
            if window_counts[partition, key, window] >= settings.velocity_threshold:
                risk_by_reason["VELOCITY"] = 1.0
        if profile := profiles.get(key):
            if (
                math.isfinite(profile["avg_amount"])
                and 0 < profile["stddev"] < math.inf
            ):
                z_score = abs(txn["amount"] - profile["avg_amount"]) / profile["stddev"]
                risk_by_reason |= (
                    {"AMOUNT_ANOMALY": min(1.0, z_score / 10)}
                    if z_score > settings.z_threshold
                    else {}
                )
            last_city, last_country, last_ts = (
                profile[f"last_{name}"]
                for name in ("city", "country", "transaction_ts")
            )
            country_changed = (
                None not in (last_city, last_country, last_ts)
                and last_country != txn["country"]
            )
            if (
                country_changed
                and to_epoch_millis(txn["ts"]) - to_epoch_millis(last_ts)
                < 60_000 * settings.max_travel_minutes
            ):
                risk_by_reason["IMPOSSIBLE_GEO"] = 1.0
        alerts += [
            {
                "seq": record["seq"],
                "reason": reason,
                "record_key": key,
                "transaction_id": txn["transaction_id"],
            }
            | {"account_id": key if reason == "VELOCITY" else txn["account_id"]}
            | {"risk_score": risk, "detected_at": txn["ts"]}
            for reason, risk in risk_by_reason.items()
        ]

        amounts = amounts_by_key[key]
        amounts.append(txn["amount"])
        profiles[key] = {
            "txn_count": len(amounts),
            "avg_amount": statistics.mean(amounts),
        }
        profiles[key] |= {
            "stddev": statistics.pstdev(amounts),
            "last_city": txn["city"],
        }
        profiles[key] |= {
            "last_country": txn["country"],
            "last_transaction_ts": txn["ts"],
        }
        published_profiles.append(
            {"seq": record["seq"], "record_key": key, "account_id": key} | profiles[key]
        )
    return alerts, published_profiles, invalid_records


def test_topic_detector_matches_reference_on_stored_topics(spark, medium_dir):
    alerts = collect_rows(live.detect_fraud_topics_stream(spark, medium_dir))
    assert_same_rows(
        alerts, process_topic_records(read_table_rows(medium_dir, "topic_records"))[0]
    )
    alert_ids = {
        row["alert_id"]
        for row in alerts
        if re.fullmatch(r"\w{8}(-\w{4}){3}-\w{12}", row["alert_id"])
    }
    assert len(alert_ids) == len(alerts) > 0


def test_topic_detector_handles_edge_cases_hot_keys_and_crash_recovery(
    spark, odd_dir, fine_grained, deployment, monkeypatch
):
    rng = random.Random(1)
    settings = RuleSettings(3, 30, 2.5, 45)
    topics = live.PRODUCTION_TOPICS
    records = [
        row
        | {
            "log_partition": rng.choice([0, 0, 0, 1]),
            "record_ts": at(60 * row["seq"] - rng.randrange(900)),
        }
        for row in read_table_rows(odd_dir, "topic_records")
    ]
    with Replay(create_df(spark, records, TOPIC_RECORD)) as replay:
        replay.feed(
            build_topic_detector(*replay.streams, deployment, topics, settings),
            up_to=0.7,
        )
        inject_write_failure(
            monkeypatch,
            AppendOnlyLog,
            "append",
            topics.alerts_topic,
            after_writing=False,
        )
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            replay.feed(
                build_topic_detector(*replay.streams, deployment, topics, settings)
            )
        drain(build_topic_detector(*replay.streams, deployment, topics, settings))

    def read_decoded_records(topic, schema_id):
        topic_rows = collect_rows(get_topic_log(deployment, topic).read())
        return [
            row | sequential.decode(row["payload"], schema_id) for row in topic_rows
        ]

    alerts, published_profiles, invalid_records = process_topic_records(
        records, settings
    )
    assert {row["reason"] for row in alerts} == set(sequential.REASONS)
    assert_same_rows(read_decoded_records(topics.alerts_topic, 4), alerts)
    assert_same_rows(read_decoded_records(topics.profiles_topic, 3), published_profiles)
    assert_same_rows(
        spark.read.parquet(deployment.path("quarantine/topic_detector")),
        invalid_records,
    )


def test_streaming_scoring_matches_batch_scoring(spark, data_dir):
    expected = collect_rows(ingest.score_with_profile_topic(spark, data_dir))
    assert expected
    assert_same_rows(live.score_with_profile_topic_stream(spark, data_dir), expected)


def test_scorer_orders_by_record_time_across_topics_with_independent_offsets(
    spark, deployment, tmp_path
):
    topics = Topics(
        "payments",
        "baselines",
        transaction_schema_id=70,
        old_profile_schema_id=90,
        profile_schema_id=80,
    )

    def make_kafka_row(topic, offset, seconds, default_schema_id, schema_id, row):
        value = (
            b"\0"
            + schema_id.to_bytes(4)
            + sequential.encode(default_schema_id, row)[5:]
        )
        return {
            "topic": topic,
            "partition": 0,
            "offset": offset,
            "timestamp": at(seconds),
            "key": b"a",
            "value": value,
        }

    rows = [
        make_kafka_row("baselines", 500, 10, 3, 80, make_profile(0, avg_amount=100.0)),
        make_kafka_row(
            "payments", 7, 20, 1, 70, make_payment(1, 20, 900.0, country="FR")
        ),
        make_kafka_row("baselines", 501, 30, 2, 90, make_profile(0, avg_amount=900.0)),
        make_kafka_row(
            "payments", 8, 40, 1, 70, make_payment(2, 40, 900.0, country="FR")
        ),
    ]
    write_next_file(tmp_path / "broker", rows, KAFKA_SCHEMA)
    record_stream = from_kafka_rows(
        stream_files(spark, str(tmp_path / "broker"), KAFKA_SCHEMA)
    )
    drain(build_topic_scorer(record_stream, deployment, topics, by_record_time=True))
    expected = [
        {"transaction_id": "t1", "reason": reason}
        for reason in ("AMOUNT_ANOMALY", "IMPOSSIBLE_GEO")
    ]
    assert_same_rows(get_keyed_alert_log(deployment).read(), expected)


def test_skip_origin_filters_out_self_produced_records(spark):
    def make_kafka_df(key, origin):
        records_df = create_df(
            spark, [{"seq": 1, "record_key": key, "log_partition": 0}], TOPIC_RECORD
        )
        return to_kafka_rows(records_df, "shared", origin).selectExpr(
            "*", "0L AS offset", "now() AS timestamp"
        )

    kafka_df = (
        make_kafka_df("own", "me")
        .union(make_kafka_df("foreign", "you"))
        .unionByName(make_kafka_df("plain", None), True)
    )
    assert_same_rows(
        from_kafka_rows(kafka_df, skip_origin="me"),
        [{"record_key": "foreign"}, {"record_key": "plain"}],
    )


def test_latest_alerts_can_be_ordered_by_record_time_instead_of_offset(spark):
    alerts_df = create_df(
        spark,
        [make_alert(9000, 1), make_alert(9001, 2), make_alert(5, 3), make_alert(6, 3)],
        ALERT_LOG,
    )
    assert [
        row["seq"]
        for row in collect_rows(
            latest(alerts_df, 3, by_record_time=True).orderBy("list_position")
        )
    ] == [6, 5, 9001]


def test_producer_publishes_injected_anomalies_without_labels_in_payload(
    spark, data_dir
):
    partition_by_seq = {
        row["seq"]: row["log_partition"]
        for row in collect_rows(ingest.transactions_publish(spark, data_dir))
    }
    expected = [
        {
            name: row[name]
            for name in (
                "seq",
                "amount",
                "city",
                "country",
                "amount_injected",
                "geo_injected",
            )
        }
        | {
            "topic": "transactions",
            "record_key": row["account_id"],
            "log_partition": partition_by_seq[row["seq"]],
        }
        | {"payload_hex": sequential.encode(1, row).hex()}
        for row in collect_rows(tuning.inject_anomalies(spark, data_dir))
    ]
    assert_same_rows(live.transaction_producer_stream(spark, data_dir), expected)


def test_cli_accepts_topic_names_and_schema_ids(spark, deployment, tmp_path):
    write_next_file(
        tmp_path / "inbox",
        [*(make_payment(seq) for seq in range(3)), make_payment(3, amount=None)],
        TXN_LOG,
    )
    write_next_file(tmp_path / "inbox", [make_payment(4, country="FR")], TXN_LOG)
    common_args = f"--root {deployment.root} --transactions-topic cards --transaction-schema-id 41 --partitions 12".split()
    main(
        [
            "produce",
            "--input",
            f"{tmp_path}/inbox",
            "--source-option",
            "maxFilesPerTrigger",
            "1",
            *common_args,
        ]
    )
    main(
        [
            "detect-topics",
            "--input",
            get_topic_log(deployment, "cards").path,
            *common_args,
        ]
    )
    assert {
        row["payload"][4]
        for row in collect_rows(get_topic_log(deployment, "cards").read())
    } == {41}
    assert get_injected_anomaly_log(deployment).read().count() == 0
    assert spark.read.parquet(deployment.path("quarantine/producer")).count() == 1
    alerts = [
        sequential.decode(row["payload"], 4)
        for row in collect_rows(get_topic_log(deployment, "alerts").read())
    ]
    assert_same_rows(alerts, [{"transaction_id": "t4", "reason": "IMPOSSIBLE_GEO"}])
