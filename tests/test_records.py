"""Tests for binary records and JSON events, checked against a reference codec. Corrupted payloads are synthetic."""

import json
import math
from collections import Counter
from pathlib import Path

import pytest

from tests import sequential
from tests.samples import START, make_alert, make_payment, make_profile
from tests.support import (
    assert_same_rows,
    create_df,
    instant,
    collect_rows,
    read_table_rows,
)
from txnrisk.functions.avro import TIMESTAMP_RANGE_MS
from txnrisk.jobs import ingest as jobs
from txnrisk.operators.detection import detect
from txnrisk.operators.profiles import profile_history
from txnrisk.plans import ingest, live
from txnrisk.schemas import (
    ALERT,
    BINARY,
    INT,
    LONG,
    PROFILE,
    PROFILE_LOG,
    STRING,
    TIMESTAMP,
    TOPIC_RECORD,
    TXN_LOG,
    build_struct,
)
from txnrisk.sources import connectors, records
from txnrisk.sources.tables import read_files, read_table


def create_raw_records_df(spark, payloads):
    return create_df(
        spark,
        [{"seq": seq, "payload": payload} for seq, payload in enumerate(payloads)],
        TOPIC_RECORD,
    )


@pytest.mark.parametrize(
    ("query", "prefix", "schema_ids"),
    [
        (ingest.transaction_records_decode, "transactions-", (1,)),
        (ingest.profile_records_upgrade, "account-profiles-", (2, 3)),
        (ingest.alert_records_decode, "alerts-", (4,)),
    ],
)
def test_decoding_matches_reference_codec(spark, data_dir, query, prefix, schema_ids):
    expected = [
        {"seq": row["seq"], "topic": row["topic"]}
        | sequential.decode(row["payload"], *schema_ids)
        for row in read_table_rows(data_dir, "topic_records")
        if row["topic"].startswith(prefix)
    ]
    assert_same_rows(query(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("record_type", "row"),
    [
        (records.TRANSACTION_RECORD, make_payment(1, merchant="Café \U0001f600")),
        (records.PROFILE_RECORD, make_profile(1, last_city=None)),
        (records.ALERT_RECORD, make_alert(1)),
    ],
)
def test_truncated_and_corrupted_payloads_get_correct_status(spark, record_type, row):
    valid_payload = sequential.encode(record_type.schema_ids[-1], row)
    corruptions = [
        b"\0",
        b"\1",
        b"\2",
        b"\6",
        b"\x7e",
        b"\x80",
        b"\xff",
        b"\xfe" + b"\xff" * 8 + b"\1",
        b"\x80" * 11,
    ]
    payloads = [valid_payload[:length] for length in range(len(valid_payload) + 1)]
    payloads += [
        valid_payload[:i] + corruption + valid_payload[i + 1 :]
        for i in range(len(valid_payload))
        for corruption in corruptions
    ]
    expected = [
        {"seq": n} | sequential.decode(payload, *record_type.schema_ids)
        for n, payload in enumerate(payloads)
    ]
    assert {row["status"] for row in expected} == {
        "ok",
        "bad_frame",
        "unknown_schema",
        "malformed",
    }
    assert_same_rows(
        records.decode_records(create_raw_records_df(spark, payloads), record_type),
        expected,
    )


def test_decodes_batch_of_only_null_and_empty_payloads(spark):
    decoded = collect_rows(
        records.decode_records(
            create_raw_records_df(spark, [None, b""]), records.PROFILE_RECORD
        )
    )
    assert [row["status"] for row in decoded] == ["no_value", "bad_frame"]


def test_round_trip_preserves_extreme_values(spark):
    min_ts, max_ts = map(instant, TIMESTAMP_RANGE_MS)
    rows = [
        make_profile(
            1,
            txn_count=2**63 - 1,
            stddev=math.nan,
            last_updated=max_ts,
            last_city="",
            account_id="\0" * 70_000,
        ),
        make_profile(
            2,
            txn_count=-(2**63),
            stddev=-math.inf,
            last_updated=min_ts,
            last_transaction_ts=None,
        ),
        make_profile(
            3,
            txn_count=0,
            stddev=5e-324,
            last_updated=instant(-1),
            last_city=None,
            last_country=None,
        ),
    ]
    encoded_df = records.encode_records(
        create_df(spark, rows, PROFILE_LOG), records.PROFILE_RECORD
    )
    assert [row["payload"] for row in collect_rows(encoded_df)] == [
        sequential.encode(3, row) for row in rows
    ]
    decoded_df = records.decode_records(encoded_df, records.PROFILE_RECORD)
    assert_same_rows(
        decoded_df,
        [
            {name: row[name] for name in PROFILE.names} | {"schema_id": 3}
            for row in rows
        ],
    )


def test_published_transactions_are_keyed_by_account(spark, data_dir):
    published = collect_rows(ingest.transactions_publish(spark, data_dir))
    expected = [
        {
            "seq": row["seq"],
            "record_key": row["account_id"],
            "payload_hex": sequential.encode(1, row).hex(),
        }
        for row in sequential.get_valid_transactions(
            read_table_rows(data_dir, "txn_log")
        )
    ]
    assert_same_rows(published, expected)
    key_partition_pairs = {
        (row["record_key"], row["log_partition"]) for row in published
    }
    assert len(key_partition_pairs) == len({key for key, _ in key_partition_pairs})
    keys_per_partition = Counter(partition for _, partition in key_partition_pairs)
    assert all(
        keys_per_partition[partition] > len(key_partition_pairs) / 6
        for partition in range(3)
    )


@pytest.mark.parametrize(
    ("query", "source", "schema_id"),
    [(ingest.alerts_publish, detect, 4), (ingest.profiles_publish, profile_history, 3)],
)
def test_published_records_decode_to_source_rows(
    spark, odd_dir, query, source, schema_id
):
    decoded = [
        row | sequential.decode(bytes.fromhex(row["payload_hex"]), schema_id)
        for row in collect_rows(query(spark, odd_dir))
    ]
    assert_same_rows(decoded, source(read_table(spark, odd_dir, "txn_log")))
    assert all(row["record_key"] == row["account_id"] for row in decoded)


def test_profile_topic_table_applies_upserts_and_tombstones(spark, data_dir):
    latest_by_key = {}
    for row in read_table_rows(data_dir, "topic_records"):
        if row["topic"] == "account-profiles-prod" and row["record_key"] is not None:
            decoded = sequential.decode(row["payload"], 2, 3)
            status = decoded.pop("status")
            if status == "ok":
                latest_by_key[row["record_key"]] = decoded | {
                    "seq": row["seq"],
                    "account_id": row["record_key"],
                }
            elif status == "no_value":
                latest_by_key.pop(row["record_key"], None)
    assert_same_rows(
        ingest.profile_topic_table(spark, data_dir), list(latest_by_key.values())
    )


def test_import_retains_tombstones_and_quarantines_malformed_payloads(spark, tmp_path):
    legacy_payload, current_payload = (
        sequential.encode(schema_id, make_profile(0)) for schema_id in (2, 3)
    )
    raw_df = create_raw_records_df(
        spark, [legacy_payload, current_payload, None, legacy_payload[:9]]
    )
    jobs.import_records(
        raw_df, records.PROFILE_RECORD, str(tmp_path), keep_deletes=True
    )
    imported_rows = collect_rows(spark.read.parquet(f"{tmp_path}/table").orderBy("seq"))
    assert [
        (row["schema_id"], row["last_city"], row["is_deleted"]) for row in imported_rows
    ] == [
        (2, None, False),
        (3, "Boston", False),
        (None, None, True),
    ]
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [{"status": "malformed", "payload": legacy_payload[:9]}],
    )


def test_last_seen_columns_missing_from_legacy_files_read_as_null(spark, tmp_path):
    added_columns = ["last_city", "last_country", "last_transaction_ts"]
    create_df(spark, [make_profile(1)], PROFILE_LOG).drop(*added_columns).write.mode(
        "append"
    ).parquet(str(tmp_path))
    create_df(spark, [make_profile(2)], PROFILE_LOG).write.mode("append").parquet(
        str(tmp_path)
    )
    assert_same_rows(
        read_files(spark, str(tmp_path), PROFILE_LOG),
        [make_profile(1, **dict.fromkeys(added_columns)), make_profile(2)],
    )


def test_exports_write_expected_format_and_quarantine_invalid_rows(spark, tmp_path):
    txn_df = create_df(
        spark,
        [
            make_payment(1, 0.001, 0.1 + 0.2, city=""),
            make_payment(2, amount=math.nan, city=None),
        ],
        TXN_LOG,
    )
    assert (
        collect_rows(jobs.export_json(txn_df, f"{tmp_path}/json"))[0]["amount"]
        == 0.1 + 0.2
    )
    [line] = [
        line
        for path in Path(tmp_path, "json/lines").glob("*/*.json")
        for line in path.read_text().splitlines()
    ]
    expected_value = {
        "transactionId": "t1",
        "accountId": "a",
        "amount": 0.1 + 0.2,
        "currency": "USD",
        "merchant": "Shop",
    }
    expected_value |= {"city": "", "country": "US", "timestamp": 1772323200001}
    assert json.loads(line) == {"seq": 1, "key": "a", "value": expected_value}

    [published] = collect_rows(jobs.publish_transactions(txn_df, f"{tmp_path}/binary"))
    assert list(
        Path(tmp_path, "binary/records").glob(
            f"*/log_partition={published['log_partition']}/*.parquet"
        )
    )
    for export_format in ("json", "binary"):
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{export_format}/quarantine"),
            [{"seq": 2, "bad_fields": "amount,city"}],
        )


def test_feed_events_are_parsed_strictly(spark, data_dir):
    events = [
        row
        for row in read_table_rows(data_dir, "feed_events")
        if row["event_name"] == "alert"
    ]
    expected = [
        {"received_at": row["received_at"]} | sequential.parse_event(row["payload"])
        for row in events
    ]
    parsed = collect_rows(ingest.feed_events_parse(spark, data_dir))
    assert_same_rows(parsed, expected)
    assert Counter(row["risk_score"] for row in parsed) == Counter(
        row["risk_score"] for row in expected
    )


def test_invalid_feed_events_are_quarantined_with_payload(spark, odd_dir, tmp_path):
    jobs.import_feed_events(read_table(spark, odd_dir, "feed_events"), str(tmp_path))
    events = [
        row
        for row in read_table_rows(odd_dir, "feed_events")
        if row["event_name"] == "alert"
    ]
    invalid_events = [
        row for row in events if not sequential.parse_event(row["payload"])["is_valid"]
    ]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/quarantine"), invalid_events)


def test_subscriber_receives_exactly_the_alerts_since_connecting(spark, data_dir):
    expected_by_seq = {
        row["seq"]: row
        for row in read_table_rows(data_dir, "alert_log")
        if row["record_ts"] >= live.CONNECTED_AT
    }
    events = collect_rows(live.alert_feed_stream(spark, data_dir))
    assert sorted(event["seq"] for event in events) == sorted(expected_by_seq)
    for event in events:
        expected_alert = {
            name: expected_by_seq[event["seq"]][name] for name in ALERT.names
        }
        assert sequential.parse_event(event["payload"]) == expected_alert | {
            "is_valid": True
        }
        assert (event["event_name"], event["alert_id"]) == (
            "alert",
            expected_alert["alert_id"],
        )
        assert len(json.loads(event["payload"])) == 6


def test_kafka_round_trip_preserves_offset_order(spark):
    kafka_schema = build_struct(
        topic=STRING,
        partition=INT,
        offset=LONG,
        key=BINARY,
        value=BINARY,
        timestamp=TIMESTAMP,
    )
    rows = [
        {"topic": "t", "partition": n % 2, "offset": n // 2, "timestamp": START}
        | {"key": b"k%d" % (n % 2), "value": bytes([n])}
        for n in (3, 0, 5, 2, 1, 4)
    ]
    records_df = connectors.from_kafka_rows(create_df(spark, rows, kafka_schema))
    assert records_df.schema == TOPIC_RECORD
    assert records_df.select("seq").distinct().count() == len(rows)
    output_rows = collect_rows(connectors.to_kafka_rows(records_df, "t"))
    assert [row["value"][0] for row in output_rows if row["key"] == "k1"] == [1, 3, 5]
