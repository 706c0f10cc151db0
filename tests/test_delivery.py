"""Tests for the monitor's input and output delivery reports and topic scoring, against a pure Python reference."""

import statistics
from collections import defaultdict

from tests import sequential
from tests.samples import make_profile, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_table_rows,
)
from txnrisk.plans import ingest, profiles_sql
from txnrisk.plans.detection import FINDING_COLUMNS
from txnrisk.schemas import TABLES

SCHEMA_IDS = {"transactions": (1,), "account-profiles": (2, 3), "alerts": (4,)}


def test_topic_health_counts_every_record_once(spark, data_dir):
    groups = defaultdict(list)
    records = read_table_rows(data_dir, "topic_records")
    for row in records:
        schema_ids = SCHEMA_IDS.get(row["topic"].rpartition("-")[0])
        header = (row["payload"] or b"")[:5]
        status = (
            sequential.decode(row["payload"], *schema_ids)["status"]
            if schema_ids
            else "unknown_topic"
        )
        groups[
            row["topic"],
            status,
            int.from_bytes(header) if len(header) == 5 and not header[0] else None,
        ].append(row)
    expected = [
        {
            "topic": topic,
            "status": status,
            "schema_id": schema_id,
            "record_count": len(rows),
            "keyless_count": sum(row["record_key"] is None for row in rows),
            "last_record_ts": max(row["record_ts"] for row in rows),
        }
        for (topic, status, schema_id), rows in groups.items()
    ]
    report = collect_rows(ingest.topic_health(spark, data_dir))
    assert_same_rows(report, expected)
    assert sum(row["record_count"] for row in report) == len(records)
    assert all(
        row["schema_id"] is not None
        for row in report
        if row["status"] in ("unknown_schema", "malformed")
    )


def test_feed_delivery_distinguishes_invalid_and_duplicate_events(spark, data_dir):
    events_by_connection = defaultdict(list)
    for row in read_table_rows(data_dir, "feed_events"):
        if row["event_name"] == "alert":
            events_by_connection[row["connection_id"]].append(
                row | sequential.parse_event(row["payload"])
            )

    expected = []
    for connection_id, events in events_by_connection.items():
        valid_events = [event for event in events if event["is_valid"]]
        delays = [
            round((event["received_at"] - event["detected_at"]).total_seconds() * 1000)
            for event in valid_events
        ]
        expected.append(
            {
                "connection_id": connection_id,
                "event_count": len(events),
                "broken_count": len(events) - len(valid_events),
                "repeat_count": len(valid_events)
                - len({event["alert_id"] for event in valid_events}),
                "avg_delay_ms": statistics.fmean(delays) if delays else None,
                "max_delay_ms": max(delays, default=None),
            }
        )
    assert_same_rows(ingest.feed_delivery_report(spark, data_dir), expected)


def test_scoring_from_topics_matches_scoring_decoded_logs(spark, data_dir, tmp_path):
    records = read_table_rows(data_dir, "topic_records")
    changelog = []
    for row in records:
        decoded = sequential.decode(row["payload"], 2, 3)
        is_valid = row["record_key"] is not None and decoded["status"] in (
            "ok",
            "no_value",
        )
        if row["topic"] == "account-profiles-prod" and is_valid:
            overrides = {
                "account_id": row["record_key"],
                "is_deleted": row["payload"] is None,
            }
            changelog.append(make_profile(row["seq"]) | decoded | overrides)
    logs = {
        "txn_log": sequential.decode_transaction_log(records, "transactions-prod"),
        "profile_log": changelog,
    }
    decoded_dir = write_tables(tmp_path, {name: logs.get(name, []) for name in TABLES})

    alerts_df = ingest.score_with_profile_topic(spark, data_dir)
    rekeyed_df = alerts_df.withColumn("account_id", alerts_df.record_key).select(
        *FINDING_COLUMNS, "profile_seq"
    )
    assert_matches_sql(
        rekeyed_df, decoded_dir, profiles_sql.HISTORY_ALERTS, least_rows=1
    )
    account_id_by_seq = {
        row["seq"]: sequential.decode(row["payload"], 1)["account_id"]
        for row in records
    }
    assert all(
        row["account_id"] == account_id_by_seq[row["seq"]]
        for row in collect_rows(alerts_df)
    )
