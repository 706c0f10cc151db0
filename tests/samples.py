"""Test data builders. All accounts, merchants, payments and corrupted records are synthetic."""

import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from tests import sequential
from tests.support import create_arrow_table
from txnrisk.schemas import TABLES, TRANSACTION

START = datetime(2026, 3, 1, tzinfo=UTC)
DAY = 86_400

HOT_ACCOUNT = "acct_000000001"
OTHER_ACCOUNTS = [
    "",
    " a",
    "A",
    "a",
    "constant",
    "tight",
    "ancient",
    "\uff5e",
    "\U0001f600",
    *map(str, range(25)),
]
MERCHANTS = [
    "Shop",
    " shop ",
    "SHOP\t",
    "",
    'say "hi"\\\n\r\u2028',
    "Café \U0001f600",
    "long " * 900,
    *"bcdefgh",
]
REASONS = sequential.REASONS


def at(seconds: float) -> datetime:
    return START + timedelta(milliseconds=round(seconds * 1000))


def make_payment(
    seq: int, seconds: float = 0, amount: float | None = 50.0, **overrides
) -> dict:
    defaults = {
        "transaction_id": f"t{seq}",
        "account_id": "a",
        "currency": "USD",
        "merchant": "Shop",
        "city": "Boston",
    }
    timestamps = {"ts": at(seconds), "record_ts": at(seconds)}
    return (
        {"seq": seq, "amount": amount, "country": "US", "log_partition": 0}
        | defaults
        | timestamps
        | overrides
    )


def make_alert(seq: int, seconds: float = 0, **overrides) -> dict:
    defaults = {
        "alert_id": f"a{seq}",
        "transaction_id": f"t{seq}",
        "account_id": "a",
        "reason": "VELOCITY",
    }
    return (
        {
            "seq": seq,
            "risk_score": 1.0,
            "detected_at": at(seconds),
            "record_ts": at(seconds),
        }
        | defaults
        | overrides
    )


def make_profile(seq: int, **overrides) -> dict:
    stats = {
        "txn_count": 10,
        "total_amount": 1000.0,
        "avg_amount": 100.0,
        "stddev": 10.0,
        "sum_squared_diff": 1000.0,
    }
    last_seen = {
        "last_updated": START,
        "last_city": "Boston",
        "last_country": "US",
        "last_transaction_ts": START,
    }
    return (
        {"seq": seq, "account_id": "a", "is_deleted": False, "record_ts": START}
        | stats
        | last_seen
        | overrides
    )


def make_event_payload(**overrides) -> str:
    string_fields = {
        "alertId": "a",
        "transactionId": "t",
        "accountId": " x\n",
        "reason": "anything",
    }
    return json.dumps(
        string_fields
        | {"riskScore": 0.1 + 0.2, "detectedAt": "2026-03-01T08:30:00Z"}
        | overrides
    )


def make_edge_case_payloads() -> list[str | None]:
    valid_json = make_event_payload()
    timestamp_suffixes = [
        ".1Z",
        ".123456789123Z",
        ".9999Z",
        ".Z",
        "",
        "+00:00",
        "z",
        "Z\n",
        "Z ",
    ]
    timestamps = [
        "2026-02-30T00:00:00Z",
        "2026-03-01T24:00:00Z",
        "2026-03-01T23:59:60Z",
        "2026-03-01 08:30:00Z",
    ]
    timestamps += [
        "0000-01-01T00:00:00Z",
        "1969-12-31T23:59:59.9999Z",
        "2024-02-29T00:00:00Z",
        1772353800000,
        None,
    ]
    return [
        *(
            valid_json,
            f" {valid_json}\n",
            None,
            "",
            "null",
            "7",
            "{}",
            f"[{valid_json}]",
            valid_json[:-1],
            valid_json[:40],
            valid_json.replace('"', "'"),
        ),
        *(
            valid_json + suffix
            for suffix in (
                " x",
                "}",
                "]",
                valid_json,
                f",{valid_json}",
                ',{"_checksum":0}]',
            )
        ),
        *(
            valid_json[:-1] + suffix
            for suffix in (
                ',"riskScore":2}',
                ',"reason":null}',
                ',"x":{"a":1,"a":[2]}}',
                ",}",
            )
        ),
        '{"alertId":{"k":1,"k":2},' + valid_json[1:],
        valid_json.replace("alertId", "AlertId"),
        *(
            make_event_payload(riskScore=risk)
            for risk in (1, -0.0, 1e-7, 1e22, 10**30, "0.5", True, None, [1], math.nan)
        ),
        *(
            make_event_payload(alertId=value)
            for value in ("", "null", '"\U0001f600\\', 5, False, {"a": "b"}, ["a"])
        ),
        *(
            make_event_payload(detectedAt=f"2026-03-01T08:30:00{suffix}")
            for suffix in timestamp_suffixes
        ),
        *(make_event_payload(detectedAt=timestamp) for timestamp in timestamps),
        make_event_payload(note="x" * 50_000, ALERTID=5),
    ]


def _random_account_id(rng: random.Random) -> str:
    return HOT_ACCOUNT if rng.random() < 0.4 else rng.choice(OTHER_ACCOUNTS)


def _generate_payments(rng: random.Random) -> list[dict]:
    """Generate payments with bursts, ties, window boundaries and late events, skewed to one account and transaction ID."""
    rows = []
    elapsed_seconds = 0.0
    account_id = HOT_ACCOUNT
    for index in range(900):
        if rng.random() < 0.3:
            account_id = _random_account_id(rng)
            elapsed_seconds += rng.choice(
                [0.001, 59.999, 120, 1800, 3599.999, 3600, 3600, DAY / 4, DAY / 2]
            )
        elapsed_seconds += rng.choice([0, 0, 0, 1, 15, 20])
        event_seconds = elapsed_seconds - rng.choice(
            [0] * 14 + [0.5, 59.5, 120, 3600, 7 * DAY, -30]
        )
        amount = rng.choice(
            [rng.gauss(50, 10)] * 12
            + [rng.lognormvariate(5, 3), 0.0, -rng.random() * 100]
        )
        row = make_payment(
            10 * index - 2000,
            event_seconds - (80 * 365 * DAY if account_id == "ancient" else 0),
            {"constant": 0.1, "tight": 300_000 + rng.random()}.get(account_id, amount),
            account_id=account_id,
            merchant=rng.choice(MERCHANTS + ["Shop"] * 6),
            city=rng.choice(["Boston", ""]),
            country=rng.choice(["US"] * 12 + ["us", " US", "FR", "FR", ""]),
            log_partition=len(account_id) % 3,
            record_ts=at(elapsed_seconds - rng.choice([0] * 9 + [200])),
        )
        if rows and rng.random() < 0.3:
            row["transaction_id"] = rng.choice(
                ["resent"] * 5 + [rng.choice(rows)["transaction_id"]]
            )
        if rng.random() < 0.06:
            row |= dict.fromkeys(rng.sample(TRANSACTION.names, rng.choice([1, 3])))
        elif rng.random() < 0.02:
            row["amount"] = rng.choice([math.nan, math.inf, -math.inf])
        rows.append(row)
    return [
        *rows,
        make_payment(2**62 + 1, elapsed_seconds, account_id=HOT_ACCOUNT),
        make_payment(2**62, elapsed_seconds, account_id="single"),
    ]


def _generate_profiles(rng: random.Random, payments: list[dict]) -> list[dict]:
    overrides = [{}] * 8 + [
        {name: None}
        for name in ("last_city", "last_country", "last_transaction_ts", "txn_count")
    ]
    overrides += [
        {name: value}
        for name in ("stddev", "avg_amount")
        for value in (None, math.nan, math.inf, 0.0, -10.0)
    ]
    overrides += [
        {"txn_count": 0},
        {"txn_count": 1},
        {"total_amount": 1000.0001},
        {"sum_squared_diff": 1000.01},
    ]
    overrides += [{"is_deleted": True}] * 3
    return [
        make_profile(
            row["seq"] + rng.choice([0, 1]),
            account_id=_random_account_id(rng),
            last_transaction_ts=row["ts"],
        )
        | rng.choice(overrides)
        for row in rng.sample(payments[:-2], 200)
    ] + [make_profile(2, account_id="no payments")]


def _alerts(rng: random.Random, payments: list[dict]) -> list[dict]:
    rows = []
    for row in rng.sample(payments[:-2], 400):
        seconds = (row["record_ts"] - START).total_seconds()
        rows.append(
            make_alert(
                row["seq"] + 2,
                seconds // 900 * 900 + rng.choice([0, 0, 0, -0.001, -DAY]),
                alert_id=rng.choice(
                    [
                        "repeated",
                        "\uff5e",
                        "\U0001f600",
                        *(f"id{rng.randrange(600)}" for _ in range(9)),
                    ]
                ),
                transaction_id=rng.choice(
                    [row["transaction_id"] or "unknown"] * 9 + ["unknown"]
                ),
                account_id=_random_account_id(rng),
                reason=rng.choice([*REASONS, "AMOUNT_ANOMALY"]),
                risk_score=rng.choice(
                    [
                        0.0,
                        0.005,
                        0.57,
                        0.625,
                        0.7,
                        0.9,
                        1.0,
                        1.0,
                        rng.random(),
                        rng.random(),
                    ]
                ),
                record_ts=at(seconds + rng.choice([-0.001, 0, 5, 3600, 3600.001])),
            )
        )
    return rows


def _generate_topic_records(
    rng: random.Random, payments: list[dict], profiles: list[dict], alerts: list[dict]
) -> list[dict]:
    def has_required_fields(row: dict, schema_id: int) -> bool:
        return all(
            row[name] is not None or "?" in field_type
            for name, field_type in sequential.FIELDS_BY_SCHEMA_ID[schema_id]
        )

    sources = [("transactions", 1, row) for row in payments] + [
        ("alerts", 4, row) for row in alerts
    ]
    sources += [("account-profiles", rng.choice([2, 3, 3]), row) for row in profiles]
    records = []
    for topic_prefix, schema_id, row in sorted(
        sources, key=lambda source: source[2]["seq"]
    ):
        if has_required_fields(row, schema_id):
            payload = sequential.encode(schema_id, row)
            offset = rng.randrange(len(payload))
            corrupted_payloads = [
                None,
                b"",
                payload[:offset],
                payload + b"tail",
                b"\1" + payload[1:],
                b"\0\xff" + payload[2:],
            ]
            corrupted_payloads += [
                payload[:offset] + rng.randbytes(1) + payload[offset + 1 :]
            ] * (0 if schema_id == 1 else 6)
            records.append(
                {
                    "seq": len(records),
                    "topic": rng.choice(
                        [f"{topic_prefix}-prod"] * 6
                        + [f"{topic_prefix}-staging"] * 3
                        + [f"{topic_prefix.title()}-prod"]
                    ),
                    "log_partition": 0,
                    "record_key": rng.choice(
                        [row["account_id"]] * 20 + [None, "rekeyed"]
                    ),
                    "payload": rng.choice([payload] * 30 + corrupted_payloads),
                    "record_ts": row["record_ts"],
                }
            )
    return records


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate small versions of all standard tables with nulls, duplicates, ties and hot keys."""
    rng = random.Random(seed)
    payments = _generate_payments(rng)
    profiles = _generate_profiles(rng, payments)
    alert_log = _alerts(rng, payments)
    null_column_choices = [[]] * 12 + [
        ["transaction_id"],
        ["account_id"],
        ["reason"],
        ["detected_at"],
        ["reason", "detected_at"],
    ]
    stored_alerts = {
        row["alert_id"]: row | dict.fromkeys(rng.choice(null_column_choices))
        for row in _alerts(rng, payments) + alert_log[:60]
    }
    labels = [
        {
            "transaction_id": row["transaction_id"] or "unknown",
            "is_fraud": rng.choice([True, False, False, None]),
            "labelled_at": row["record_ts"],
        }
        for row in rng.choices(payments, k=700)
    ]
    candidate_settings = [
        (5, 2, 3.0, 60),
        (0, 7, -1.0, 0),
        (2**63 - 1, 1_000_000, math.nan, -(2**63)),
        (2, 1, math.inf, -1),
    ]
    candidate_settings += [(5, 0, 3.0, 60), (5, 1_000_001, 3.0, 60)]
    searches = [
        (
            rng.choice([HOT_ACCOUNT] * 5 + ["a", "1", "", None, "unknown"]),
            rng.choice([None, "", "ALL", "ALL", "all", *REASONS]),
            rng.choice([None, None, None, 0.0, 57.0, 100.0, math.nan]),
            rng.choice([None, "", "detected_at", "risk_score", "reason", "reason"]),
            rng.choice([None, "asc", "asc", "ASC", "desc"]),
        )
        for _ in range(70)
    ]
    events = [
        (1, START, name, payload)
        for payload in make_edge_case_payloads()
        for name in ("alert", "alert", "Alert", None)
    ]

    def to_dicts(table_name: str, rows: list[tuple]) -> list[dict]:
        return [dict(zip(TABLES[table_name].names, row, strict=True)) for row in rows]

    tables = {
        "txn_log": payments,
        "topic_records": _generate_topic_records(rng, payments, profiles, alert_log),
        "profile_log": profiles,
        "alert_log": alert_log,
        "stored_alerts": list(stored_alerts.values()),
        "feed_events": to_dicts("feed_events", events),
        "txn_labels": labels + labels[:20],
        "rule_settings": to_dicts(
            "rule_settings",
            [(n, "candidate", *values) for n, values in enumerate(candidate_settings)],
        ),
        "alert_lookups": to_dicts(
            "alert_lookups", [(n, *values) for n, values in enumerate(searches)]
        ),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            create_arrow_table(rows, TABLES[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
