"""Sequential, pure-Python reference implementations used to verify the distributed operators."""

import io
import json
import math
import re
import statistics
import struct
from collections import Counter, defaultdict
from datetime import datetime

from tests.support import instant, to_epoch_millis
from txnrisk.config import DEFAULT_RULES, RuleSettings
from txnrisk.schemas import ALERT, PROFILE, TRANSACTION

REASONS = ["VELOCITY", "IMPOSSIBLE_GEO", "AMOUNT_ANOMALY"]

_PROFILE_FIELD_TYPES = (
    "string long double double double time ?string ?string ?time double".split()
)
FIELDS_BY_SCHEMA_ID = {
    1: list(
        zip(
            TRANSACTION.names,
            "string string double string string string string time".split(),
            strict=True,
        )
    ),
    2: [
        (name, field_type)
        for name, field_type in zip(PROFILE.names, _PROFILE_FIELD_TYPES, strict=True)
        if "?" not in field_type
    ],
    3: list(zip(PROFILE.names, _PROFILE_FIELD_TYPES, strict=True)),
    4: list(
        zip(ALERT.names, "string string string reason double time".split(), strict=True)
    ),
}


def get_valid_transactions(txn_log: list[dict]) -> list[dict]:
    complete_rows = (
        row
        for row in txn_log
        if all(row.get(name) is not None for name in TRANSACTION.names)
    )
    return sorted(
        (row for row in complete_rows if math.isfinite(row["amount"])),
        key=lambda row: row["seq"],
    )


def first_transactions_by_id(txn_log: list[dict]) -> dict[str, dict]:
    return {
        row["transaction_id"]: row for row in reversed(get_valid_transactions(txn_log))
    }


def get_fraud_labels(labels: list[dict]) -> dict[str, bool]:
    fraud_labels: dict[str, bool] = defaultdict(bool)
    for label in labels:
        if label["is_fraud"] is not None:
            fraud_labels[label["transaction_id"]] |= label["is_fraud"]
    return dict(fraud_labels)


def z_score(amount: float, prior_amounts: list[float]) -> float:
    if min(prior_amounts) == max(prior_amounts):
        return 0.0
    mean = statistics.fmean(prior_amounts)
    return (amount - mean) / math.sqrt(
        math.fsum((value - mean) ** 2 for value in prior_amounts) / len(prior_amounts)
    )


def alerts(txn_log: list[dict], settings: RuleSettings = DEFAULT_RULES) -> list[dict]:
    prior_amounts = defaultdict(list)
    window_counts = defaultdict(Counter)
    last_txn_by_account = {}
    alert_rows = []
    for row in get_valid_transactions(txn_log):
        account_id, risk_by_reason = row["account_id"], {}
        window = to_epoch_millis(row["ts"]) // (settings.window_minutes * 60_000)
        window_counts[account_id][window] += 1
        if (
            window == max(window_counts[account_id])
            and window_counts[account_id][window] >= settings.velocity_threshold
        ):
            risk_by_reason["VELOCITY"] = 1.0
        if last_txn := last_txn_by_account.get(account_id):
            abs_z_score = abs(z_score(row["amount"], prior_amounts[account_id]))
            if abs_z_score > settings.z_threshold:
                risk_by_reason["AMOUNT_ANOMALY"] = min(1.0, abs_z_score / 10)
            elapsed_minutes = int(
                (to_epoch_millis(row["ts"]) - to_epoch_millis(last_txn["ts"]))
                // 1000
                / 60
            )
            if (
                row["country"] != last_txn["country"]
                and elapsed_minutes < settings.max_travel_minutes
            ):
                risk_by_reason["IMPOSSIBLE_GEO"] = 1.0
        prior_amounts[account_id].append(row["amount"])
        last_txn_by_account[account_id] = row
        common_fields = {
            name: row[name] for name in ("seq", "transaction_id", "account_id")
        } | {"detected_at": row["ts"]}
        alert_rows += [
            common_fields | {"reason": reason, "risk_score": risk}
            for reason, risk in risk_by_reason.items()
        ]
    return alert_rows


def area_under_roc(scores: dict[str, float], fraud_labels: dict[str, bool]) -> float:
    positive_scores = [
        score for txn_id, score in scores.items() if fraud_labels.get(txn_id) is True
    ]
    negative_scores = [
        score for txn_id, score in scores.items() if fraud_labels.get(txn_id) is False
    ]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    return u_statistic / len(positive_scores) / len(negative_scores)


def encode_value(field_type: str, value) -> bytes:
    if field_type.startswith("?"):
        return b"\0" if value is None else b"\2" + encode_value(field_type[1:], value)
    if field_type == "string":
        return encode_value("long", len(value.encode())) + value.encode()
    if field_type == "double":
        return struct.pack("<d", value)
    long_value = (
        to_epoch_millis(value)
        if field_type == "time"
        else REASONS.index(value) if field_type == "reason" else value
    )
    zigzag = 2 * long_value if long_value >= 0 else -2 * long_value - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def encode(schema_id: int, row: dict) -> bytes:
    encoded_fields = (
        encode_value(field_type, row[name])
        for name, field_type in FIELDS_BY_SCHEMA_ID[schema_id]
    )
    return struct.pack(">bi", 0, schema_id) + b"".join(encoded_fields)


def _read_bytes(stream: io.BytesIO, length: int) -> bytes:
    data = stream.read(length)
    if len(data) != length:
        raise ValueError("cut short")
    return data


def _decode_value(field_type: str, stream: io.BytesIO):
    if field_type == "double":
        return struct.unpack("<d", _read_bytes(stream, 8))[0]
    varint_bytes = [_read_bytes(stream, 1)[0]]
    while varint_bytes[-1] >= 128:
        varint_bytes.append(_read_bytes(stream, 1)[0])
    zigzag = sum(
        byte % 128 * 128**position for position, byte in enumerate(varint_bytes)
    )
    if len(varint_bytes) > 10 or zigzag >= 2**64:
        raise ValueError("not a long")
    long_value = -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
    if field_type.startswith("?"):
        return (
            _decode_value(field_type[1:], stream)
            if {0: False, 1: True}[long_value]
            else None
        )
    if field_type == "string":
        return _read_bytes(stream, long_value).decode()
    return (
        instant(long_value)
        if field_type == "time"
        else (
            dict(enumerate(REASONS))[long_value]
            if field_type == "reason"
            else long_value
        )
    )


def decode(payload: bytes | None, *schema_ids: int) -> dict:
    null_row = dict.fromkeys(name for name, _ in FIELDS_BY_SCHEMA_ID[schema_ids[-1]])
    if payload is None:
        return null_row | {"status": "no_value"}
    if len(payload) < 5 or payload[0]:
        return null_row | {"status": "bad_frame"}
    if (schema_id := int.from_bytes(payload[1:5])) not in schema_ids:
        return null_row | {"status": "unknown_schema"}
    stream = io.BytesIO(payload[5:])
    try:
        return (
            null_row
            | {
                name: _decode_value(field_type, stream)
                for name, field_type in FIELDS_BY_SCHEMA_ID[schema_id]
            }
            | {"status": "ok"}
        )
    except (ValueError, KeyError, OverflowError):
        return null_row | {"status": "malformed"}


def decode_transaction_log(records: list[dict], topic: str) -> list[dict]:
    return [
        decode(record["payload"], 1)
        | {"seq": record["seq"], "account_id": record["record_key"]}
        for record in records
        if record["topic"] == topic
    ]


def parse_event(payload: str | None) -> dict:
    try:
        event = json.loads(payload, parse_constant=int)
        string_values = [
            event[name] for name in ("alertId", "transactionId", "accountId", "reason")
        ]
        risk = event["riskScore"]
        detected_at = event["detectedAt"]
        timestamp_match = re.fullmatch(
            r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?Z", detected_at, re.ASCII
        )
        if (
            all(type(value) is str for value in string_values)
            and type(risk) in (int, float)
            and timestamp_match
        ):
            values = [
                *string_values,
                float(risk),
                instant(to_epoch_millis(datetime.fromisoformat(detected_at))),
            ]
            return {"is_valid": True} | dict(zip(ALERT.names, values, strict=True))
    except (TypeError, ValueError, KeyError):
        pass
    return {"is_valid": False} | dict.fromkeys(ALERT.names)
