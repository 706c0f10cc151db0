"""Explicit schemas for input and output tables. Schemas are never inferred from the data."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_struct(**fields: DataType) -> StructType:
    """Build a `StructType` of nullable fields in keyword argument order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def get_field_types(schema: StructType) -> dict[str, DataType]:
    """Map field names to data types, for use as keyword arguments to `build_struct`."""
    return {field.name: field.dataType for field in schema}


TRANSACTION = build_struct(
    transaction_id=STRING,
    account_id=STRING,
    amount=DOUBLE,
    currency=STRING,
    merchant=STRING,
    city=STRING,
    country=STRING,
    ts=TIMESTAMP,
)

PROFILE_STATS = build_struct(
    txn_count=LONG,
    total_amount=DOUBLE,
    avg_amount=DOUBLE,
    stddev=DOUBLE,
    last_updated=TIMESTAMP,
    last_city=STRING,
    last_country=STRING,
    last_transaction_ts=TIMESTAMP,
    sum_squared_diff=DOUBLE,
)
PROFILE = build_struct(account_id=STRING, **get_field_types(PROFILE_STATS))

ALERT = build_struct(
    alert_id=STRING,
    transaction_id=STRING,
    account_id=STRING,
    reason=STRING,
    risk_score=DOUBLE,
    detected_at=TIMESTAMP,
)

FRAUD_SCORE = build_struct(
    transaction_id=STRING, score=DOUBLE, model_version=STRING, scored_at=TIMESTAMP
)

# `seq` is the arrival sequence number. It is the only ordering key for "earlier" and "latest" records.
SEQUENCED_TRANSACTION = build_struct(seq=LONG, **get_field_types(TRANSACTION))
SEQUENCED_PROFILE = build_struct(seq=LONG, **get_field_types(PROFILE))
SEQUENCED_ALERT = build_struct(seq=LONG, **get_field_types(ALERT))

TXN_LOG = build_struct(
    **get_field_types(SEQUENCED_TRANSACTION), log_partition=INT, record_ts=TIMESTAMP
)
ALERT_LOG = build_struct(**get_field_types(SEQUENCED_ALERT), record_ts=TIMESTAMP)
PROFILE_LOG = build_struct(
    seq=LONG,
    account_id=STRING,
    is_deleted=BOOLEAN,
    **get_field_types(PROFILE_STATS),
    record_ts=TIMESTAMP
)
TOPIC_RECORD = build_struct(
    seq=LONG,
    topic=STRING,
    log_partition=INT,
    record_key=STRING,
    payload=BINARY,
    record_ts=TIMESTAMP,
)
FEED_EVENT = build_struct(
    connection_id=LONG, received_at=TIMESTAMP, event_name=STRING, payload=STRING
)
TXN_LABEL = build_struct(transaction_id=STRING, is_fraud=BOOLEAN, labelled_at=TIMESTAMP)

RULE_SETTING = build_struct(
    setting_id=LONG,
    setting_name=STRING,
    velocity_threshold=LONG,
    window_minutes=LONG,
    z_threshold=DOUBLE,
    max_travel_minutes=LONG,
)

ALERT_LOOKUP = build_struct(
    lookup_id=LONG,
    account_id=STRING,
    reason_filter=STRING,
    min_risk_pct=DOUBLE,
    sort_column=STRING,
    sort_order=STRING,
)

TABLES = {
    "txn_log": TXN_LOG,
    "topic_records": TOPIC_RECORD,
    "profile_log": PROFILE_LOG,
    "alert_log": ALERT_LOG,
    "stored_alerts": ALERT,
    "feed_events": FEED_EVENT,
    "txn_labels": TXN_LABEL,
    "rule_settings": RULE_SETTING,
    "alert_lookups": ALERT_LOOKUP,
}
