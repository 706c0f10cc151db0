"""JSON serialization and parsing for transactions and feed events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    least,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from txnrisk.functions import alert_json
from txnrisk.operators.columns import with_computed
from txnrisk.schemas import ALERT, DOUBLE, LONG, STRING, build_struct

# Maps transaction columns to JSON field names. The JSON timestamp is in epoch milliseconds.
TRANSACTION_JSON_FIELDS = {
    "transaction_id": "transactionId",
    "account_id": "accountId",
    "amount": "amount",
    "currency": "currency",
    "merchant": "merchant",
    "city": "city",
    "country": "country",
    "ts": "timestamp",
}

_VALUE_SCHEMA = build_struct(
    **{
        **dict.fromkeys(TRANSACTION_JSON_FIELDS.values(), STRING),
        "amount": DOUBLE,
        "timestamp": LONG,
    }
)
TRANSACTION_LINE = build_struct(seq=LONG, key=STRING, value=_VALUE_SCHEMA)
ALERT_EVENT = build_struct(seq=LONG, alert_id=STRING, event_name=STRING, payload=STRING)


def to_json_lines(transactions_df: DataFrame) -> DataFrame:
    """Convert transactions to the `TRANSACTION_LINE` schema, keyed by account."""
    value = struct(
        *(
            col(column).alias(json_field)
            for column, json_field in TRANSACTION_JSON_FIELDS.items()
        )
    )
    epoch_millis_df = transactions_df.withColumn("ts", unix_millis("ts"))
    return epoch_millis_df.select(
        "seq", col("account_id").alias("key"), value.alias("value")
    )


def from_json_lines(lines_df: DataFrame) -> DataFrame:
    """Convert `TRANSACTION_LINE` rows back to transactions. This is the inverse of `to_json_lines`."""
    columns = (
        col("value")[json_field].alias(column)
        for column, json_field in TRANSACTION_JSON_FIELDS.items()
    )
    return lines_df.select("seq", *columns).withColumn("ts", timestamp_millis("ts"))


def to_alert_events(alerts_df: DataFrame) -> DataFrame:
    """Serialize alerts as `ALERT_EVENT` rows for the live feed."""
    event_name = lit(alert_json.EVENT_NAME).alias("event_name")
    return alerts_df.select(
        "seq", "alert_id", event_name, alert_json.serialize_alert().alias("payload")
    )


def parse_alert_events(events_df: DataFrame) -> DataFrame:
    """Filter to alert events and add `is_valid` and the parsed alert columns, all null if any field is invalid."""
    alerts_df = events_df.filter(col("event_name") == alert_json.EVENT_NAME)
    parsed_df = alerts_df.withColumn(
        "members", alert_json.parse_payload_fields(col("payload"))
    )
    typed_df = with_computed(
        parsed_df, alert_json.extract_alert_columns(col("members"))
    )
    typed_df = typed_df.withColumn("is_valid", least(*map(isnotnull, ALERT.names)))
    alert_columns = (
        when(col("is_valid"), col(name)).alias(name) for name in ALERT.names
    )
    return typed_df.select(*events_df.columns, "is_valid", *alert_columns)
