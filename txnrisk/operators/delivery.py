"""Ingestion and delivery metrics: decoding failures, duplicate transactions and live feed latency."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    min_by,
    when,
)

from txnrisk.functions import avro
from txnrisk.functions.times import millis_between
from txnrisk.operators.validation import valid_transactions
from txnrisk.sources.json_lines import parse_alert_events
from txnrisk.sources.records import RECORD_TYPES, decode_records, get_topic_name


def topic_health(records: DataFrame) -> DataFrame:
    """Count records per topic, decoding status and schema version to identify malformed data and outdated producers.

    Each record is counted once. The version comes from its frame header, even if the payload cannot be decoded.
    Topics that match no record type, with or without an environment suffix, get the status `unknown_topic`.
    """
    topic, type_name = col("topic"), col("kind")
    matches = (
        when((topic == name) | topic.startswith(get_topic_name(name, "")), name)
        for name in RECORD_TYPES
    )
    records = records.withColumn("kind", coalesce(*matches))
    unknown = records.filter(type_name.isNull()).withColumn(
        "status", lit("unknown_topic")
    )
    decoded_dfs = (
        decode_records(records.filter(type_name == name), record_type).select(
            unknown.columns
        )
        for name, record_type in RECORD_TYPES.items()
    )
    return (
        reduce(DataFrame.unionByName, decoded_dfs, unknown)
        .groupBy("topic", "status", avro.schema_id(col("payload")).alias("schema_id"))
        .agg(
            count("*").alias("record_count"),
            count_if(isnull("record_key")).alias("keyless_count"),
            F.max("record_ts").alias("last_record_ts"),
        )
    )


def find_duplicate_transactions(log: DataFrame) -> DataFrame:
    """Find transaction ids with multiple valid rows and flag conflicting values, which rule out a harmless retry."""
    return (
        valid_transactions(log)
        .groupBy("transaction_id")
        .agg(
            count("*").alias("copies"),
            F.min("seq").alias("first_seq"),
            millis_between(F.min("record_ts"), F.max("record_ts")).alias("span_ms"),
            min_by("amount", "seq").alias("first_amount"),
            (F.min("amount") != F.max("amount")).alias("amount_differs"),
            (F.min("account_id") != F.max("account_id")).alias("account_differs"),
        )
        .filter(col("copies") > 1)
    )


def feed_delivery_stats(events: DataFrame) -> DataFrame:
    """Compute total, malformed and duplicate alert event counts and delivery latency per dashboard connection."""
    delay_ms = millis_between("detected_at", "received_at")
    return (
        parse_alert_events(events)
        .groupBy("connection_id")
        .agg(
            count("*").alias("event_count"),
            count_if(~col("is_valid")).alias("broken_count"),
            (count("alert_id") - count_distinct("alert_id")).alias("repeat_count"),
            avg(delay_ms).alias("avg_delay_ms"),
            F.max(delay_ms).alias("max_delay_ms"),
        )
    )
