"""Plans for validating, encoding and decoding the monitor's records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lower

from txnrisk.jobs import ingest
from txnrisk.operators import delivery, detection, profiles, supplied, topic_detection
from txnrisk.schemas import ALERT, PROFILE, SEQUENCED_TRANSACTION, TRANSACTION
from txnrisk.session import checkpointed, run_concurrently, get_unique_work_dir
from txnrisk.sources import records
from txnrisk.sources.outputs import publish
from txnrisk.sources.tables import read_table

TOPIC_FINDING_COLUMNS = (
    "seq",
    "reason",
    "record_key",
    "transaction_id",
    "account_id",
    "risk_score",
    "detected_at",
)


def _hex_encode_payloads(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        "seq",
        "record_key",
        "log_partition",
        lower(F.hex("payload")).alias("payload_hex"),
    )


def transactions_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed transactions into accepted and rejected rows and return each row's validation result."""
    return ingest.validate_transactions(
        read_table(spark, data_dir, "txn_log"), get_unique_work_dir(spark, "validate")
    )


def transactions_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write transactions as binary records keyed by account and return them with hex-encoded payloads."""
    return _hex_encode_payloads(
        ingest.publish_transactions(
            read_table(spark, data_dir, "txn_log"),
            get_unique_work_dir(spark, "publish"),
        )
    )


def alerts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fraud and write the alerts as binary records keyed by account, ready for the alert topic."""
    encoded = records.encode_records(
        detection.detect(read_table(spark, data_dir, "txn_log")), records.ALERT_RECORD
    )
    return _hex_encode_payloads(
        publish(encoded, get_unique_work_dir(spark, "alert-records"), ["log_partition"])
    )


def profiles_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every profile update as a binary record keyed by account, ready for the profile topic."""
    updates = profiles.profile_history(read_table(spark, data_dir, "txn_log"))
    encoded = records.encode_records(updates, records.PROFILE_RECORD)
    return _hex_encode_payloads(
        publish(
            encoded, get_unique_work_dir(spark, "profile-records"), ["log_partition"]
        )
    )


def transaction_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the transactions as JSON lines and read them back without loss."""
    return ingest.export_json(
        read_table(spark, data_dir, "txn_log"), get_unique_work_dir(spark, "json")
    )


def transaction_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode transaction records from all environments, quarantining those that fail to decode."""
    raw = records.filter_by_topic(
        read_table(spark, data_dir, "topic_records"), records.TRANSACTIONS_TOPIC
    )
    decoded = ingest.import_records(
        raw,
        records.TRANSACTION_RECORD,
        get_unique_work_dir(spark, "decoded-transactions"),
    )
    return decoded.select("seq", "topic", "record_key", "status", *TRANSACTION.names)


def alert_records_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode alert records from all environments into the alert table schema."""
    raw = records.filter_by_topic(
        read_table(spark, data_dir, "topic_records"), records.ALERTS_TOPIC
    )
    decoded = ingest.import_records(
        raw, records.ALERT_RECORD, get_unique_work_dir(spark, "decoded-alerts")
    )
    return decoded.select("seq", "topic", "status", *ALERT.names)


def profile_records_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode legacy and current profile records into one table with the current schema."""
    raw = records.filter_by_topic(
        read_table(spark, data_dir, "topic_records"), records.PROFILES_TOPIC
    )
    output_dir = get_unique_work_dir(spark, "decoded-profiles")
    decoded = ingest.import_records(
        raw, records.PROFILE_RECORD, output_dir, keep_deletes=True
    )
    return decoded.select(
        "seq", "topic", "record_key", "status", "schema_id", *PROFILE.names
    )


def profile_topic_table(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Compact an environment's raw profile topic to the latest decodable record per key, dropping tombstoned keys."""
    raw = read_table(spark, data_dir, "topic_records")
    topics = records.Topics.of_environment(environment)
    return supplied.current_profiles(
        records.extract_profile_changelog(records.decode_profile_records(raw, topics))
    )


def score_with_profile_topic(
    spark: SparkSession, data_dir: str, environment: str = "prod"
) -> DataFrame:
    """Apply the amount and travel rules to a raw transaction topic, using the profile topic as of each record."""
    raw = read_table(spark, data_dir, "topic_records")
    topics = records.Topics.of_environment(environment)
    txn_log = records.decode_transaction_log(raw, topics).select(
        *SEQUENCED_TRANSACTION.names, "payload_account_id"
    )
    changelog = records.extract_profile_changelog(
        records.decode_profile_records(raw, topics)
    )
    decoded = run_concurrently(
        spark, lambda: checkpointed(txn_log), lambda: checkpointed(changelog)
    )
    return topic_detection.score_records(*decoded).select(
        *TOPIC_FINDING_COLUMNS, "profile_seq"
    )


def topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count broker records by topic, decoding status and schema version."""
    return delivery.topic_health(read_table(spark, data_dir, "topic_records"))


def resent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate transactions and flag those with conflicting amounts or accounts."""
    return delivery.find_duplicate_transactions(read_table(spark, data_dir, "txn_log"))


def feed_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report live feed latency and received, malformed and duplicate event counts per dashboard connection."""
    return delivery.feed_delivery_stats(read_table(spark, data_dir, "feed_events"))


def feed_events_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON alert events received by dashboards and flag malformed ones."""
    parsed = ingest.import_feed_events(
        read_table(spark, data_dir, "feed_events"),
        get_unique_work_dir(spark, "feed-events"),
    )
    return parsed.select("connection_id", "received_at", "is_valid", *ALERT.names)
