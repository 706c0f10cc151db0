"""Conversion between Kafka records and typed DataFrames. Undecodable records get a status and never fail the job."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, pmod, when, xxhash64

from txnrisk.config import REASONS
from txnrisk.functions import avro
from txnrisk.functions.avro import Field, RecordType
from txnrisk.operators.columns import with_computed
from txnrisk.operators.validation import is_valid
from txnrisk.schemas import PROFILE_LOG

# Record kinds, also used as default topic names. Environments add a suffix, e.g. `transactions-prod`.
TRANSACTIONS_TOPIC = "transactions"
PROFILES_TOPIC = "account-profiles"
ALERTS_TOPIC = "alerts"
LOG_PARTITIONS = 3

STATUS_OK = "ok"
STATUS_NO_VALUE = "no_value"

# Avro schemas for the three record kinds, with their default schema IDs.
TRANSACTION_RECORD = RecordType(
    schema_ids=(1,),
    fields=(
        Field("transaction_id", "string"),
        Field("account_id", "string"),
        Field("amount", "double"),
        Field("currency", "string"),
        Field("merchant", "string"),
        Field("city", "string"),
        Field("country", "string"),
        Field("ts", "timestamp"),
    ),
)
PROFILE_RECORD = RecordType(
    schema_ids=(2, 3),
    fields=(
        Field("account_id", "string"),
        Field("txn_count", "long"),
        Field("total_amount", "double"),
        Field("avg_amount", "double"),
        Field("stddev", "double"),
        Field("last_updated", "timestamp"),
        Field("last_city", "string", optional=True, since=1),
        Field("last_country", "string", optional=True, since=1),
        Field("last_transaction_ts", "timestamp", optional=True, since=1),
        Field("sum_squared_diff", "double"),
    ),
)
ALERT_RECORD = RecordType(
    schema_ids=(4,),
    fields=(
        Field("alert_id", "string"),
        Field("transaction_id", "string"),
        Field("account_id", "string"),
        Field("reason", "string", symbols=REASONS),
        Field("risk_score", "double"),
        Field("detected_at", "timestamp"),
    ),
)
RECORD_TYPES = {
    TRANSACTIONS_TOPIC: TRANSACTION_RECORD,
    PROFILES_TOPIC: PROFILE_RECORD,
    ALERTS_TOPIC: ALERT_RECORD,
}


def get_topic_name(kind: str, environment: str) -> str:
    """Return the topic name for a record kind and environment."""
    return f"{kind}-{environment}"


def filter_by_topic(
    records_df: DataFrame, kind: str, environment: str | None = None
) -> DataFrame:
    """Filter records to the topic for `kind` in the given environment, or in all environments if omitted."""
    if environment is None:
        return records_df.filter(col("topic").startswith(get_topic_name(kind, "")))
    return records_df.filter(col("topic") == get_topic_name(kind, environment))


@dataclass(frozen=True)
class Topics:
    """Topic names, registered schema IDs and the output partition count."""

    transactions_topic: str = TRANSACTIONS_TOPIC
    profiles_topic: str = PROFILES_TOPIC
    alerts_topic: str = ALERTS_TOPIC
    transaction_schema_id: int = TRANSACTION_RECORD.schema_ids[0]
    old_profile_schema_id: int = PROFILE_RECORD.schema_ids[0]
    profile_schema_id: int = PROFILE_RECORD.schema_ids[1]
    alert_schema_id: int = ALERT_RECORD.schema_ids[0]
    partitions: int = LOG_PARTITIONS

    def __post_init__(self) -> None:
        if (
            len(set(map(self.name, RECORD_TYPES))) < 3
            or self.old_profile_schema_id == self.profile_schema_id
        ):
            raise ValueError(
                "the three topics must differ, and so must the two profile schema ids"
            )
        if self.partitions < 1:
            raise ValueError("a topic has at least one partition")

    @classmethod
    def of_environment(cls, environment: str) -> "Topics":
        """Create a configuration whose topic names are suffixed with `environment`."""
        return cls(*(get_topic_name(kind, environment) for kind in RECORD_TYPES))

    def name(self, kind: str) -> str:
        """Return the configured topic name for a record kind."""
        return dict(
            zip(
                RECORD_TYPES,
                (self.transactions_topic, self.profiles_topic, self.alerts_topic),
            )
        )[kind]

    def record_type(self, kind: str) -> RecordType:
        """Return the Avro schema for a record kind, using the configured schema IDs."""
        schema_ids = {
            TRANSACTIONS_TOPIC: (self.transaction_schema_id,),
            PROFILES_TOPIC: (self.old_profile_schema_id, self.profile_schema_id),
            ALERTS_TOPIC: (self.alert_schema_id,),
        }
        return replace(RECORD_TYPES[kind], schema_ids=schema_ids[kind])

    def decode(self, records_df: DataFrame, kind: str) -> DataFrame:
        """Filter records to the topic for `kind` and decode them with `decode_records`."""
        return decode_records(
            records_df.filter(col("topic") == self.name(kind)), self.record_type(kind)
        )


DEFAULT_TOPICS = Topics()


def decode_records(records_df: DataFrame, record_type: RecordType) -> DataFrame:
    """Decode payloads, adding `status` and, for `ok` records, `schema_id` and the fields of the current schema.

    The other statuses are `no_value`, `bad_frame`, `unknown_schema` and `malformed`. Trailing bytes after a complete
    record are ignored.
    """
    schema_id = avro.schema_id(col("payload"))
    status = (
        when(isnull("payload"), STATUS_NO_VALUE)
        .when(schema_id.isNull(), "bad_frame")
        .when(~schema_id.isin(*record_type.schema_ids), "unknown_schema")
        .when(isnull("decoded"), "malformed")
        .otherwise(STATUS_OK)
    )
    return with_computed(
        records_df, {"decoded": avro.decode(col("payload"), record_type)}
    ).select(
        *records_df.columns,
        status.alias("status"),
        when(isnotnull("decoded"), schema_id).cast("int").alias("schema_id"),
        "decoded.*",
    )


def encode_records(
    df: DataFrame,
    record_type: RecordType,
    num_partitions: int = LOG_PARTITIONS,
    key_column: str = "account_id",
) -> DataFrame:
    """Encode rows as keyed Avro records. `log_partition` is derived from the key's hash, and `seq` preserves order."""
    return df.select(
        "seq",
        col(key_column).alias("record_key"),
        avro.encode(record_type).alias("payload"),
        pmod(xxhash64(key_column), lit(num_partitions))
        .cast("int")
        .alias("log_partition"),
    )


def decode_transaction_log(records_df: DataFrame, topics: Topics) -> DataFrame:
    """Decode the transaction topic, using the record key as `account_id`.

    The account ID in the payload is retained as `payload_account_id`. Unusable records become invalid rows that keep
    their `status` and `payload` for quarantine.
    """
    decoded_df = topics.decode(records_df, TRANSACTIONS_TOPIC)
    log_df = decoded_df.withColumns(
        {"payload_account_id": col("account_id"), "account_id": col("record_key")}
    )
    return log_df.withColumn("payload", when(~is_valid(), col("payload"))).drop(
        "schema_id"
    )


def decode_profile_records(records_df: DataFrame, topics: Topics) -> DataFrame:
    """Decode the profile topic, using the record key as `account_id` and treating null payloads as tombstones.

    The raw `payload` is set to null where `is_usable` is true.
    """
    is_usable = col("status").isin(STATUS_OK, STATUS_NO_VALUE) & isnotnull("record_key")
    return topics.decode(records_df, PROFILES_TOPIC).withColumns(
        {
            "account_id": col("record_key"),
            "is_deleted": col("status") == STATUS_NO_VALUE,
            "is_usable": is_usable,
            "payload": when(~is_usable, col("payload")),
        }
    )


def extract_profile_changelog(profile_records_df: DataFrame) -> DataFrame:
    """Extract the profile changelog from the output of `decode_profile_records`."""
    return profile_records_df.filter("is_usable").select(PROFILE_LOG.names)
