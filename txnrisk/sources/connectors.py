"""Kafka and JDBC I/O using the library's schemas. Each requires its connector on the Spark classpath."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_contains, col, lit, struct

from txnrisk.schemas import ALERT

# `seq` interleaves the offsets of up to this many partitions of a topic.
MAX_TOPIC_PARTITIONS = 2**16

# Optional header identifying the producer, so it can skip its own records on a topic that it also consumes.
ORIGIN_HEADER = "origin"


def _build_origin_header(origin: str) -> Column:
    return struct(lit(ORIGIN_HEADER).alias("key"), lit(origin.encode()).alias("value"))


def stream_topics(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    skip_origin: str | None = None,
    **options: str
) -> DataFrame:
    """Stream topics from the earliest offsets as `TOPIC_RECORD` rows, excluding those produced by `skip_origin`."""
    kafka_options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
    }
    reader = spark.readStream.format("kafka").option(
        "includeHeaders", skip_origin is not None
    )
    return from_kafka_rows(
        reader.options(**{**kafka_options, **options}).load(), skip_origin
    )


def from_kafka_rows(kafka_df: DataFrame, skip_origin: str | None = None) -> DataFrame:
    """Convert Kafka source rows to the `TOPIC_RECORD` schema.

    Each key maps to one partition, so `seq` preserves arrival order per key. It gives no ordering guarantee across
    topics or partitions, so jobs that combine them must set `by_record_time`.
    """
    if skip_origin is not None:
        kafka_df = kafka_df.filter(
            ~array_contains("headers", _build_origin_header(skip_origin)).eqNullSafe(
                True
            )
        )
    return kafka_df.select(
        (col("offset") * MAX_TOPIC_PARTITIONS + col("partition")).alias("seq"),
        "topic",
        col("partition").alias("log_partition"),
        col("key").cast("string").alias("record_key"),
        col("value").alias("payload"),
        col("timestamp").alias("record_ts"),
    )


def to_kafka_rows(
    records_df: DataFrame, topic: str, origin: str | None = None
) -> DataFrame:
    """Convert encoded records to the Kafka sink schema.

    Only per-key ordering is required, so each key is written by one task in `seq` order and tasks run in parallel.
    """
    sorted_df = records_df.repartition("record_key").sortWithinPartitions("seq")
    return sorted_df.select(
        lit(topic).alias("topic"),
        col("log_partition").alias("partition"),
        col("record_key").alias("key"),
        col("payload").alias("value"),
        *(
            []
            if origin is None
            else [array(_build_origin_header(origin)).alias("headers")]
        ),
    )


def send_records(
    records_df: DataFrame,
    servers: str,
    topic: str,
    origin: str | None = None,
    **options: str
) -> None:
    """Write encoded records to a Kafka topic with at-least-once delivery."""
    kafka_options = {"kafka.bootstrap.servers": servers, **options}
    to_kafka_rows(records_df, topic, origin).write.format("kafka").options(
        **kafka_options
    ).save()


def read_alert_database(
    spark: SparkSession, url: str, table: str, **options: str
) -> DataFrame:
    """Read an alert table over JDBC. Pass JDBC partitioning options to read it in parallel."""
    return (
        spark.read.format("jdbc")
        .options(url=url, dbtable=table, **options)
        .load()
        .to(ALERT)
    )
