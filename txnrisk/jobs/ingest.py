"""Import and export jobs. Each publishes its result and a `quarantine` of invalid rows under `output_path`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from txnrisk.functions.avro import RecordType
from txnrisk.operators.validation import rejected_transactions, valid_transactions
from txnrisk.schemas import ALERT
from txnrisk.session import checkpointed, run_concurrently
from txnrisk.sources import json_lines, records
from txnrisk.sources.outputs import SnapshotTable


def _publish_with_quarantine(
    valid_df: DataFrame,
    invalid_df: DataFrame,
    output_path: str,
    table_name: str,
    file_format: str = "parquet",
    *partition_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Write the result and quarantine tables concurrently, then read both back."""
    spark = valid_df.sparkSession
    result_table = SnapshotTable(
        spark, f"{output_path}/{table_name}", valid_df.schema, file_format
    )
    quarantine_table = SnapshotTable(
        spark, f"{output_path}/quarantine", invalid_df.schema
    )
    run_concurrently(
        spark,
        lambda: result_table.replace(valid_df, partition_by=partition_by),
        lambda: quarantine_table.replace(invalid_df),
    )
    return result_table.read(), quarantine_table.read()


def _publish_parsed(
    parsed_df: DataFrame, is_valid: Column, parsed_columns: list[str], output_path: str
) -> DataFrame:
    """Publish valid rows without their payload, quarantine invalid rows with it, and return all rows without it.

    Both writes read the same checkpoint, so each payload is parsed only once.
    """
    parsed_df = checkpointed(
        parsed_df.withColumn("payload", when(~is_valid, col("payload")))
    )
    valid_df = parsed_df.filter(is_valid).drop("payload")
    invalid_df = parsed_df.filter(~is_valid).drop(*parsed_columns)
    result_df, quarantine_df = _publish_with_quarantine(
        valid_df, invalid_df, output_path, "table"
    )
    return result_df.unionByName(
        quarantine_df.drop("payload"), allowMissingColumns=True
    )


def validate_transactions(transactions_df: DataFrame, output_path: str) -> DataFrame:
    """Split landed transactions into accepted and rejected rows, and return each `seq` with its `bad_fields`."""
    accepted_df, rejected_df = _publish_with_quarantine(
        valid_transactions(transactions_df),
        rejected_transactions(transactions_df),
        output_path,
        "accepted",
    )
    results_df = accepted_df.select("seq", lit("").alias("bad_fields")).unionByName(
        rejected_df.select("seq", "bad_fields")
    )
    return results_df.select(
        "seq", (col("bad_fields") == "").alias("is_valid"), "bad_fields"
    )


def publish_transactions(
    transactions_df: DataFrame,
    output_path: str,
    num_partitions: int = records.LOG_PARTITIONS,
) -> DataFrame:
    """Write valid transactions as binary records partitioned by `log_partition`, then read them back.

    Each record includes its `seq`, so ordering requires neither a shuffle nor a single writer for a hot account.
    """
    encoded_df = records.encode_records(
        valid_transactions(transactions_df), records.TRANSACTION_RECORD, num_partitions
    )
    return _publish_with_quarantine(
        encoded_df,
        rejected_transactions(transactions_df),
        output_path,
        "records",
        "parquet",
        "log_partition",
    )[0]


def export_json(transactions_df: DataFrame, output_path: str) -> DataFrame:
    """Write valid transactions as JSON lines, then read them back as transactions."""
    lines_df = json_lines.to_json_lines(valid_transactions(transactions_df))
    return json_lines.from_json_lines(
        _publish_with_quarantine(
            lines_df,
            rejected_transactions(transactions_df),
            output_path,
            "lines",
            "json",
        )[0]
    )


def import_records(
    raw_df: DataFrame,
    record_type: RecordType,
    output_path: str,
    keep_deletes: bool = False,
) -> DataFrame:
    """Decode broker records into a typed table and return every record with its status.

    With `keep_deletes`, tombstones (records with no value) are written to the table as deletes, not quarantined.
    """
    decoded_df = records.decode_records(raw_df, record_type)
    is_valid = col("status") == records.STATUS_OK
    if keep_deletes:
        decoded_df = decoded_df.withColumn(
            "is_deleted", col("status") == records.STATUS_NO_VALUE
        )
        is_valid |= col("is_deleted")
    return _publish_parsed(
        decoded_df,
        is_valid,
        ["schema_id", "is_deleted", *record_type.names],
        output_path,
    )


def import_feed_events(events_df: DataFrame, output_path: str) -> DataFrame:
    """Parse dashboard alert events into a typed table and return every event with an `is_valid` flag."""
    return _publish_parsed(
        json_lines.parse_alert_events(events_df),
        col("is_valid"),
        ALERT.names,
        output_path,
    )
