"""Readers for the standard corpus tables, and the 25% holdout split that is excluded from training."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `embeddings` or `labels` Parquet table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return the holdout predicate: the CRC-32 of `doc_id` as a string, modulo 4, equals 2. False for a null id."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels of documents that are not in the holdout split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())
