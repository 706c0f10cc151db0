"""Readers for input tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from txnrisk.schemas import TABLES


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read files with the given schema. Columns missing from older files are read as null."""
    return spark.read.schema(schema).format(file_format).load(path)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream files recursively from a directory. Files must arrive in `seq` order."""
    return (
        spark.readStream.schema(schema)
        .format(file_format)
        .options(recursiveFileLookup=True, **options)
        .load(path)
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table defined in `TABLES` from `<data_dir>/<table_name>.parquet`."""
    return read_files(spark, f"{data_dir}/{table_name}.parquet", TABLES[table_name])


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )
