"""Test helpers for comparing results, running reference SQL in DuckDB, writing stream input and injecting failures."""

import math
import os
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.operators.segments import MIN_HOT_ROWS_SETTING
from txnrisk.schemas import TABLES
from txnrisk.sources.replay import MIN_BATCHES_CONFIG_KEY

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Lower the hot-key threshold and replay in more micro-batches so small inputs exercise the large-input code paths.
LOW_THRESHOLD_CONF = {MIN_HOT_ROWS_SETTING: "2", MIN_BATCHES_CONFIG_KEY: "3"}


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def instant(epoch_millis: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_millis)


def create_arrow_table(rows: Iterable[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing keys with null."""
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect rows as dictionaries with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def write_next_file(directory: Path, rows: list[dict], schema) -> None:
    """Atomically write rows to the next numbered Parquet file in the directory."""
    directory.mkdir(exist_ok=True)
    file_index = len(list(directory.glob("*.parquet")))
    pq.write_table(create_arrow_table(rows, schema), directory / "_landing")
    os.utime(directory / "_landing", (1_800_000_000 + file_index,) * 2)
    (directory / "_landing").rename(directory / f"{file_index}.parquet")


def inject_write_failure(
    monkeypatch, sink_class, method_name: str, path_suffix: str, after_writing: bool
) -> None:
    """Fail the next write to the matching sink, simulating a crash just before or just after the write."""
    original_write = getattr(sink_class, method_name)

    def write_with_failure(sink, *args, **kwargs):
        if not sink.path.endswith(path_suffix):
            return original_write(sink, *args, **kwargs)
        monkeypatch.setattr(sink_class, method_name, original_write)
        if after_writing:
            original_write(sink, *args, **kwargs)
        raise RuntimeError("simulated crash")

    monkeypatch.setattr(sink_class, method_name, write_with_failure)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql))


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, sorted by its first column."""
    return run_sql(data_dir, f"SELECT * FROM {name} ORDER BY 1").to_pylist()


def _sort_key(row: Sequence) -> tuple:
    def to_canonical_string(value: object) -> str:
        return (
            str(to_epoch_millis(value)) if isinstance(value, datetime) else repr(value)
        )

    floats = [
        math.inf if math.isnan(value) else value
        for value in row
        if isinstance(value, float)
    ]
    return [
        to_canonical_string(value) for value in row if not isinstance(value, float)
    ], floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-7, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right and (isinstance(left, date) or type(left) is type(right))


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows match on the columns of `expected`, ignoring order. Only floats are compared with a tolerance."""
    actual, expected = (
        rows if isinstance(rows, list) else collect_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    columns = list(expected[0]) if expected else []
    sorted_actual, sorted_expected = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(sorted_actual, sorted_expected, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{columns}: {actual_row} != {expected_row}"


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, sql: str, least_rows: int = 0
) -> None:
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(data_dir, sql)
    assert len(expected) >= least_rows
    assert actual.column_names == expected.column_names
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
