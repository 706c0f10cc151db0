"""Tests that output writes are atomic and idempotent under failures and retries."""

import shutil

import pytest
from pyspark.sql.functions import col, isnull, lit, raise_error, when

from tests.support import inject_write_failure, create_df, collect_rows
from txnrisk.schemas import BOOLEAN, LONG, STRING, build_struct
from txnrisk.sources import outputs
from txnrisk.sources.folders import Directory
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable, SnapshotTable

KEY_VALUE_SCHEMA = build_struct(key=STRING, value=LONG)


def create_key_value_df(spark, **values):
    return create_df(
        spark,
        [{"key": key, "value": value} for key, value in values.items()],
        KEY_VALUE_SCHEMA,
    )


def content(df):
    return sorted((row["key"], row["value"]) for row in collect_rows(df))


def create_failing_df(spark):
    """Return a DataFrame that fails in one task, simulating a partial write."""
    value = when(col("id") < 7, col("id")).otherwise(raise_error("simulated failure"))
    return spark.range(8, numPartitions=8).select(
        lit("x").alias("key"), value.alias("value")
    )


def test_append_is_idempotent_per_label(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert log.is_empty()
    assert content(log.read()) == []
    for label, value in [("1", 1), ("1", 2), ("load-1", 3), ("11", 4)]:
        log.append(create_key_value_df(spark, a=value), label)
    assert (
        content(log.read())
        == content(spark.read.parquet(str(tmp_path)))
        == [("a", 1), ("a", 3), ("a", 4)]
    )
    assert [log.has(label) for label in ("1", "load", "111")] == [True, False, False]


def test_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendOnlyLog(spark, str(tmp_path), KEY_VALUE_SCHEMA).append(
            create_key_value_df(spark, a=1), "../elsewhere"
        )


def test_failed_write_is_not_visible_and_can_be_retried(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    snapshot.replace(create_key_value_df(spark, a=1))
    with pytest.raises(Exception, match="simulated failure"):
        snapshot.replace(create_failing_df(spark), "second")
    assert content(snapshot.read()) == [("a", 1)]
    snapshot.replace(create_key_value_df(spark, b=2), "second")
    assert content(snapshot.read()) == [("b", 2)]


def test_reads_have_snapshot_isolation(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    snapshot.replace(create_key_value_df(spark, a=1))
    previous_df = snapshot.read()
    snapshot.replace(previous_df.withColumn("value", col("value") + 1))
    assert (content(previous_df), content(snapshot.read())) == ([("a", 1)], [("a", 2)])


def test_upserts_replace_whole_rows_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.rewrite(create_key_value_df(spark, a=1, b=1, c=1))
    table.upsert(create_key_value_df(spark, a=2, d=2), "z")
    table.upsert(create_key_value_df(spark, a=None, b=3), "y")
    expected = [("a", None), ("b", 3), ("c", 1), ("d", 2)]
    assert content(table.read()) == expected

    table.compact()
    table.compact()
    assert content(table.read()) == expected
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1

    table.upsert(create_key_value_df(spark, a=2, d=2), "z")
    table.upsert(create_key_value_df(spark, d=4))
    assert content(table.read()) == [*expected[:3], ("d", 4)]


def test_table_auto_compacts_and_filters_reads_by_key(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "MAX_PENDING_UPSERTS", 4)
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.rewrite(create_key_value_df(spark, a=0, b=0, c=0))
    for value in (1, 2, 3):
        table.upsert(create_key_value_df(spark, a=value, d=value), f"batch-{value}")
    assert len({path.rsplit("/", 1)[0] for path in table.read().inputFiles()}) == 1
    assert content(
        table.read(
            create_key_value_df(spark, a=None, b=None, unknown=None).select("key")
        )
    ) == [("a", 3), ("b", 0)]


def test_commit_does_not_list_previous_commits(spark, tmp_path, monkeypatch):
    original_names_in = Directory.names_in
    listings = []

    def record_listing(*args):
        listings.append(original_names_in(*args))
        return listings[-1]

    monkeypatch.setattr(Directory, "names_in", record_listing)
    for value in (*range(6), 2):
        SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).replace(
            create_key_value_df(spark, a=value), f"batch-{value}"
        )
    assert content(SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).read()) == [
        ("a", 5)
    ]
    assert max(map(len, listings)) == 1


def test_label_is_reusable_after_crash_before_rename(spark, tmp_path, monkeypatch):
    log = AppendOnlyLog(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    inject_write_failure(
        monkeypatch, Directory, "rename", str(tmp_path), after_writing=False
    )
    with pytest.raises(RuntimeError, match="simulated crash"):
        log.append(create_key_value_df(spark, a=1), "first")
    assert log.is_empty()
    for value in (2, 3):
        log.append(create_key_value_df(spark, a=value), "first")
    assert content(log.read()) == [("a", 2)]


def test_table_copied_without_index_recovers_commit_history(spark, tmp_path):
    for value in (1, 2, 3):
        SnapshotTable(spark, f"{tmp_path}/old", KEY_VALUE_SCHEMA).replace(
            create_key_value_df(spark, a=value), f"load-{value}"
        )
    shutil.copytree(
        tmp_path / "old", tmp_path / "new", ignore=shutil.ignore_patterns("_*")
    )
    for value in (4, 2):
        SnapshotTable(spark, f"{tmp_path}/new", KEY_VALUE_SCHEMA).replace(
            create_key_value_df(spark, a=value), f"load-{value}"
        )
    assert content(
        SnapshotTable(spark, f"{tmp_path}/new", KEY_VALUE_SCHEMA).read()
    ) == [("a", 4)]


def test_tombstoned_key_stays_deleted_until_upserted_again(spark, tmp_path):
    schema = build_struct(key=STRING, value=LONG, is_deleted=BOOLEAN)
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], tombstone="is_deleted")

    def upsert_and_compact(**values):
        table.upsert(
            create_key_value_df(spark, **values).withColumn(
                "is_deleted", isnull("value")
            )
        )
        before_compaction = content(table.read())
        table.compact()
        assert content(table.read()) == before_compaction
        return before_compaction

    assert upsert_and_compact(a=1, b=1, c=None) == [("a", 1), ("b", 1)]
    assert upsert_and_compact(a=None) == [("b", 1)]
    assert upsert_and_compact(a=2) == [("a", 2), ("b", 1)]
