"""Tests for the DataFrame helpers shared by several operators."""

import time
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql.functions import col

from txnrisk.llm.frames import checkpoint_and_release_shuffles


def list_shuffle_files():
    return set(
        Path(SparkFiles.getRootDirectory())
        .parents[1]
        .glob("blockmgr-*/*/shuffle_*.data")
    )


def test_checkpoint_releases_shuffle_files_and_preserves_rows(spark):
    initial_files = list_shuffle_files()
    counts_df = spark.range(1000).groupBy((col("id") % 10).alias("digit")).count()
    expected = sorted(counts_df.collect())
    files_before_checkpoint = list_shuffle_files()
    assert files_before_checkpoint - initial_files

    checkpointed_df = checkpoint_and_release_shuffles(counts_df)
    deadline = time.monotonic() + 10
    while (
        list_shuffle_files() - files_before_checkpoint and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before_checkpoint
    assert sorted(checkpointed_df.collect()) == expected
