"""Tests for the graph and array helpers shared by the operators."""

import random
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql.functions import col, count, spark_partition_id, when

from tests.llm.support import reference_components
from txnrisk.llm.arrays import text_slices, utf8_bytes, rebatch_by_group
from txnrisk.llm.components import connected_components
from txnrisk.llm.frames import running_sums, salted_join
from txnrisk.session import overridden

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def test_connected_components_handles_long_chains_and_hubs_across_partitions(spark):
    chain = random.Random(1).sample(range(-200, 200), 400)
    edges = [
        *pairwise(chain),
        *((9999, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (7001, 7002),
        (7002, 7001),
    ]
    with overridden(spark, NO_AQE_OR_BROADCAST_CONF):
        actual = connected_components(
            spark.createDataFrame(edges, "a long, b long").repartition(8)
        ).collect()
    expected = reference_components({node for edge in edges for node in edge}, edges)
    assert sorted(map(tuple, actual)) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_salted_join_distributes_hot_key_without_losing_rows(spark):
    skewed_df = spark.range(4000).withColumn(
        "key", when(col("id") < 3990, 0).otherwise(col("id"))
    )
    with overridden(
        spark, {**NO_AQE_OR_BROADCAST_CONF, "spark.sql.shuffle.partitions": "32"}
    ):
        joined_df = salted_join(
            skewed_df,
            spark.range(1).selectExpr("id AS key", "7 AS value"),
            ["key"],
            "id",
            "left",
        )
        partition_counts = (
            joined_df.groupBy(spark_partition_id())
            .agg(count("*"), count("value"))
            .collect()
        )
    assert [sum(row[column] for row in partition_counts) for column in (1, 2)] == [
        4000,
        3990,
    ]
    assert max(row[1] for row in partition_counts) < 800


def test_running_sums_carry_across_block_boundaries(spark):
    arrays = [list(range(length)) for length in (0, 1, 256, 257, 1000)]
    df = spark.createDataFrame([(values,) for values in arrays], "values array<int>")
    sums_df = df.select(running_sums(col("values")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values)) for values in arrays
    ]


def test_rebatch_by_group_never_splits_groups():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 1], [1, 1], [1, 2, 3], [3, 4])
    ]
    assert [
        table["key"].to_pylist() for table in rebatch_by_group(batches, ["key"])
    ] == [[1] * 5 + [2], [3, 3], [4]]
    assert list(rebatch_by_group([], ["key"])) == []


def test_slices_cover_all_texts():
    texts = pa.array(["ab", None, "é" * 20, "", "cd", "efg"])
    parts = [texts[part] for part in text_slices(texts, 4)]
    assert [part.to_pylist() for part in parts] == [
        ["ab", None, "é" * 20],
        ["", "cd"],
        ["efg"],
    ]
    assert [utf8_bytes(part)[0].tobytes() for part in parts[1:]] == [b"cd", b"efg"]
