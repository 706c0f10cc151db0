"""Connected components over a distributed edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from txnrisk.llm.frames import salted_join
from txnrisk.session import checkpointed

MAX_EDGES_IN_MEMORY = 1 << 20


def spanning_stars(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = endpoints[: len(left)]
    dst = endpoints[len(left) :]
    root = np.arange(len(nodes))
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        src, dst = root[src], root[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    is_leaf = root != np.arange(len(nodes))
    return nodes[is_leaf], nodes[root[is_leaf]]


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(buffer).columns
        )
        return pa.record_batch(
            list(spanning_stars(*endpoints)), names=["node", "parent"]
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= MAX_EDGES_IN_MEMORY:
            yield contract_batches(buffer)
            buffer = []
    if buffer:
        yield contract_batches(buffer)


def _contract_edges(edges_df: DataFrame) -> DataFrame:
    return edges_df.mapInArrow(_contract_partition, "node long, parent long")


def _merge_parents(edges_df: DataFrame) -> DataFrame:
    return checkpointed(
        _contract_edges(edges_df.repartition("node").sortWithinPartitions("node"))
    )


def _jump_to_grandparents(edges_df: DataFrame) -> DataFrame:
    grandparents_df = (
        edges_df.groupBy("node")
        .agg(F.min("parent").alias("grandparent"))
        .withColumnRenamed("node", "parent")
    )
    joined_df = salted_join(edges_df, grandparents_df, ["parent"], "node", "left")
    return joined_df.select("node", coalesce("grandparent", "parent").alias("parent"))


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    endpoints_df = edges_df.select("node", lit(1).alias("up")).union(
        edges_df.select("parent", lit(0))
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("up").alias("up"), count("*").alias("degree")
    )
    return degrees_df.filter((col("up") == 1) & (col("degree") > 1)).count() == 0


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each non-root `node` with its `component`, identified by the smallest reachable node (the root).

    `edges_df` must have two non-null long columns. Edge direction, duplicates and self-loops are ignored. This
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), and each task also contracts its local edges. A node has at most one parent from each task, and the join
    on parent is salted, so no component has to fit in a single partition.
    """
    edges_df = _merge_parents(_contract_edges(edges_df))
    while not _is_star_forest(edges_df):
        edges_df = _merge_parents(_jump_to_grandparents(edges_df))
    return edges_df.withColumnRenamed("parent", "component")
