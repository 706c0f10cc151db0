"""Find links between equivalence classes of identical rows and propagate them back to the rows.

Near-duplicate operators compare one representative per class, so a group of exact duplicates costs one comparison
regardless of its size. A representative has one member's unique `row_id`, the class's minimum `id`, and the class
size in `copies`.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from txnrisk.llm.arrays import rebatch_by_group
from txnrisk.llm.components import connected_components, spanning_stars
from txnrisk.llm.frames import salted_join
from txnrisk.session import checkpointed

Pairs = tuple[np.ndarray, np.ndarray]


def tile_links(
    tiles_df: DataFrame,
    keys: Sequence[str],
    find_pairs: Callable[[pa.Table], Iterable[Pairs]],
) -> DataFrame:
    """Return the `linked` row count and a component `root` id for each linked representative in each tile.

    A tile is a bounded-size group of rows with equal `keys`. `find_pairs` receives complete tiles, each sorted by
    `block`, and yields the row indices of linked pairs in batches, with no tile spanning two batches. The pairs are
    aggregated within the task and never shuffled.
    """

    def aggregate_links(table: pa.Table) -> pa.RecordBatch:
        row_ids, ids, copies = (
            table[name].to_numpy() for name in ("row_id", "id", "copies")
        )
        link_counts = np.zeros(len(table), np.int64)
        roots = ids.copy()
        for left, right in find_pairs(table):
            np.add.at(link_counts, left, copies[right])
            np.add.at(link_counts, right, copies[left])
            leaf_indices, root_indices = spanning_stars(left, right)
            roots[leaf_indices] = ids[root_indices]
        return pa.record_batch(
            {"row_id": row_ids, "id": ids, "root": roots, "linked": link_counts}
        ).filter(link_counts > 0)

    sorted_df = tiles_df.repartition(*keys).sortWithinPartitions(*keys, "block")
    schema = "row_id long, id long, root long, linked long"
    return checkpointed(
        sorted_df.mapInArrow(
            lambda batches: map(aggregate_links, rebatch_by_group(batches, keys)),
            schema,
        )
    )


def assign_components(
    df: DataFrame, classes_df: DataFrame, join_keys: Sequence[str], links_df: DataFrame
) -> DataFrame:
    """Add `n_links` and `component_id` to `df`, which must have `id` and `row_id` columns.

    `join_keys` match each row to its representative in `classes_df`, and `links_df` is the output of `tile_links`.
    Rows in the same class are linked to each other. Rows without a class have no links.
    """
    totals_df = classes_df.join(
        links_df.groupBy("row_id").agg(F.sum("linked").alias("linked")),
        "row_id",
        "left",
    )
    n_links = col("copies") - 1 + coalesce("linked", lit(0))
    totals_df = totals_df.select(
        *join_keys, col("id").alias("root"), n_links.alias("n_links")
    ).filter(col("n_links") > 0)
    joined_df = checkpointed(salted_join(df, totals_df, join_keys, "row_id", "left"))
    duplicates_df = joined_df.filter(col("id") != col("root"))
    components_df = connected_components(
        links_df.select("id", "root").union(duplicates_df.select("id", "root"))
    )
    return joined_df.join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    ).select(
        *df.columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
