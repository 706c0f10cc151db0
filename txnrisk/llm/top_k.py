"""Exact top-k search over integer vectors, pruned by segment statistics at several resolutions.

When two vectors are split into segments of length l, their squared distance is at least l times the sum of the squared
differences of the segments' means and of their standard deviations (Hwang, Han and Ahn, "A Fast Nearest Neighbor
Search Algorithm by Nonlinear Embedding", 2012). Shorter segments give tighter bounds. With both norms known, a
lower bound on the distance gives an upper bound on the inner product.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from txnrisk.llm.arrays import lists_to_matrix
from txnrisk.llm.frames import indices
from txnrisk.session import checkpointed

METRICS = ("inner_product", "euclidean")
# Below this squared norm, every inner product and squared distance fits in a long.
MAX_SQUARED_NORM = 2.0**60

_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 1024
_VALUES_PER_BATCH = 1 << 20
# While more than this fraction of pairs is unpruned, a dense matrix product is faster than gathering their rows.
_DENSITY_THRESHOLD = 0.05
# Floating-point bounds are relaxed by this fraction of the squared norms, which far exceeds their rounding error.
_BOUND_TOLERANCE = 1e-9


def segment_statistics(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Compute the mean and standard deviation of each segment.

    The output is scaled so that row norms are preserved and distances between rows never exceed those in `vectors`.
    """
    padded = np.pad(
        vectors.astype(np.float64), ((0, 0), (0, -vectors.shape[1] % segment_length))
    )
    segments = padded.reshape(len(vectors), -1, segment_length)
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of `left[rows[i]]` and `right[columns[i]]` for each i."""
    products = np.empty(len(rows), left.dtype)
    batch_size = _VALUES_PER_BATCH // left.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(rows), batch_size)
    ):
        products[batch] = np.einsum(
            "ij,ij->i", left[rows[batch]], right[columns[batch]]
        )
    return products


class _VectorBlock:
    """A block of vectors with their ids, squared norms and coarse-to-fine segment statistics."""

    def __init__(
        self, rows: pa.Table, dimension: int, segment_lengths: Sequence[int]
    ) -> None:
        self.ids = rows["vec_id"].to_numpy()
        self.row_ids = rows["row_id"].to_numpy()
        self.vectors = lists_to_matrix(rows["embedding"], dimension, np.int64)
        self.norms = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.levels = [
            segment_statistics(self.vectors, length) for length in segment_lengths
        ]


def _prune_candidates(
    queries: _VectorBlock, candidates: _VectorBlock, cutoffs: np.ndarray, metric: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, candidate) indices whose score upper bound reaches the query's cutoff at every resolution."""
    norm_sums = (queries.norms[:, None] + candidates.norms).astype(np.float64)
    squared_radius = (
        norm_sums - 2 * cutoffs[:, None]
        if metric == "inner_product"
        else -cutoffs[:, None]
    )
    thresholds = squared_radius + _BOUND_TOLERANCE * norm_sums
    keep_mask = queries.ids[:, None] != candidates.ids
    for query_stats, candidate_stats in zip(
        queries.levels, candidates.levels, strict=True
    ):
        if np.count_nonzero(keep_mask) > _DENSITY_THRESHOLD * keep_mask.size:
            keep_mask &= norm_sums - 2 * query_stats @ candidate_stats.T <= thresholds
        else:
            pairs = np.nonzero(keep_mask)
            keep_mask[pairs] = (
                norm_sums[pairs]
                - 2 * _pair_inner_products(query_stats, candidate_stats, *pairs)
                <= thresholds[pairs]
            )
    return np.nonzero(keep_mask)


def _search_top_k(
    queries: _VectorBlock, candidate_blocks: Sequence[_VectorBlock], k: int, metric: str
) -> pa.Table:
    """Find each query's top `k` candidates, using its running k-th best score as the cutoff for the next block."""
    cutoffs = np.full(len(queries.ids), -np.inf)
    query_indices, neighbour_ids, scores = np.zeros((3, 0), np.int64)
    for candidates in candidate_blocks:
        rows, columns = _prune_candidates(queries, candidates, cutoffs, metric)
        exact_scores = _pair_inner_products(
            queries.vectors, candidates.vectors, rows, columns
        )
        if metric == "euclidean":
            exact_scores = (
                2 * exact_scores - queries.norms[rows] - candidates.norms[columns]
            )
        new_matches = np.stack([rows, candidates.ids[columns], exact_scores])[
            :, exact_scores >= cutoffs[rows]
        ]
        merged = np.hstack(
            [np.stack([query_indices, neighbour_ids, scores]), new_matches]
        )
        merged = merged[:, np.lexsort((merged[1], -merged[2], merged[0]))]
        ranks = np.arange(merged.shape[1]) - np.searchsorted(merged[0], merged[0]) + 1
        cutoffs[merged[0, ranks == k]] = merged[2, ranks == k]
        query_indices, neighbour_ids, scores = merged[:, ranks <= k]
    columns = [
        queries.row_ids[query_indices],
        queries.ids[query_indices],
        neighbour_ids,
        scores,
    ]
    return pa.table(columns, names=["row_id", "query_id", "vec_id", "score"])


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    if not isinstance(
        vectors.select("embedding").schema[0].dataType.elementType, IntegralType
    ):
        raise TypeError("embeddings must be arrays of integers; see vectors.quantised")
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    embeddings = vectors.select(col("vec_id").cast("long"), "embedding")
    return embeddings.filter(
        col("vec_id").isNotNull() & (squared_norm < MAX_SQUARED_NORM)
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    metric: str = "inner_product",
    segment_lengths: Sequence[int] = (32, 8, 2),
    query_block: int = 16_384,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return up to `k` best candidates per query, as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need `vec_id` and an integer array `embedding`. The score is the exact inner product, or the negated
    squared distance for `euclidean`. Ties go to the smaller id. A query never matches a candidate with its own id.

    Both inputs are hash-partitioned into blocks of about the given sizes, independently of their values. Each pair of
    blocks is searched as one tile, so neither input is broadcast. Each tile emits at most `k` rows per query.

    A row is dropped if its id or vector is null, the vector contains a null, or its squared norm is at least
    `MAX_SQUARED_NORM`. Shorter vectors, including empty ones, are zero-padded. Duplicate rows are treated as separate
    queries or candidates. Other columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or metric not in METRICS:
        raise ValueError(f"k must be at least 1, and metric one of {METRICS}")
    vectors = _filter_valid_vectors(queries).withColumn("is_query", lit(True))
    vectors = vectors.union(
        _filter_valid_vectors(candidates).withColumn("is_query", lit(False))
    )
    vectors = checkpointed(vectors.withColumn("row_id", monotonically_increasing_id()))
    is_query = col("is_query")
    num_queries, num_candidates, max_dimension = vectors.agg(
        count_if(is_query), count_if(~is_query), F.max(F.size("embedding"))
    ).first()
    num_query_blocks = math.ceil(num_queries / query_block)
    num_candidate_blocks = math.ceil(num_candidates / candidate_block)

    def split_into_blocks(rows: pa.Table, size: int) -> list[_VectorBlock]:
        return [
            _VectorBlock(rows.slice(start, size), max_dimension or 1, segment_lengths)
            for start in range(0, len(rows), size)
        ]

    def search_tile(tile: pa.Table) -> pa.Table:
        query_mask = tile["is_query"].to_numpy()
        candidate_blocks = split_into_blocks(
            tile.filter(~query_mask), _CANDIDATE_BATCH_SIZE
        )
        results = [
            _search_top_k(batch, candidate_blocks, k, metric)
            for batch in split_into_blocks(tile.filter(query_mask), _QUERY_BATCH_SIZE)
        ]
        return pa.concat_tables(results) if results else pa.table({})

    block_id = pmod(
        xxhash64("row_id"),
        when(is_query, num_query_blocks).otherwise(num_candidate_blocks),
    )
    replicated = vectors.withColumn(
        "other",
        explode(
            indices(when(is_query, num_candidate_blocks).otherwise(num_query_blocks))
        ),
    )
    other_block_id = col("other").cast("long")
    tile_id = when(
        is_query, block_id * num_candidate_blocks + other_block_id
    ).otherwise(other_block_id * num_candidate_blocks + block_id)
    output_schema = "row_id long, query_id long, vec_id long, score long"
    tile_results = (
        replicated.withColumn("tile", tile_id)
        .groupBy("tile")
        .applyInArrow(search_tile, output_schema)
    )
    rank = row_number().over(
        Window.partitionBy("row_id").orderBy(desc("score"), "vec_id")
    )
    return tile_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)
