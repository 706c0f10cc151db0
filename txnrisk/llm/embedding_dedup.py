"""Near-duplicate vector detection using multiprobe cross-polytope LSH with candidate pair verification.

Two vectors collide when the primary bucket of one is the primary or a probed bucket of the other. Large buckets are
split into blocks, and each pair of blocks forms a separate tile. Pairs are never shuffled: the task that verifies them
emits only link counts and a spanning forest.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    exists,
    explode,
    greatest,
    inline,
    least,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import (
    group_offsets,
    to_list_array,
    lists_to_matrix,
    concat_ranges,
)
from txnrisk.llm.classes import Pairs, tile_links, assign_components
from txnrisk.llm.cross_polytope import CrossPolytopeHash
from txnrisk.llm.frames import (
    indices,
    is_broadcastable,
    limit_arrow_batch_size,
    salted_join,
)
from txnrisk.llm.vectors import is_finite
from txnrisk.session import checkpointed

_TILE_KEYS = ["bucket", "first_block", "second_block"]
# Tiles up to this size are verified pairwise in one batch; each larger tile uses its own matrix product.
_SMALL_TILE_SIZE = 8
_VECTOR_BATCH_SIZE = 1024


def _rescale_vectors(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unchanged."""
    vectors = lists_to_matrix(embeddings, width, np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _with_hash_codes(vectors_df: DataFrame, hasher: CrossPolytopeHash) -> DataFrame:
    def compute_codes(embeddings: pa.Array) -> pa.Array:
        chunks = (
            embeddings.slice(start, _VECTOR_BATCH_SIZE)
            for start in range(0, len(embeddings), _VECTOR_BATCH_SIZE)
        )
        flat_codes = np.concatenate(
            [
                hasher.codes(_rescale_vectors(chunk, hasher.width)).ravel()
                for chunk in chunks
            ]
        )
        return to_list_array(
            flat_codes, np.full(len(embeddings), hasher.tables * hasher.probes)
        )

    return checkpointed(
        vectors_df.withColumn(
            "codes", arrow_udf(compute_codes, "array<long>")("embedding")
        )
    )


def _assign_tiles(vectors_df: DataFrame, probes: int, block_vectors: int) -> DataFrame:
    """Replicate each vector to its tiles. Only ids are shuffled for the many buckets with no candidate pair."""
    probes_df = vectors_df.select(
        "row_id", posexplode("codes").alias("place", "bucket")
    )
    bucket_sizes_df = probes_df.groupBy("bucket").agg(
        count("*").alias("size"), F.min(col("place") % probes).alias("nearest")
    )
    candidate_buckets_df = bucket_sizes_df.filter(
        (col("size") > 1) & (col("nearest") == 0)
    )
    candidate_buckets_df = checkpointed(
        candidate_buckets_df.select(
            "bucket", ceil(col("size") / block_vectors).alias("blocks")
        )
    )
    if is_broadcastable(candidate_buckets_df):
        collisions_df = probes_df.join(broadcast(candidate_buckets_df), "bucket")
    else:
        collisions_df = salted_join(
            probes_df, candidate_buckets_df, ["bucket"], "row_id"
        )
    assignments_df = collisions_df.groupBy("row_id").agg(
        collect_list(struct("bucket", "blocks")).alias("route")
    )
    return (
        vectors_df.join(assignments_df, "row_id")
        .select(*vectors_df.columns, inline("route"))
        .withColumn("block", pmod(xxhash64("row_id"), "blocks"))
        .withColumn("other", explode(indices(col("blocks"))))
        .withColumns(
            {
                "first_block": least("block", "other"),
                "second_block": greatest("block", "other"),
            }
        )
        .drop("blocks", "other")
    )


def _find_similar_pairs(
    vectors: np.ndarray, offsets: np.ndarray, threshold: float
) -> Iterator[Pairs]:
    """Yield batches of within-tile pairs with cosine similarity of at least `threshold`. No tile spans two batches."""
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    tile_sizes = np.diff(offsets)
    row_indices = np.arange(len(vectors))
    pair_counts = np.where(
        np.repeat(tile_sizes <= _SMALL_TILE_SIZE, tile_sizes),
        np.repeat(offsets[1:], tile_sizes) - row_indices - 1,
        0,
    )
    left = np.repeat(row_indices, pair_counts)
    right = concat_ranges(row_indices + 1, pair_counts)
    is_similar = (
        np.einsum("ij,ij->i", vectors[left], vectors[right])
        / np.sqrt(squared_norms[left] * squared_norms[right])
        >= threshold
    )
    yield left[is_similar], right[is_similar]
    for tile in (
        slice(start, stop)
        for start, stop in pairwise(offsets.tolist())
        if stop - start > _SMALL_TILE_SIZE
    ):
        similarities = (
            vectors[tile]
            @ vectors[tile].T
            / np.sqrt(np.outer(squared_norms[tile], squared_norms[tile]))
        )
        left, right = np.nonzero(np.triu(similarities >= threshold, 1))
        yield tile.start + left, tile.start + right


def _filter_first_collisions(
    left: np.ndarray, right: np.ndarray, codes: np.ndarray, buckets: np.ndarray
) -> Pairs:
    """Keep pairs whose first collision, ordered by table and then by bucket, is in their current bucket.

    Each task can determine this from the hash codes alone, so pairs are deduplicated without a shuffle.
    """
    is_first = np.zeros(len(left), bool)
    pending_pairs = np.arange(len(left))
    for table_index in range(codes.shape[1]):
        left_codes = codes[left[pending_pairs], table_index]
        right_codes = codes[right[pending_pairs], table_index]
        in_left_primary = (right_codes == left_codes[:, :1]).any(axis=1)
        in_right_primary = (left_codes == right_codes[:, :1]).any(axis=1)
        first_bucket = np.where(
            in_left_primary
            & (~in_right_primary | (left_codes[:, 0] < right_codes[:, 0])),
            left_codes[:, 0],
            right_codes[:, 0],
        )
        is_first[pending_pairs] = (in_left_primary | in_right_primary) & (
            first_bucket == buckets[left[pending_pairs]]
        )
        pending_pairs = pending_pairs[~(in_left_primary | in_right_primary)]
        if not len(pending_pairs):
            break
    return left[is_first], right[is_first]


def _find_duplicate_pairs(
    table: pa.Table, hasher: CrossPolytopeHash, threshold: float
) -> Iterator[Pairs]:
    buckets = table["bucket"].to_numpy()
    blocks = table["block"].to_numpy()
    is_diagonal = table["first_block"].to_numpy() == table["second_block"].to_numpy()
    codes = (
        table["codes"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(table), hasher.tables, hasher.probes)
    )
    for left, right in _find_similar_pairs(
        _rescale_vectors(table["embedding"], hasher.width),
        group_offsets(table, _TILE_KEYS),
        threshold,
    ):
        belongs_to_tile = is_diagonal[left] | (blocks[left] != blocks[right])
        yield _filter_first_collisions(
            left[belongs_to_tile], right[belongs_to_tile], codes, buckets
        )


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    probes: int = 4,
    block_vectors: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return each vector's `vec_id`, `n_links`, `component_id` and `kept` (true for a component's smallest id).

    Vectors are linked if they collide in a bucket and their double-precision cosine similarity is at least
    `threshold`. Every row is hashed and nothing is fitted to the data. The number of tables is chosen so that a pair
    exactly at the threshold is found with probability `recall`. More similar pairs have higher recall, and exact
    duplicates, which are collapsed first, are always found. Each vector probes `probes` buckets per table. Bucket
    sizes are not capped, and the block size `block_vectors` does not affect the result. Exact link counts take time
    quadratic in the size of a group of distinct near-duplicates, with the work distributed across tiles.

    Vectors that are null, empty or all zeros, or contain a null or non-finite component, have no links. Shorter
    vectors are zero-padded. Rows with a null id are dropped. Every other row produces one output row, so repeated
    rows count as duplicates, and rows with the same id belong to the same component. Other columns are ignored.
    Empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1 and probes >= 1):
        raise ValueError(
            "threshold must be in (0, 1], recall in (0, 1), and probes at least 1"
        )
    limit_arrow_batch_size(embeddings_df.sparkSession)
    vector = col("embedding")
    valid_vector = when(
        is_finite(vector) & exists(vector, lambda value: value != 0), vector
    )
    vectors_df = embeddings_df.select(
        col("vec_id").cast("long").alias("id"), valid_vector.alias("embedding")
    ).dropna(subset="id")
    dedup_keys = {
        "first_hash": xxhash64(vector),
        "second_hash": xxhash64(size(vector), vector),
    }
    vectors_df = checkpointed(
        vectors_df.withColumns({**dedup_keys, "row_id": monotonically_increasing_id()})
    )

    min_aggs = (F.min(name).alias(name) for name in ("row_id", "id", "embedding"))
    grouped = vectors_df.filter(vector.isNotNull()).groupBy(*dedup_keys)
    distinct_df = checkpointed(grouped.agg(*min_aggs, count("*").alias("copies")))
    num_vectors, dimensions = distinct_df.agg(count("*"), F.max(size(vector))).first()
    hasher = CrossPolytopeHash.sized(
        num_vectors, dimensions or 1, threshold, recall, probes, seed
    )
    hashed_df = _with_hash_codes(distinct_df.drop(*dedup_keys), hasher)
    tiles_df = _assign_tiles(hashed_df, hasher.probes, block_vectors)
    links_df = tile_links(
        tiles_df,
        _TILE_KEYS,
        lambda table: _find_duplicate_pairs(table, hasher, threshold),
    )
    return assign_components(
        vectors_df.drop("embedding"), distinct_df, list(dedup_keys), links_df
    ).select(
        col("id").alias("vec_id"),
        "n_links",
        "component_id",
        (col("id") == col("component_id")).alias("kept"),
    )
