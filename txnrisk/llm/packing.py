"""Pack tokenized documents into training sequences using best-two-fit bin packing."""

import math
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from txnrisk.llm.arrays import lengths_to_offsets, concat_ranges, text_slices
from txnrisk.llm.frames import ARROW_BATCH_BYTES, limit_arrow_batch_size
from txnrisk.llm.tokens import Encoder, read_tokenizer
from txnrisk.session import get_shuffle_partitions

_SEQUENCES_PER_POOL = 1 << 32
# Maximum number of hot ids to salt across pools. Any id beyond this limit has at most 1 / _MAX_HOT_IDS of the rows.
_MAX_HOT_IDS = 4096


class _PendingItems:
    """Multiset of the lengths of items that have not been packed yet."""

    def __init__(self, lengths: np.ndarray, capacity: int) -> None:
        self.counts = np.bincount(lengths, minlength=capacity + 1)
        self.lengths = np.flatnonzero(self.counts).tolist()

    def longest_within(self, free_space: int) -> int:
        """Return the largest pending length that fits in `free_space`, or 0 if none fits."""
        index = bisect_right(self.lengths, free_space)
        return self.lengths[index - 1] if index else 0

    def best_pair_within(self, free_space: int, min_length: int) -> tuple[int, int]:
        """Return the two lengths, each at least `min_length`, that best fill `free_space`, or (0, 0) if none fit."""
        lengths = min_length + np.flatnonzero(self.counts[min_length:free_space])
        shorter = lengths[: np.searchsorted(lengths, free_space // 2, "right")]
        longer = lengths[np.searchsorted(lengths, free_space - shorter, "right") - 1]
        totals = np.where(
            (longer > shorter) | (self.counts[shorter] > 1), shorter + longer, 0
        )
        if not totals.any():
            return 0, 0
        best = totals.argmax()
        return int(longer[best]), int(shorter[best])

    def take(self, length: int) -> int:
        self.counts[length] -= 1
        if not self.counts[length]:
            self.lengths.remove(length)
        return length

    def put_back(self, length: int) -> None:
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] += 1


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's zero-based bin id and offset within that bin. Lengths must be from 1 to `capacity`.

    Each bin is filled greedily with the longest item that fits. Its shortest item is then swapped for two pending
    items if they leave less free space (Friesen and Langston, "Analysis of a Compound Bin Packing Algorithm", 1991).
    As in the paper, each of the two must be at least a sixth of the capacity, which reserves short items for the
    leftover space in later bins. Items of equal length are assigned in input order.
    """
    pending = _PendingItems(lengths, capacity)
    bins = []
    while pending.lengths:
        bin_items, free_space = [], capacity
        while length := pending.longest_within(free_space):
            bin_items.append(pending.take(length))
            free_space -= length
        if free_space and len(bin_items) > 1:
            pair = pending.best_pair_within(
                free_space + bin_items[-1], math.ceil(capacity / 6)
            )
            if sum(pair) > bin_items[-1]:
                pending.put_back(bin_items.pop())
                bin_items.extend(map(pending.take, pair))
        bins.append(bin_items)

    packed_lengths = np.array(
        [length for bin_items in bins for length in bin_items], np.int64
    )
    item_counts = np.array([len(bin_items) for bin_items in bins], np.int64)
    bin_ids = np.repeat(np.arange(len(bins)), item_counts)
    starts = lengths_to_offsets(packed_lengths)[:-1]
    packed_indices = np.empty(len(lengths), np.int64)
    packed_indices[np.argsort(lengths, kind="stable")] = np.argsort(
        packed_lengths, kind="stable"
    )
    return (
        bin_ids[packed_indices],
        (starts - starts[lengths_to_offsets(item_counts)[bin_ids]])[packed_indices],
    )


def _tokenize_and_chunk(
    docs: pa.RecordBatch, encoder: Encoder, capacity: int, end_id: int
) -> pa.RecordBatch:
    """Tokenize each document, append `end_id` and chunk it. Only its first chunk may be shorter than `capacity`."""
    ids, offsets = encoder.encode(docs["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    token_counts = np.diff(offsets) + 1
    counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(docs)), counts)
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    ends = (token_counts - (counts - 1) * capacity)[
        doc_indices
    ] + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "token_ids": pa.Array.from_buffers(
                pa.large_binary(), len(lengths), buffers
            ).cast(pa.binary()),
        }
    )


def _pack_pool(
    pool: int, batches: Iterable[pa.RecordBatch], capacity: int, max_buffered: int
) -> Iterator[pa.RecordBatch]:
    """Emit full chunks immediately. Buffer partial chunks and pack them at `max_buffered` or at the end of input."""

    def add_placement(
        chunks: pa.RecordBatch, sequence_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return chunks.append_column(
            "sequence_id", pa.array(sequence_ids)
        ).append_column("offset", pa.array(offsets))

    next_sequence_id, buffered = pool * _SEQUENCES_PER_POOL, []
    for chunks, next_batch in pairwise(chain(batches, [None])):
        is_full = pc.equal(chunks["length"], capacity)
        full = chunks.filter(is_full)
        yield add_placement(
            full, next_sequence_id + np.arange(len(full)), np.zeros(len(full), np.int64)
        )
        next_sequence_id += len(full)
        buffered.append(chunks.filter(pc.invert(is_full)))
        if next_batch is None or sum(map(len, buffered)) >= max_buffered:
            bins, offsets = best_two_fit(
                np.concatenate([batch["length"].to_numpy() for batch in buffered]),
                capacity,
            )
            for batch, (start, stop) in zip(
                buffered,
                pairwise(lengths_to_offsets(list(map(len, buffered)))),
                strict=True,
            ):
                yield add_placement(
                    batch, next_sequence_id + bins[start:stop], offsets[start:stop]
                )
            next_sequence_id, buffered = (
                next_sequence_id + int(bins.max(initial=-1)) + 1,
                [],
            )


def _assign_pools(df: DataFrame, pool_documents: int) -> DataFrame:
    """Add a hashed `pool` column. Hot ids with more than `pool_documents` rows are salted by input partition."""
    id_hash = xxhash64("doc_id")
    hot_ids = (
        df.groupBy(id_hash.alias("id_hash"))
        .count()
        .filter(col("count") > pool_documents)
    )
    hot_hashes = [
        row.id_hash
        for row in hot_ids.orderBy(desc("count"), "id_hash")
        .limit(_MAX_HOT_IDS)
        .collect()
    ]
    key = xxhash64(
        "doc_id", "text", when(id_hash.isin(hot_hashes), spark_partition_id())
    )
    num_pools = max(math.ceil(df.count() / pool_documents), 1)
    return df.withColumn("pool", pmod(key, lit(num_pools)).cast("int"))


def _slice_by_pool(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches sorted by pool into size-limited slices that each belong to a single pool."""
    for batch in batches:
        starts = np.unique(batch["pool"].to_numpy(), return_index=True)[1].tolist()
        for start, stop in pairwise([*starts, len(batch)]):
            docs = batch[start:stop]
            yield from (
                docs[row_slice]
                for row_slice in text_slices(docs["text"], ARROW_BATCH_BYTES)
            )


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    end_id: int = 2,
    tokenizer_path: str | None = None,
    pool_documents: int = 8192,
) -> DataFrame:
    """Bin-pack `docs` into sequences of at most `capacity` tokens and return one row per document chunk.

    Each document is encoded as its token ids followed by `end_id`. It is split only if it exceeds the capacity, in
    which case only the first chunk may be partial. The output columns are `doc_id`, `piece` (zero-based chunk index),
    `start` (token offset in the document), `length`, `token_ids` (little-endian uint32), `sequence_id` and `offset`
    (token offset in the sequence, where chunks are contiguous from 0). Sequence ids are unique but not consecutive.

    Documents are hashed into pools of about `pool_documents`, and each pool is tokenized and packed independently.
    This bounds task memory and wastes at most about one sequence per pool. Length ties are broken by id, then text, so
    the result is independent of input order, and of input partitioning unless a single id would overflow a pool.

    Null or empty text is encoded as just `end_id`, and long text is never truncated. Every row is packed, including
    duplicates and rows with a null id. Other columns are ignored. Empty input produces empty output.
    """
    if capacity < 1 or pool_documents < 1:
        raise ValueError("capacity and pool_documents must be at least 1")
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    tokenizer_broadcast = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for pool, pool_batches in groupby(
            _slice_by_pool(batches), lambda batch: batch["pool"][0].as_py()
        ):
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            chunks = (
                _tokenize_and_chunk(batch, encoder, capacity, end_id)
                for batch in pool_batches
            )
            yield from _pack_pool(pool, chunks, capacity, 2 * pool_documents)

    pooled = _assign_pools(
        docs.select(col("doc_id").cast("long"), "text"), pool_documents
    )
    partitioned = pooled.repartitionById(
        get_shuffle_partitions(spark), "pool"
    ).sortWithinPartitions("pool", "doc_id", "text")
    schema = "doc_id long, piece int, start long, length long, token_ids binary, sequence_id long, offset long"
    return partitioned.mapInArrow(pack_partition, schema)


def assemble_sequences(chunks: DataFrame) -> DataFrame:
    """Concatenate `pack_documents` chunks into rows of `sequence_id`, `length`, `token_ids`, `doc_ids`, `offsets`."""
    sorted_chunks = array_sort(collect_list(struct("offset", "doc_id", "token_ids")))
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("parts")
    )
    return sequences.select(
        "sequence_id",
        "length",
        aggregate(
            "parts", lit(b""), lambda acc, chunk: concat(acc, chunk.token_ids)
        ).alias("token_ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )
