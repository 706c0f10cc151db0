"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs are found in tiles partitioned by set size. A tile pairs a bounded block of sets from one size band with
a block from the same or the next band; sets in more distant bands differ too much in size to match. Within a tile,
hashed bitmap signatures give an upper bound on each overlap (Sandes, Teodoro and Melo, "Bitmap Filter", 2020), and
the remaining candidate pairs are verified by exact intersection.

Tiling the whole corpus would be quadratic, so two lossless steps run first: identical sets are deduplicated, and the
rest are partitioned into neighbourhoods that no matching pair spans. Each neighbourhood is tiled independently.
Neighbourhoods are built from shared multi-shingle chains, because most single shingles are common in a large corpus.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from txnrisk.llm.arrays import (
    group_offsets,
    to_list_array,
    text_slices,
    utf8_bytes,
    rebatch_by_group,
)
from txnrisk.llm.classes import Pairs, tile_links, assign_components
from txnrisk.llm.components import connected_components, spanning_stars
from txnrisk.llm.frames import (
    broadcast_if_small,
    limit_arrow_batch_size,
    salted_join,
    checkpoint_and_release_shuffles,
)
from txnrisk.llm.shingles import (
    build_bitmaps,
    overlap_upper_bounds,
    build_shingle_sets,
    find_similar_pairs,
    min_chain_hashes,
    meets_jaccard_threshold,
)
from txnrisk.session import checkpointed

# A set is identified by its size and the sum of its shingle hashes.
_SET_KEYS = ["n_shingles", "set_hash"]
_TILE_KEYS = ["neighbourhood", "first_block", "second_block"]
_BLOCKS_PER_BAND = 1 << 32
# Use the longest chain length, up to this maximum, at which a matching set lacks at most this fraction of the chains.
_MAX_CHAIN_LENGTH = 2
_MAX_BROKEN_FRACTION = Fraction(2, 5)
# Beyond the chains that a matching set may lack, a probe includes one extra chain per this many.
_CHAINS_PER_WITNESS = 16
# When at most this many sets share a chain, their pairs are pre-filtered using short bitmaps of this many words.
_SCREENED_HOLDERS = 256
_SHORT_BITMAP_WORDS = 8


@dataclass(frozen=True)
class SimilaritySettings:
    """Two documents match if the Jaccard similarity of their `shingle_words`-word shingles is at least `threshold`."""

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap each set needs to match, which is also the size of its smallest possible match."""
        return -(-sizes * self.ratio.numerator // self.ratio.denominator)

    @property
    def chain_length(self) -> int:
        lengths = range(1, _MAX_CHAIN_LENGTH + 1)
        return max(
            (
                length
                for length in lengths
                if length * (1 - self.ratio) <= _MAX_BROKEN_FRACTION
            ),
            default=1,
        )

    def probes(self, sets: Sequence[np.ndarray]) -> tuple[pa.ListArray, np.ndarray]:
        """Return each set's probe (prefix) and witness count: the minimum overlap with any matching set's probe.

        A shingle missing from the other set breaks at most `chain_length` chains, and an added one breaks one fewer,
        so the fraction of broken chains is at most `chain_length` * (1 - threshold). The probe takes that fraction of
        the smallest chain hashes plus a margin, so it contains the smallest shared ones (the l-prefix scheme of Wang,
        Li and Feng, "Can We Beat the Prefix Filtering?", 2012).
        """
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        broken = self.chain_length * (1 - self.ratio)
        lengths = np.minimum(
            sizes * broken.numerator // broken.denominator
            + sizes // _CHAINS_PER_WITNESS
            + 1,
            sizes,
        )
        witnesses = self.least_overlap(sizes) // _CHAINS_PER_WITNESS + 1
        return (
            to_list_array(min_chain_hashes(sets, self.chain_length, lengths), lengths),
            witnesses,
        )

    def bands(self, sizes: np.ndarray) -> np.ndarray:
        """Assign each size to a band, just wide enough that matching sets fall in the same or adjacent bands."""
        ratio = self.ratio
        max_size = sizes.max(initial=0)
        starts = [1]
        while starts[-1] <= max_size:
            starts.append(starts[-1] * ratio.denominator // ratio.numerator + 1)
        return np.searchsorted(starts, sizes, "right")


def _compute_set_signatures(
    docs: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute the key, size band, short bitmap, probe and witness count of each row's shingle set."""

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        sizes = np.array([len(shingles) for shingles in sets], np.int64)
        probes, witnesses = similarity.probes(sets)
        return pa.record_batch(
            {
                "id": batch["id"],
                "text_hash": batch["text_hash"],
                "n_shingles": sizes,
                "set_hash": np.array([shingles.sum() for shingles in sets], np.int64),
                "band": similarity.bands(sizes),
                "witnesses": witnesses,
                "probe": probes,
                "bitmap": pa.array(
                    [
                        bitmap.tobytes()
                        for bitmap in build_bitmaps(sets, _SHORT_BITMAP_WORDS)
                    ],
                    pa.binary(),
                ),
            }
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            process_batch(batch[chunk])
            for batch in batches
            if len(batch)
            for chunk in text_slices(batch["text"])
        )

    schema = (
        "id long, text_hash long, n_shingles long, set_hash long, band long, witnesses long, probe array<long>,"
        " bitmap binary"
    )
    return checkpointed(
        docs.mapInArrow(process_partition, schema).withColumn(
            "row_id", monotonically_increasing_id()
        )
    )


def _deduplicate_sets(signatures: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty set, with its smallest `row_id`, first document and number of `copies`."""
    first_doc = F.min(
        struct("id", "text_hash", "band", "witnesses", "probe_size")
    ).alias("first")
    groups = (
        signatures.filter(col("n_shingles") > 0)
        .withColumn("probe_size", size("probe"))
        .groupBy(*_SET_KEYS)
    )
    sets = groups.agg(
        first_doc, F.min("row_id").alias("row_id"), count("*").alias("copies")
    )
    return checkpointed(sets.select(*_SET_KEYS, "row_id", "copies", "first.*"))


def _filter_candidate_sets(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the signatures of sets that share enough probe chains with other sets. This prunes most of a corpus."""
    unshared_counts = (
        signatures.select("row_id", "set_hash", explode("probe").alias("chain"))
        .groupBy("chain")
        .agg(
            F.min("row_id").alias("row_id"),
            (F.min("set_hash") == F.max("set_hash")).alias("is_private"),
        )
        .filter("is_private")
        .groupBy("row_id")
        .agg(count("*").alias("private"))
    )
    n_shared = col("probe_size") - coalesce("private", lit(0))
    candidate_ids = checkpoint_and_release_shuffles(
        sets.join(unshared_counts, "row_id", "left")
        .filter(n_shared >= col("witnesses"))
        .select("row_id")
    )
    return checkpointed(signatures.join(broadcast_if_small(candidate_ids), "row_id"))


def _select_rare_chains(signatures: DataFrame) -> DataFrame:
    """Return one row per shared `chain` that a probe needs to find all its matches, with its frequency in `holders`.

    Matching probes have at least `witnesses` entries in common, so each can drop `witnesses` - 1 and still overlap
    the other. Dropping the most frequent ones stops common phrases from connecting unrelated documents.
    """
    entries = signatures.select("row_id", explode("probe").alias("chain"))
    frequencies = (
        entries.groupBy("chain")
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    by_frequency = sort_array(
        collect_list(struct("holders", "chain")), asc=False
    ).alias("shared")
    shared_chains = (
        salted_join(entries, frequencies, ["chain"], "row_id")
        .groupBy("row_id")
        .agg(by_frequency)
    )
    rare_chains = F.slice("shared", col("witnesses").cast("int"), size("shared"))
    return signatures.join(shared_chains, "row_id").select(
        "row_id", "n_shingles", "bitmap", inline(rare_chains)
    )


def _build_candidate_edges(rows: pa.Table, threshold: Fraction) -> pa.RecordBatch:
    """Build edges between sets that share a chain and pass the size and bitmap filters.

    Each chain's rows must be sorted by set size. If a chain is too frequent for pairwise comparison, its sets are all
    connected to a synthetic node with a negative id that represents the chain.
    """
    ids, chains, sizes, frequencies = (
        rows[name].to_numpy() for name in ("row_id", "chain", "n_shingles", "holders")
    )
    bitmaps = (
        utf8_bytes(rows["bitmap"].combine_chunks())[0]
        .view(np.uint64)
        .reshape(len(rows), -1)
    )
    is_hot = frequencies > _SCREENED_HOLDERS
    edges = [(ids[is_hot], chains[is_hot] | -(1 << 63))]
    left = np.flatnonzero(~is_hot)
    offset = 0
    while len(left):
        offset += 1
        left = left[left + offset < len(rows)]
        passes_size_filter = meets_jaccard_threshold(
            sizes[left], sizes[left] + sizes[left + offset], threshold
        )
        left = left[(chains[left] == chains[left + offset]) & passes_size_filter]
        right = left + offset
        size_sums = sizes[left] + sizes[right]
        is_candidate = meets_jaccard_threshold(
            overlap_upper_bounds(bitmaps[left], bitmaps[right], size_sums),
            size_sums,
            threshold,
        )
        edges.append((ids[left[is_candidate]], ids[right[is_candidate]]))
    return pa.record_batch(
        list(spanning_stars(*map(np.concatenate, zip(*edges)))),
        names=["row_id", "tied_to"],
    )


def _assign_neighbourhoods(signatures: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the `row_id` and `neighbourhood` of each candidate set. Matching sets always share a neighbourhood."""

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_candidate_edges(rows, threshold)
            for rows in rebatch_by_group(batches, ["chain", "part"])
        )

    salt = pmod(xxhash64("row_id"), ceil(col("holders") / _SCREENED_HOLDERS))
    postings = (
        _select_rare_chains(signatures)
        .withColumn("part", salt)
        .repartition("chain", "part")
    )
    edges = postings.sortWithinPartitions("chain", "part", "n_shingles").mapInArrow(
        build_edges, "row_id long, tied_to long"
    )
    # Without the checkpoint, each task would keep a second Python worker for the first contraction.
    leaves = connected_components(checkpoint_and_release_shuffles(edges))
    return leaves.union(leaves.select("component", "component").distinct()).toDF(
        "row_id", "neighbourhood"
    )


def _assign_tiles(
    docs: DataFrame, members: DataFrame, block_sets: int, block_shingles: int
) -> DataFrame:
    """Assign each member to a block and replicate its text to every tile that includes that block."""
    n_blocks = ceil(
        greatest(count("*") / block_sets, F.sum("n_shingles") / block_shingles)
    )
    band_window = (
        Window.partitionBy("neighbourhood").orderBy("band").rangeBetween(-1, 1)
    )
    bands = members.groupBy("neighbourhood", "band").agg(n_blocks.alias("blocks"))
    bands = bands.withColumn(
        "adjacent", collect_list(struct("band", "blocks")).over(band_window)
    )
    banded_members = checkpointed(
        salted_join(members, bands, ["neighbourhood", "band"], "row_id")
    )

    block_id = col("band") * _BLOCKS_PER_BAND + pmod(xxhash64("set_hash"), "blocks")
    paired_blocks = transform(
        "adjacent",
        lambda adj: sequence(
            adj.band * _BLOCKS_PER_BAND, adj.band * _BLOCKS_PER_BAND + adj.blocks - 1
        ),
    )
    return (
        docs.join(broadcast_if_small(banded_members), ["id", "text_hash"])
        .dropDuplicates(["row_id"])
        .select(
            "neighbourhood",
            "id",
            "row_id",
            "copies",
            "text",
            block_id.alias("block"),
            flatten(paired_blocks).alias("met"),
        )
        .withColumn("to", explode("met"))
        .withColumns(
            {
                "first_block": least("block", "to"),
                "second_block": greatest("block", "to"),
            }
        )
        .drop("met", "to")
    )


def _find_duplicate_pairs(
    rows: pa.Table, similarity: SimilaritySettings
) -> Iterator[Pairs]:
    texts = rows["text"].combine_chunks()
    blocks = rows["block"].to_numpy()
    ratio = similarity.ratio
    is_diagonal = rows["first_block"].to_numpy() == rows["second_block"].to_numpy()
    sets = [
        shingles
        for chunk in text_slices(texts)
        for shingles in build_shingle_sets(texts[chunk], similarity.shingle_words)
    ]
    for start, stop in pairwise(group_offsets(rows, _TILE_KEYS)):
        first_block_size = np.count_nonzero(blocks[start:stop] == blocks[start])
        if first_block_size < stop - start or (
            first_block_size > 1 and is_diagonal[start]
        ):
            left, right = find_similar_pairs(sets[start:stop], first_block_size, ratio)
            yield start + left, start + right


def jaccard_join(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_sets: int = 768,
    block_shingles: int = 1 << 20,
) -> DataFrame:
    """Return `doc_id`, shingle set size `n_shingles`, `component_id` and `n_links` for each document.

    `component_id` is the smallest `doc_id` in the document's connected component, and `n_links` counts the other
    documents it matches directly, including exact duplicates. The threshold is inclusive. Words are split on ASCII
    whitespace, with A to Z lower-cased, and shingles are compared by 64-bit hash. Blocks are limited to roughly
    `block_sets` sets or `block_shingles` shingles; neither setting affects the result.

    Texts are never truncated. A null text or one without words has no shingles and matches nothing. Rows with a null
    id are dropped. Every other row produces one output row, so repeated rows count as duplicates of each other, and
    rows with the same id share a component. Other columns are ignored. Empty input produces empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    docs = docs.select(
        col("doc_id").cast("long").alias("id"),
        "text",
        xxhash64("text").alias("text_hash"),
    )
    signatures = _compute_set_signatures(docs.dropna(subset="id"), similarity)
    sets = _deduplicate_sets(signatures)
    members = checkpointed(
        sets.join(
            _assign_neighbourhoods(
                _filter_candidate_sets(signatures, sets), similarity.ratio
            ),
            "row_id",
        )
    )
    tiles = _assign_tiles(docs, members, block_sets, block_shingles)
    links = tile_links(
        tiles, _TILE_KEYS, lambda rows: _find_duplicate_pairs(rows, similarity)
    )
    rows = assign_components(
        signatures.select("id", "row_id", *_SET_KEYS), sets, _SET_KEYS, links
    )
    return rows.select(
        col("id").alias("doc_id"), "n_shingles", "component_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest id, then text, in each `jaccard_join` component.

    All columns are preserved. Rows with a null id belong to no component and are kept.
    """
    id_counts = jaccard_join(docs, similarity).groupBy("doc_id", "component_id").count()
    is_canonical = col("doc_id") == col("component_id")
    is_duplicate_id = col("count") > 1
    duplicates = checkpointed(id_counts.filter(~is_canonical | is_duplicate_id))
    rows = docs.select("doc_id", "text", struct("*").alias("row"))
    unique_rows = rows.join(
        broadcast_if_small(duplicates.select("doc_id")), "doc_id", "left_anti"
    )
    repeated_rows = rows.join(
        broadcast_if_small(duplicates.filter(is_canonical).select("doc_id")),
        "doc_id",
        "left_semi",
    )
    deduplicated_rows = repeated_rows.groupBy("doc_id").agg(
        min_by("row", struct("text")).alias("row")
    )
    return unique_rows.select("row.*").union(deduplicated_rows.select("row.*"))
