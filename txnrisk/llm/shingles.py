"""Word shingle sets stored as sorted arrays of 64-bit hashes, with exact Jaccard comparison."""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    segment_sums,
    word_hashes,
)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct `width`-word shingle hashes. A shorter text has one, or none if it has no words."""
    words, word_offsets = word_hashes(texts)
    padded = np.insert(words, np.repeat(word_offsets[1:], width), 0)
    shingles = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    word_counts = np.diff(word_offsets)
    counts = np.maximum(word_counts - width + 1, np.minimum(word_counts, 1))
    sets = []
    for start, count in zip(
        word_offsets[:-1] + width * np.arange(len(texts)), counts, strict=True
    ):
        sorted_hashes = np.sort(shingles[start : start + count].view(np.int64))
        sets.append(
            np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )
        )
    return sets


def min_chain_hashes(
    sets: Sequence[np.ndarray], chain_length: int, counts: np.ndarray
) -> np.ndarray:
    """Return the `counts[i]` smallest chain hashes of each set `i`, concatenated.

    A chain is `chain_length` consecutive shingles of a sorted set, wrapping around at the end, so a set has one chain
    per shingle. Its shingles come from unrelated text positions, so a chain is rare even if each of them is common.
    """
    shingles = np.concatenate(sets).view(np.uint64)
    offsets = lengths_to_offsets([len(hashes) for hashes in sets])
    next_indices = np.arange(1, len(shingles) + 1)
    boundaries = np.unique(offsets)
    next_indices[boundaries[1:] - 1] = boundaries[:-1]
    chains = mix64(shingles)
    for _ in range(chain_length - 1):
        chains = mix64(shingles + chains[next_indices])
    per_set = zip(np.split(chains.view(np.int64), offsets[1:-1]), counts, strict=True)
    return np.concatenate([np.sort(hashes)[:count] for hashes, count in per_set])


def build_bitmaps(sets: Sequence[np.ndarray], num_words: int) -> np.ndarray:
    """Build one bitmap of `num_words` 64-bit words per set, where each shingle toggles the bit it hashes to."""
    parities = [
        np.bincount(shingles % (64 * num_words), minlength=64 * num_words).astype(
            np.uint8
        )
        & 1
        for shingles in sets
    ]
    return np.packbits(parities, axis=1).view(np.uint64)


def meets_jaccard_threshold(
    overlaps: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether each pair meets the Jaccard `threshold`, given its intersection size and summed set sizes."""
    return threshold.denominator * overlaps >= threshold.numerator * (
        size_sums - overlaps
    )


def overlap_upper_bounds(
    left_bitmaps: np.ndarray, right_bitmaps: np.ndarray, size_sums: np.ndarray
) -> np.ndarray:
    """Return an upper bound on each intersection size. Every differing bit implies at least one unshared shingle."""
    return (
        size_sums
        - np.bitwise_count(left_bitmaps ^ right_bitmaps).sum(axis=1, dtype=np.int64)
    ) // 2


def _diff_from_majority(sets: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Return each set's symmetric difference from the shingles present in a majority of the sets.

    These deltas preserve the symmetric difference between any two sets, and are small for near-duplicates.
    """
    shingles, frequencies = np.unique(np.concatenate(sets), return_counts=True)
    majority = shingles[2 * frequencies > len(sets)]
    return (
        [np.setxor1d(hashes, majority, assume_unique=True) for hashes in sets]
        if len(majority)
        else list(sets)
    )


def find_similar_pairs(
    sets: Sequence[np.ndarray], num_left: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs of `sets` with a Jaccard similarity of at least `threshold`. Sets must be non-empty.

    The first `num_left` sets are compared with the remaining sets, or with each other if none remain. Candidate pairs
    are pruned by a size filter and then a bitmap filter before their exact intersections are computed.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    signatures = build_bitmaps(sets, sizes.max() // 64 + 1)
    deltas = _diff_from_majority(sets)
    lengths = np.array([len(delta) for delta in deltas])
    starts = lengths_to_offsets(lengths)[:-1]
    flat_deltas = np.concatenate(deltas)
    matches = [np.zeros(0, np.int64)] * num_left
    for i in range(num_left):
        candidates = np.arange(num_left if num_left < len(sets) else i + 1, len(sets))
        candidates = candidates[
            meets_jaccard_threshold(
                np.minimum(sizes[i], sizes[candidates]),
                sizes[i] + sizes[candidates],
                threshold,
            )
        ]
        size_sums = sizes[i] + sizes[candidates]
        candidates = candidates[
            meets_jaccard_threshold(
                overlap_upper_bounds(signatures[i], signatures[candidates], size_sums),
                size_sums,
                threshold,
            )
        ]
        if not len(candidates):
            continue
        candidate_deltas = flat_deltas[
            concat_ranges(starts[candidates], lengths[candidates])
        ]
        hits = np.searchsorted(deltas[i], candidate_deltas, "right") - np.searchsorted(
            deltas[i], candidate_deltas
        )
        diff_sizes = (
            lengths[i]
            + lengths[candidates]
            - 2 * segment_sums(hits, lengths_to_offsets(lengths[candidates]))
        )
        size_sums = sizes[i] + sizes[candidates]
        matches[i] = candidates[
            meets_jaccard_threshold((size_sums - diff_sizes) // 2, size_sums, threshold)
        ]
    return np.repeat(
        np.arange(num_left), [len(indices) for indices in matches]
    ), np.concatenate(matches)
