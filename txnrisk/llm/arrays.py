"""NumPy views of Arrow batches, and helpers for splitting a partition into bounded-size chunks."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TEXT_SLICE_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of each segment of `values`. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_slices(
    texts: pa.Array, target_bytes: int = TEXT_SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive slices covering `texts`, each smaller than `target_bytes` excluding its last text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_points = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(texts)])
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of `texts` and the offsets of each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, texts.offset + len(texts) + 1)[
        texts.offset :
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every word and each text's offsets into the hashes.

    Words are split on ASCII whitespace, and only ASCII letters are lowercased.
    """
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(words).to_numpy() > 0
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(token_lists.value_lengths().to_numpy())
    ]
    return hashes[encoded.indices.to_numpy()[is_word]], offsets


def lists_to_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype: type
) -> np.ndarray:
    """Convert lists to matrix rows zero-padded to `width`. Lists must not be null, contain nulls or exceed `width`."""
    lengths = np.asarray(pc.list_value_length(lists))
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < lengths[:, None]] = np.asarray(pc.list_flatten(lists))
    return matrix


def to_list_array(
    values: np.ndarray, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """Split flat `values` into Arrow lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), pa.array(values)
    )


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the offsets of each run of rows with equal `keys`. Key columns must be numeric and non-null."""
    key_changed = np.any([np.diff(table[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(table)]])


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch input sorted by `keys` so that no group spans two batches. Groups must be of bounded size.

    Unlike a grouped map, this yields many small groups at a time.
    """
    buffer = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        buffer = table if buffer is None else pa.concat_tables([buffer, table])
        last_group_start = group_offsets(buffer, keys)[-2]
        if last_group_start:
            yield buffer.slice(0, last_group_start).combine_chunks()
            buffer = buffer.slice(last_group_start)
    if buffer:
        yield buffer.combine_chunks()
