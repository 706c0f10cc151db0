"""Passage-level text features: character class bigrams, word statistics and word repetition."""

import string

import numpy as np
import pyarrow as pa

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    mix64,
    concat_ranges,
    utf8_bytes,
    word_hashes,
)

PASSAGE_BYTES = 320
MAX_WORD_LENGTH = 12
WORD_BUCKETS = 64

# ASCII character classes, whitespace first. Control characters and non-ASCII bytes form two additional classes.
_CHAR_CLASSES = (
    " \t\v\f",
    "\n\r",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_WHITESPACE_CLASS_COUNT = 2
_CHAR_CLASS_COUNT = len(_CHAR_CLASSES) + 2
_REPETITION_FEATURE_COUNT = 4
FEATURE_COUNT = (
    _CHAR_CLASS_COUNT**2
    + MAX_WORD_LENGTH
    + WORD_BUCKETS
    + _REPETITION_FEATURE_COUNT
    + 1
)


def _build_char_class_table() -> np.ndarray:
    table = np.repeat(
        np.array([len(_CHAR_CLASSES), len(_CHAR_CLASSES) + 1], np.uint8), 128
    )
    for class_id, chars in enumerate(_CHAR_CLASSES):
        table[list(chars.encode())] = class_id
    return table


def _relative_frequencies(
    passage_ids: np.ndarray, values: np.ndarray, num_passages: int, num_bins: int
) -> np.ndarray:
    """Return the relative frequency of each of the `num_bins` possible values in each passage."""
    counts = (
        np.bincount(passage_ids * num_bins + values, minlength=num_passages * num_bins)
        .reshape(num_passages, num_bins)
        .astype(np.float32)
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _seen_before(keys: np.ndarray) -> np.ndarray:
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes <= np.maximum.accumulate(np.concatenate([[-1], codes]))[:-1]


def _lag_within_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Lag `values` by one position within each text, filling the first position with zero."""
    shifted = np.concatenate([np.zeros(1, values.dtype), values])
    shifted[offsets] = 0
    return shifted[:-1]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return one row of `FEATURE_COUNT` values in [0, 1] per passage, and the passage count of each text.

    Each text is split evenly into passages of at most `PASSAGE_BYTES` bytes. Null or empty text has no passages.
    """
    data, offsets = utf8_bytes(texts)
    counts = -(-np.diff(offsets) // PASSAGE_BYTES)
    text_ids = np.repeat(np.arange(len(texts)), counts)
    num_passages = counts.sum()
    starts = (
        offsets[text_ids]
        + concat_ranges(np.zeros_like(counts), counts)
        * np.diff(offsets)[text_ids]
        // counts[text_ids]
    )
    sizes = np.diff(starts, append=len(data))
    byte_passage_ids = np.repeat(np.arange(num_passages), sizes)

    char_classes = _build_char_class_table()[data]
    prev_classes = _lag_within_text(char_classes, offsets)
    in_word = char_classes >= _WHITESPACE_CLASS_COUNT
    word_starts = np.flatnonzero(in_word & (prev_classes < _WHITESPACE_CLASS_COUNT))
    word_lengths = np.diff(
        lengths_to_offsets(in_word)[np.append(word_starts, len(data))]
    )
    passage_ids = byte_passage_ids[word_starts]

    words, word_offsets = word_hashes(texts)
    prev_words = _lag_within_text(words, word_offsets)
    text_salt = text_ids[passage_ids].astype(np.uint64)
    repetition_masks = (
        words == prev_words,
        _seen_before(words + passage_ids.astype(np.uint64)),
        _seen_before(words + text_salt),
        _seen_before(words + mix64(prev_words) + text_salt),
    )
    columns = [
        np.sqrt(
            _relative_frequencies(
                byte_passage_ids,
                prev_classes * _CHAR_CLASS_COUNT + char_classes,
                num_passages,
                _CHAR_CLASS_COUNT**2,
            )
        ),
        np.sqrt(
            _relative_frequencies(
                passage_ids,
                np.minimum(word_lengths, MAX_WORD_LENGTH) - 1,
                num_passages,
                MAX_WORD_LENGTH,
            )
        ),
        _relative_frequencies(
            passage_ids,
            (words % WORD_BUCKETS).astype(np.int64),
            num_passages,
            WORD_BUCKETS,
        ),
        *(
            _relative_frequencies(passage_ids, is_repeat, num_passages, 2)[:, 1]
            for is_repeat in repetition_masks
        ),
        sizes / PASSAGE_BYTES,
    ]
    return np.column_stack(columns).astype(np.float32), counts
