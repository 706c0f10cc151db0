"""Batch encoding of texts into token ids with the `tokenizers` library."""

import json
import os
import re
import string
from collections.abc import Iterable
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from txnrisk.llm.arrays import lengths_to_offsets, to_list_array, utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 encoded ASCII and Latin-1 letters with an optional leading space. Byte-level pre-tokenization never splits them.
_PLAIN_WORD_PATTERN = r"^ ?(?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+$"
# Byte-level vocabularies map bytes that are not printable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = np.array(
    [
        256 + _UNPRINTABLE_BYTES.index(byte) if byte in _UNPRINTABLE_BYTES else byte
        for byte in range(256)
    ],
    "<u2",
)
# This byte never occurs in UTF-8, so it appears in no BPE merge and is safe to use as a word separator.
_SEPARATOR = 0xFF
# The model caches inputs under 256 bytes in memory that outlives it. This many words always exceed that limit.
_WORDS_PER_CALL = 96


def read_tokenizer(path: str | None = None) -> str:
    """Read the tokenizer JSON at `path`, defaulting to the byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError("give the path of a tokenizer file, or set TOKENIZER_DIR")
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def _byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def _find_word_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, punctuation: Iterable[int]
) -> np.ndarray:
    """Return byte offsets where the byte-level pre-tokenizer always splits, regardless of context.

    It splits before a space or line feed that follows a non-whitespace character, before an ASCII letter that follows
    such a line feed, and before a `punctuation` byte that follows an ASCII letter. The second-to-last byte of every
    multi-byte whitespace character is C2, 9A, 80 or 81.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _byte_mask(string.ascii_letters.encode())
    space_offsets = np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
    prev = data[space_offsets - 1]
    prev2 = data[space_offsets - 2]
    is_boundary[space_offsets] = _byte_mask(range(0x21, 0x7F))[prev] | (
        (prev > 0x7F) & ~_byte_mask(b"\xc2\x9a\x80\x81")[prev2]
    )
    line_starts = np.flatnonzero(data[:-1] == ord("\n")) + 1
    is_boundary[line_starts] = (
        is_boundary[line_starts - 1] & is_letter[data[line_starts]]
    )
    punctuation_offsets = np.flatnonzero(_byte_mask(punctuation)[data[1:]]) + 1
    is_boundary[punctuation_offsets] = is_letter[data[punctuation_offsets - 1]]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    separator = chr(_SEPARATOR)
    unsupported_options = (
        "dropout",
        "ignore_merges",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        [pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")]
        == ["ByteLevel", True, False]
        and config["normalizer"] is None
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(
            re.fullmatch(r"<\S+>", token["content"])
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """Batch encoder that matches the tokenizer's output without special tokens, padding or truncation.

    A plain byte-level BPE never merges across word boundaries, so each distinct word in a batch is encoded only once,
    which is several times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        config = json.loads(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.by_word = _is_plain_byte_level(config)
        reserved_chars = "".join(token["content"] for token in config["added_tokens"])
        self.marks = [
            ord(char) for char in string.punctuation if char not in reserved_chars
        ]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `texts` and each text's offsets into them. Null text has no tokens."""
        data, text_offsets = utf8_bytes(texts)
        boundaries = (
            _find_word_boundaries(data, text_offsets, self.marks)
            if self.by_word
            else np.unique(text_offsets)
        )
        segments = pa.Array.from_buffers(
            pa.large_binary(),
            len(boundaries) - 1,
            [None, pa.py_buffer(boundaries), pa.py_buffer(data)],
        )
        segments = segments.dictionary_encode()
        distinct = segments.dictionary
        is_plain = (
            pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            & self.by_word
        )
        encoded = [
            self._tokenized(distinct.filter(~is_plain)),
            self._merged(distinct.filter(is_plain)),
        ]
        encoded_indices = np.argsort(np.argsort(is_plain, kind="stable"))
        token_ids = pa.concat_arrays(encoded).take(
            encoded_indices[segments.indices.to_numpy()]
        )
        segment_offsets = lengths_to_offsets(token_ids.value_lengths().to_numpy())
        return (
            token_ids.flatten().to_numpy(),
            segment_offsets[np.searchsorted(boundaries, text_offsets)],
        )

    def _tokenized(self, segments: pa.Array) -> pa.ListArray:
        texts = (segment.decode(errors="replace") for segment in segments.to_pylist())
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _merged(self, words: pa.Array) -> pa.ListArray:
        """Encode plain words in batches directly with the BPE model, since they need no pre-tokenization."""
        data, offsets = utf8_bytes(words)
        mapped_text = (
            _BYTE_TO_UNICODE[np.insert(data, offsets[1:], _SEPARATOR)]
            .tobytes()
            .decode("utf-16-le")
        )
        starts = (offsets + np.arange(len(offsets)))[:-1:_WORDS_PER_CALL].tolist()
        model = self.tokenizer.model
        tokens = chain.from_iterable(
            model.tokenize(mapped_text[start:stop])
            for start, stop in pairwise([*starts, len(mapped_text)])
        )
        ids = np.fromiter((token.id for token in tokens), np.uint32)
        is_separator = ids == model.token_to_id(chr(_SEPARATOR))
        return to_list_array(
            ids[~is_separator], np.diff(np.flatnonzero(is_separator), prepend=-1) - 1
        )
