"""Language identification by cross-parsing (Ziv and Merhav, "A Measure of Relative Entropy", 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. Encoding a phrase costs
about log2(reference length) bits, so the phrase count times that logarithm estimates the cross-entropy. The language
with the lowest estimate is predicted. A suffix automaton of the reference finds the longest matches in one step per
byte.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrow_udf,
    col,
    create_map,
    explode,
    inline,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from txnrisk.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
    text_slices,
    utf8_bytes,
)
from txnrisk.llm.frames import limit_arrow_batch_size

UNDETERMINED = "und"
PASSAGE_CHARS = 128
# Parsing is vectorised across blocks of this many bytes. Each block starts a new phrase in every language.
BLOCK_BYTES = 256

_SPACE = ord(" ")
# Pads a text's last block. This byte never occurs in normalised text and does not affect phrase counts.
_PAD_BYTE = 0


def normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return lower-cased UTF-8 bytes, with runs of ASCII non-letters collapsed to a space, and each text's offsets."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    is_separator = (data < 0x80) & ((data < ord("a")) | (data > ord("z")))
    follows_separator = np.concatenate([[True], is_separator])
    follows_separator[offsets] = True
    dropped = np.flatnonzero(is_separator & follows_separator[:-1])
    return np.delete(
        np.where(is_separator, np.uint8(_SPACE), data), dropped
    ), offsets - np.searchsorted(dropped, offsets)


def build_suffix_automaton(reference: bytes) -> list[dict[int, int]]:
    """Return each state's transitions. From state 0, the automaton accepts exactly the substrings of `reference`."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0
    for byte in reference:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        lengths.append(lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if lengths[target] == lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        lengths.append(lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state][byte] == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


class CrossParser:
    """A reference's suffix automaton as a dense transition table, where a missing transition starts a new phrase.

    The first rows are the phrase-start states, one per symbol, so entering a low-numbered state counts as a phrase.
    The last two rows are the start-of-block and end-of-block states.
    """

    def __init__(self, reference: bytes) -> None:
        alphabet = sorted(set(reference))
        transitions = build_suffix_automaton(reference)
        unknown_symbol = len(alphabet)
        pad_symbol = len(alphabet) + 1
        self.symbols = np.full(256, unknown_symbol, np.uint8)
        self.symbols[alphabet] = np.arange(len(alphabet))
        self.symbols[_PAD_BYTE] = pad_symbol

        n_phrase_starts = unknown_symbol + 1
        width = pad_symbol + 1
        table = np.tile(
            np.arange(width, dtype=np.int32),
            (n_phrase_starts + len(transitions) + 2, 1),
        )
        state, byte, target = np.array(
            [
                (state, *edge)
                for state, edges in enumerate(transitions)
                for edge in edges.items()
            ]
        ).T
        table[n_phrase_starts + state, self.symbols[byte]] = n_phrase_starts + target
        table[:unknown_symbol] = table[table[n_phrase_starts, :unknown_symbol]]
        table[:, pad_symbol] = len(table) - 1
        self.table = (table * width).ravel()
        self.start = (len(table) - 2) * width
        self.openings = n_phrase_starts * width
        self.bits_per_phrase = math.log2(len(reference) + 1)

    def phrases(self, blocks: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of `blocks`."""
        states = np.full(blocks.shape[1], self.start, np.int32)
        counts = np.zeros(blocks.shape[1], np.int32)
        for row in blocks:
            states = self.table.take(states + self.symbols.take(row))
            counts += states < self.openings
        return counts


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one parser per language, in alphabetical order."""

    parsers: Mapping[str, CrossParser]

    @classmethod
    def from_references(cls, references: Mapping[str, str]) -> "LanguageModel":
        """Build a model from one reference text per language, skipping any that are empty after normalisation."""
        cleaned = {
            name: normalise_texts(pa.array([text]))[0].tobytes()
            for name, text in sorted(references.items())
        }
        return cls(
            {
                name: CrossParser(reference)
                for name, reference in cleaned.items()
                if reference
            }
        )

    def phrase_counts(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of phrase counts with one row per text and one column per language."""
        data, offsets = normalise_texts(texts)
        lengths = np.diff(offsets)
        block_offsets = lengths_to_offsets(-(-lengths // BLOCK_BYTES))
        blocks = np.full(block_offsets[-1] * BLOCK_BYTES, _PAD_BYTE, np.uint8)
        blocks[concat_ranges(block_offsets[:-1] * BLOCK_BYTES, lengths)] = data
        blocks = blocks.reshape(-1, BLOCK_BYTES).T.copy()
        return np.column_stack(
            [
                segment_sums(parser.phrases(blocks), block_offsets)
                for parser in self.parsers.values()
            ]
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the predicted language `lang_pred` and confidence `score` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        if self.parsers and has_letter.any():
            bits = np.array(
                [parser.bits_per_phrase for parser in self.parsers.values()]
            )
            costs = self.phrase_counts(texts.filter(has_letter)) * bits / bits.mean()
            labels[has_letter] = np.array(list(self.parsers), object)[
                costs.argmin(axis=1)
            ]
            scores[has_letter] = 1 / np.exp(
                costs.min(axis=1, keepdims=True) - costs
            ).sum(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), pa.array(scores)], ["lang_pred", "score"]
        )


def fit_language_model(
    docs: DataFrame,
    label: str = "lang",
    passages_per_language: int = 512,
    max_passages: int = 4096,
) -> LanguageModel:
    """Fit a model on a bounded sample of the `docs` that have a non-null `label` and contain a letter.

    A language's reference is at most `passages_per_language` distinct passages of `PASSAGE_CHARS` characters, sampled
    by hash from anywhere in about as many documents, so duplicate rows have no effect. With many languages,
    `max_passages` is split equally among them; more languages than that raises a ValueError. This bounds the model
    size: each transition table takes about 6 bytes times the reference's length times its number of distinct bytes.
    """
    text = make_valid_utf8("text")
    examples = docs.select(col(label).cast("string").alias("lang"), text.alias("text"))
    examples = examples.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = (
        examples.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_passages + 1)
        .collect()
    )
    if len(counts) > max_passages:
        raise ValueError(f"{label} has more than max_passages={max_passages} values")
    if not counts:
        return LanguageModel({})

    quota = min(passages_per_language, max_passages // len(counts))
    sampling_rates = create_map(
        *(lit(value) for name, count in counts for value in (name, quota / count))
    )
    sampled = examples.filter(
        shiftrightunsigned(xxhash64("text"), 1) / 2.0**63 < sampling_rates[col("lang")]
    )
    passages = regexp_extract_all("text", lit(f"(?s).{{1,{PASSAGE_CHARS}}}"), 0)
    hash_window = Window.partitionBy("lang").orderBy(xxhash64("passage"), "passage")
    selected_passages = (
        sampled.select("lang", explode(passages).alias("passage"))
        .distinct()
        .withColumn("place", row_number().over(hash_window))
        .filter(col("place") <= quota)
    )
    references = {}
    for row in sorted(selected_passages.collect(), key=lambda row: row.place):
        references.setdefault(row.lang, []).append(row.passage)
    return LanguageModel.from_references(
        {name: " ".join(parts) for name, parts in references.items()}
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add each text's predicted language `lang_pred` and a confidence `score` to `docs`, without a shuffle.

    The score is the predicted language's softmax probability, where one fewer phrase makes a language e times more
    likely. Ties go to the language that sorts first. The result is `und` with score 0 if the text is null or has no
    letters, or if the model is empty. Only the text is read, and it is never truncated. All rows are kept, including
    duplicates.
    """

    def predict(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in text_slices(texts)]
        )

    limit_arrow_batch_size(docs.sparkSession)
    prediction = arrow_udf(predict, "struct<lang_pred: string, score: double>")(
        make_valid_utf8("text")
    )
    return docs.drop("lang_pred", "score").select("*", inline(array(prediction)))
