"""Tests for document packing against the reference tokenizer, and for best-two-fit bin packing."""

import json
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    create_documents_df,
    generate_random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm.packing import assemble_sequences, best_two_fit, pack_documents
from txnrisk.llm.queries import packed_document_chunks
from txnrisk.llm.tokens import Encoder, read_tokenizer
from txnrisk.session import overridden

SPACES = " \n\t\r\x1c\x85\xa0    　"
FRAGMENTS = [*SPACES, *".,'!|$aZ9é×ßÿ中😀\x00", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def expected_chunks(tokenizer, rows, capacity):
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            token_bytes = np.array(ids[start:end], "<u4").tobytes()
            yield {
                "doc_id": doc_id,
                "piece": chunk_index,
                "start": start,
                "length": end - start,
                "token_ids": token_bytes,
            }


def sequence_lengths(chunks):
    """Return the length of each sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk["offset"] == lengths[chunk["sequence_id"]]
        lengths[chunk["sequence_id"]] += chunk["length"]
    return list(lengths.values())


def test_packing_matches_tokenizer_and_is_near_optimal(spark, medium_dir, tokenizer):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    ]
    expected = list(expected_chunks(tokenizer, rows, 1024))
    for chunk in expected:
        chunk["ids_crc32"] = zlib.crc32(chunk.pop("token_ids"))
    chunks = collect_rows(packed_document_chunks(spark, medium_dir))
    assert_same_rows(chunks, expected)
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 1024
    assert len(lengths) <= 1.005 * math.ceil(sum(lengths) / 1024)


def test_packs_edge_case_rows_across_multiple_pools(spark, tokenizer):
    rows = [
        (doc_id, " ".join(generate_random_words(doc_id % 14, doc_id)))
        for doc_id in range(150)
    ]
    rows += [
        (200, None),
        (201, " a" * 15),
        (202, " a" * 16),
        (203, " a" * 31),
        (204, "long é😀 " * 20_000),
    ]
    rows += [(None, "no id"), rows[5], rows[5], (5, "another text")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "piece", "length", "offset"
    )
    packed_df = pack_documents(docs_df, capacity=16, pool_documents=8)
    chunks = collect_rows(packed_df)
    assert_same_rows(chunks, list(expected_chunks(tokenizer, rows, 16)))
    assert max(sequence_lengths(chunks)) <= 16
    assert_same_rows(
        pack_documents(docs_df.repartition(3), capacity=16, pool_documents=8), chunks
    )

    tokens_by_sequence = {
        row["sequence_id"]: row["token_ids"]
        for row in collect_rows(assemble_sequences(packed_df))
    }
    assert all(
        tokens_by_sequence[chunk["sequence_id"]][4 * chunk["offset"] :].startswith(
            chunk["token_ids"]
        )
        for chunk in chunks
    )


def test_heavily_duplicated_row_is_distributed_across_pools(spark):
    docs_df = spark.range(3000, numPartitions=6).selectExpr(
        "7L AS doc_id", "'a a a' AS text"
    )
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        chunks = collect_rows(pack_documents(docs_df, capacity=16, pool_documents=50))
    assert sequence_lengths(chunks) == [16] * 750
    assert len({chunk["sequence_id"] >> 32 for chunk in chunks}) >= 4


def test_empty_input_returns_no_chunks(spark):
    assert pack_documents(create_documents_df(spark, [])).collect() == []


def test_best_two_fit_swaps_smallest_item_for_a_pair():
    # Greedy packing gives 44 + 44, 28 + 28 + 28 and 28. The swap avoids the third bin.
    bins, offsets = best_two_fit(np.array([28, 44, 28, 44, 28, 28]), 100)
    assert (bins.tolist(), offsets.tolist()) == (
        [0, 0, 0, 1, 1, 1],
        [44, 0, 72, 0, 44, 72],
    )


@given(st.lists(st.integers(1, 30), max_size=60))
def test_best_two_fit_has_no_overlaps_gaps_or_overflow(lengths):
    bins, offsets = best_two_fit(np.array(lengths, np.int64), 30)
    occupied_slots = Counter(
        (bins[item], offsets[item] + i)
        for item, length in enumerate(lengths)
        for i in range(length)
    )
    assert len(occupied_slots) == sum(lengths)
    assert all(
        offset < 30 and (offset == 0 or (bin_id, offset - 1) in occupied_slots)
        for bin_id, offset in occupied_slots
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        max_size=5,
    )
)
def test_per_word_encoding_matches_tokenizer(tokenizer, encoder, texts):
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert encoder.by_word
    assert [
        ids[start:stop].tolist() for start, stop in zip(bounds, bounds[1:])
    ] == expected


def test_custom_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = json.dumps(
        {
            **json.loads(read_tokenizer()),
            "normalizer": {"type": "Prepend", "prepend": "!"},
        }
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("two words", add_special_tokens=False)
        .ids
    )
    assert (
        Encoder(tokenizer_json).encode(pa.array([None, "two words"]))[0].tolist()
        == expected
    )
