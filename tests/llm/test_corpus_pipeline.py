"""End-to-end tests that validate each pipeline stage against the previous stage's output."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm import test_jaccard_join, test_line_dedup, test_packing
from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from txnrisk.llm.jaccard_join import SimilaritySettings
from txnrisk.llm.tokens import read_tokenizer


def stage_outputs(spark, data_dir):
    work_dir = Path(
        corpus_pipeline.run(spark, data_dir).inputFiles()[0].removeprefix("file:")
    ).parents[1]
    return [
        pq.read_table(work_dir / name).to_pylist() for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_produces_expected_output(spark, medium_dir):
    filtered, stripped, deduped, mixed, chunks = stage_outputs(spark, medium_dir)
    assert all(
        list(rows[0]) == list(read_parquet_rows(medium_dir, "documents")[0])
        for rows in (filtered, stripped, deduped, mixed)
    )

    accepted_ids = {row["doc_id"] for row in filtered}
    confusion_matrix = Counter(
        (row["quality"], row["doc_id"] in accepted_ids)
        for row in read_parquet_rows(medium_dir, "labels")
    )
    assert (
        confusion_matrix[0, True] + confusion_matrix[1, False]
        <= 0.02 * confusion_matrix.total()
    )

    rows_with_source = [(row["doc_id"], row["text"], row["source"]) for row in filtered]
    cleaned = test_line_dedup.brute_force_line_dedup(
        rows_with_source, 10, corpus_pipeline.MIN_DUPLICATE_DOC_CHARS
    )
    expected = [
        {"doc_id": row["doc_id"], "text": row["text"], "n_chars": len(row["text"])}
        for row in cleaned
    ]
    assert_same_rows(stripped, [row for row in expected if row["text"].strip()])

    components = test_jaccard_join.brute_force_jaccard_join(
        [(row["doc_id"], row["text"]) for row in stripped], SimilaritySettings(5, 0.8)
    )
    root_ids = {row["component_id"] for row in components}
    assert_same_rows(deduped, [row for row in stripped if row["doc_id"] in root_ids])
    assert len(deduped) < len(stripped)

    assert all(row in deduped for row in mixed)
    assert max(Counter(row["doc_id"] for row in mixed).values()) > 1

    rows = [(row["doc_id"], row["text"]) for row in mixed]
    assert_same_rows(
        chunks,
        list(
            test_packing.expected_chunks(
                Tokenizer.from_str(read_tokenizer()), rows, 1024
            )
        ),
    )
    assert max(test_packing.sequence_lengths(chunks)) <= 1024


@pytest.mark.parametrize("count", [0, 30])
def test_handles_edge_case_and_empty_tables(spark, tmp_path, count):
    texts = [
        None,
        "",
        "long " * 50_000,
        *(" ".join(generate_random_words(40, seed)) for seed in range(27)),
    ]
    rows = [
        (i % 28 or None, text, f"s{i % 3}" if i % 7 else None)
        for i, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows[:count] * 2, "source"),
        "score",
        "copy",
        "n_lines_removed",
    )
    docs = docs.selectExpr("*", "bigint(NULL) AS n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    *outputs, chunks = stage_outputs(spark, str(tmp_path))
    assert bool(chunks) == bool(count)
    assert all(preserves_conflicting_columns(output) for output in outputs)
    assert all(
        list(row) == docs.columns and row["copy"] == "copy"
        for output in outputs
        for row in output
    )
