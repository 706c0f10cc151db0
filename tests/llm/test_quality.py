"""Numerical gradient checks for the attention network and held-out evaluation of the quality classifier."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from tests.llm.support import (
    create_documents_df,
    preserves_conflicting_columns,
    generate_random_words,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm.attention import GatedAttention, train
from txnrisk.llm.passages import extract_passage_features
from txnrisk.llm.quality import fit_quality_model, filter_by_quality, score_quality
from txnrisk.llm.queries import quality_predictions
from txnrisk.llm.tables import is_held_out, read_table

LABELS_SCHEMA = "doc_id long, quality int"


def prose(words, seed):
    return " ".join(generate_random_words(words, seed))


def junk(words, seed):
    """Generate deliberately corrupted text for low-quality test examples."""
    return "### ".join(generate_random_words(words, seed)).upper()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    instances = rng.normal(size=(9, 5))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])
    network = GatedAttention.initial(5, 4, rng)._replace(relevance=rng.normal(size=4))

    def compute_perturbed_loss(weights, index, delta):
        weights[index] += delta
        probabilities = network.forward(instances, bag_sizes).probability
        weights[index] -= delta
        return -np.mean(np.log(np.where(labels == 1, probabilities, 1 - probabilities)))

    for weights, gradients in zip(
        network, network.gradient(instances, bag_sizes, labels)
    ):
        for index in np.ndindex(weights.shape):
            numerical_gradient = (
                compute_perturbed_loss(weights, index, 1e-6)
                - compute_perturbed_loss(weights, index, -1e-6)
            ) / 2e-6
            assert gradients[index] == pytest.approx(numerical_gradient, abs=1e-7)


def test_attention_identifies_outlier_instance_in_negative_bags():
    rng = np.random.default_rng(0)
    bags = rng.normal(size=(600, 30, 4))
    labels = np.arange(600) % 2
    bag_sizes = np.full(300, 30)
    bags[labels == 0, 7, 0] = 7
    network = train(bags[:300].reshape(-1, 4), bag_sizes, labels[:300])
    held_out = network.forward(bags[300:].reshape(-1, 4), bag_sizes)
    assert np.mean((held_out.probability > 0.5) == labels[300:]) > 0.97
    assert (
        np.mean(
            held_out.attention.reshape(300, 30)[labels[300:] == 0].argmax(axis=1) == 7
        )
        > 0.97
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text() | st.text("ab \n\x1c\x85", max_size=900), max_size=5)
)
def test_batched_features_match_per_text_features(texts):
    features, counts = extract_passage_features(pa.array(texts, pa.string()))
    per_text_features = [
        extract_passage_features(pa.array([text], pa.string()))[0] for text in texts
    ]
    assert counts.tolist() == [len(matrix) for matrix in per_text_features]
    assert features.tolist() == [
        row for matrix in per_text_features for row in matrix.tolist()
    ]
    assert ((features >= 0) & (features <= 1)).all()


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_parquet_rows(medium_dir, "labels")
    }
    rows = collect_rows(quality_predictions(spark, medium_dir))
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        is_correct = [
            row["predicted"] == label
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == label
        ]
        assert sum(is_correct) >= 0.9 * len(is_correct) > 0

    flipped_label = when(is_held_out(), 1 - col("quality")).otherwise(col("quality"))
    read_table(spark, medium_dir, "labels").withColumn(
        "quality", flipped_label
    ).write.parquet(f"{tmp_path}/labels.parquet")
    docs_df = (
        read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .repartition(3)
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(quality_predictions(spark, str(tmp_path)), rows)


def test_fits_and_scores_edge_case_rows(spark):
    examples = [
        (seed, (prose if seed % 2 else junk)(20 + 5 * seed, seed)) for seed in range(40)
    ]
    examples += [
        examples[0],
        (50, None),
        (51, ""),
        (None, "no id"),
        (52, prose(60_000, 52)),
    ]
    label_rows = [
        *((seed, seed % 2) for seed in range(52)),
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (52, 1),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(
        spark.createDataFrame(label_rows, LABELS_SCHEMA), "text"
    )
    model = fit_quality_model(
        with_conflicting_columns(create_documents_df(spark, examples), "quality"),
        labels_df,
        max_passages=500,
    )

    high_quality_rows = [
        (1, prose(90, 100)),
        (1, prose(90, 100)),
        (None, prose(3000, 101)),
    ]
    low_quality_rows = [
        (2, junk(90, 102)),
        (3, None),
        (4, ""),
        (5, f"{prose(300, 103)} {junk(100_000, 104)}"),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, high_quality_rows + low_quality_rows), "score"
    )
    rows = collect_rows(score_quality(docs_df, model))
    assert [row["score"] >= 0.7 for row in rows] == [True] * 3 + [False] * 4
    assert [row["score"] for row in rows[4:6]] == [0, 0]
    assert preserves_conflicting_columns(rows)
    assert_same_rows(
        filter_by_quality(docs_df, model),
        [{"doc_id": doc_id, "score": "score"} for doc_id, _ in high_quality_rows],
    )
    assert score_quality(create_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("marks", "score"), [([], 1.0), ([(1, 1)], 1.0), ([(1, 0)], 0.0)]
)
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs_df = create_documents_df(spark, [(1, "some words")])
    assert (
        score_quality(
            docs_df,
            fit_quality_model(docs_df, spark.createDataFrame(marks, LABELS_SCHEMA)),
        )
        .first()
        .score
        == score
    )
