"""Tests for near-duplicate vector detection against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from tests.llm.support import (
    NO_BROADCAST_CONF,
    reference_components,
    read_parquet_rows,
    vectors,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm.cross_polytope import CrossPolytopeHash, hadamard
from txnrisk.llm.embedding_dedup import find_near_duplicate_vectors
from txnrisk.llm.queries import vector_duplicate_clusters
from txnrisk.session import overridden


def brute_force_dedup(rows, threshold=0.9):
    rows = [row for row in rows if row[0] is not None]
    ids = [vec_id for vec_id, _ in rows]
    unit_vectors = np.zeros((len(rows), max(len(vector or []) for _, vector in rows)))
    for unit_vector, (_, vector) in zip(unit_vectors, rows):
        if (
            vector
            and all(value is not None and math.isfinite(value) for value in vector)
            and any(vector)
        ):
            unit_vector[: len(vector)] = np.array(vector) / math.hypot(*vector)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(rows), dtype=bool
    )
    roots = reference_components(
        ids, ((ids[i], ids[j]) for i, j in zip(*np.nonzero(adjacency)))
    )
    return [
        {
            "vec_id": vec_id,
            "n_links": int(degree),
            "component_id": roots[vec_id],
            "kept": roots[vec_id] == vec_id,
        }
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    ]


def generate_pairs_with_cosine(cosine, count, dimensions, seed):
    bases = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(count, dimensions, 2))
    )[0]
    return bases[:, :, 0], bases @ [cosine, math.sqrt(1 - cosine**2)]


def test_high_recall_and_no_false_positives_near_threshold(spark):
    above = np.vstack(generate_pairs_with_cosine(0.9001, 600, 64, 1))
    below = np.vstack(generate_pairs_with_cosine(0.8999, 200, 64, 2))
    rows = list(enumerate(np.vstack([above, below]).tolist()))
    actual = {
        row["vec_id"]: row["n_links"]
        for row in collect_rows(find_near_duplicate_vectors(vectors(spark, rows)))
    }
    expected = {row["vec_id"]: row["n_links"] for row in brute_force_dedup(rows)}
    assert all(actual[vec_id] <= degree for vec_id, degree in expected.items())
    assert sum(actual.values()) >= 0.97 * sum(expected.values()) >= 0.97 * 1200


@pytest.mark.parametrize(
    ("block_vectors", "settings"), [(512, {}), (20, NO_BROADCAST_CONF)]
)
def test_handles_edge_case_rows_and_skewed_buckets(spark, block_vectors, settings):
    rng = np.random.default_rng(3)
    centre = rng.normal(size=24)
    arc = [[math.cos(step / 3), math.sin(step / 3)] for step in range(8)]
    embeddings = [
        *(centre + 0.08 * rng.normal(size=(90, 24))).tolist(),
        *[centre.tolist()] * 60,
        *arc,
    ]
    embeddings += [(centre * scale).tolist() for scale in (1e-200, 1e200, -1)]
    embeddings += [
        None,
        None,
        [],
        [0.0] * 24,
        [0.0] * 24,
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
        [1.0, math.inf],
    ]
    rows = list(zip(rng.permutation(1000).tolist(), embeddings))
    rows += [
        rows[0],
        (rows[1][0], [0.0, 0.0, 5.0]),
        (-7, [0.0, 0.0, 1.0, 0.0]),
        (None, centre.tolist()),
    ]
    with overridden(spark, settings):
        input_df = with_conflicting_columns(
            vectors(spark, rows), "n_links", "kept", "codes"
        )
        assert_same_rows(
            find_near_duplicate_vectors(input_df, block_vectors=block_vectors),
            brute_force_dedup(rows),
        )


def test_stored_vectors_match_brute_force(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_parquet_rows(medium_dir, "embeddings")
    ]
    assert_same_rows(
        vector_duplicate_clusters(spark, medium_dir), brute_force_dedup(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(vectors(spark, [])).collect() == []


def test_fast_transform_matches_hadamard_matrix():
    h2 = np.array([[1, 1], [1, -1]])
    assert hadamard(np.eye(8)) == pytest.approx(
        np.kron(h2, np.kron(h2, h2)) / math.sqrt(8)
    )


@pytest.mark.parametrize(
    ("count", "dimensions"), [(10**3, 32), (10**6, 64), (10**9, 128)]
)
def test_multiprobe_lsh_maintains_recall_at_scale_with_fewer_tables(count, dimensions):
    lsh = CrossPolytopeHash.sized(
        count, dimensions, threshold=0.9, recall=0.99, probes=4, seed=0
    )
    left_codes, right_codes = map(
        lsh.codes, generate_pairs_with_cosine(0.9, 500, dimensions, 5)
    )
    assert (
        (left_codes == right_codes[:, :, :1]) | (right_codes == left_codes[:, :, :1])
    ).any(axis=(1, 2)).mean() >= 0.96
    assert (
        lsh.tables
        < CrossPolytopeHash.sized(count, dimensions, 0.9, 0.99, probes=1, seed=0).tables
    )
