"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    NO_BROADCAST_CONF,
    create_documents_df,
    preserves_conflicting_columns,
    generate_random_words,
    reference_components,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm.classes import tile_links
from txnrisk.llm.jaccard_join import (
    SimilaritySettings,
    drop_near_duplicates,
    jaccard_join,
)
from txnrisk.llm.queries import jaccard_components
from txnrisk.llm.shingles import build_bitmaps, overlap_upper_bounds, find_similar_pairs
from txnrisk.session import overridden

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def get_shingles(text, shingle_size):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    }


def brute_force_jaccard_join(rows, similarity):
    ids = [doc_id for doc_id, _ in rows if doc_id is not None]
    sets = [
        get_shingles(text, similarity.shingle_words)
        for doc_id, text in rows
        if doc_id is not None
    ]
    numerator, denominator = similarity.ratio.as_integer_ratio()
    edges = [
        (i, j)
        for i, j in combinations(range(len(ids)), 2)
        if (overlap := len(sets[i] & sets[j]))
        and denominator * overlap >= numerator * (len(sets[i]) + len(sets[j]) - overlap)
    ]
    roots = reference_components(ids, ((ids[i], ids[j]) for i, j in edges))
    degrees = Counter(node for edge in edges for node in edge)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(sets[i]),
            "component_id": roots[doc_id],
            "n_links": degrees[i],
        }
        for i, doc_id in enumerate(ids)
    ]


def make_edge_case_rows():
    rng, texts = random.Random(3), []
    for length in (4, 12, 30, 60, 200):
        words = generate_random_words(length, length)
        for _ in range(12):
            pos = rng.randrange(len(words))
            words = (
                words[:pos]
                + generate_random_words(rng.randrange(1, 3), len(texts))
                + words[pos + rng.randrange(2) :]
            )
            texts.append(" ".join(words))
    banner = " ".join(generate_random_words(40, 7))
    long_doc_words = [f"w{i}" for i in range(60_000)]
    texts += [
        f"{banner} {' '.join(generate_random_words(seed % 25, seed))}"
        for seed in range(100, 150)
    ]
    texts += [
        " ".join(long_doc_words),
        " ".join(long_doc_words[:58_000]),
        " ".join(long_doc_words[:30_000] + long_doc_words[:30_000][::-1]),
    ]
    texts += [" ".join(f"t{i}" for i in range(length)) for length in range(5, 26)]
    texts += [
        None,
        None,
        "",
        " \t\n",
        "one",
        "ONE",
        "one two",
        "one\vtwo\r\n",
        "one\xa0two",
    ]
    texts += ["É", "é", "a a a a a", "a a a"]
    texts += [banner] * 60
    ids = rng.sample(range(-50, 1000), len(texts))
    return [
        *zip(ids, texts),
        (ids[0], texts[0]),
        (ids[20], texts[40]),
        (None, banner),
        (2000, None),
        (2000, None),
    ]


@pytest.mark.parametrize(
    ("similarity", "screened", "settings"),
    [
        (SimilaritySettings(3, 0.9), 4, NO_BROADCAST_CONF),
        (SimilaritySettings(5, 0.8), 256, {}),
        (SimilaritySettings(1, 0.5), 16, {}),
    ],
)
def test_edge_case_rows_match_brute_force_with_small_tiles(
    spark, monkeypatch, similarity, screened, settings
):
    monkeypatch.setattr("txnrisk.llm.jaccard_join._SCREENED_HOLDERS", screened)
    rows = make_edge_case_rows()
    with overridden(spark, settings):
        docs = with_conflicting_columns(
            create_documents_df(spark, rows), "n_shingles", "component_id", "probe"
        )
        assert_same_rows(
            jaccard_join(docs, similarity, block_sets=3),
            brute_force_jaccard_join(rows, similarity),
        )


def test_stored_documents_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(medium_dir, "documents")
    ]
    expected = brute_force_jaccard_join(rows, SimilaritySettings(3, 0.9))
    assert any(row["n_links"] for row in expected)
    assert_same_rows(jaccard_components(spark, medium_dir), expected)


def test_prunes_dissimilar_documents_before_tiling_when_all_shingles_are_frequent(
    spark, monkeypatch
):
    rng, tiled_ids = random.Random(0), set()
    texts = [" ".join(rng.choices("abcdefghijkl", k=300)) for _ in range(3000)]
    rows = [*enumerate(texts), (3000, f"{texts[7]} and more")]

    def tile_links_spy(tiles_df, *args):
        tiled_ids.update(row.id for row in tiles_df.select("id").collect())
        return tile_links(tiles_df, *args)

    monkeypatch.setattr("txnrisk.llm.jaccard_join.tile_links", tile_links_spy)
    matched_df = jaccard_join(
        create_documents_df(spark, rows), SimilaritySettings(3, 0.9)
    ).filter("n_links > 0")
    assert_same_rows(
        matched_df, [{"doc_id": doc_id, "component_id": 7} for doc_id in (7, 3000)]
    )
    assert tiled_ids == {7, 3000}


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 0.87, 0.9, 1.0])
def test_similar_sets_meet_required_probe_overlap_under_adversarial_edits(threshold):
    similarity = SimilaritySettings(3, threshold)
    rng = np.random.default_rng(0)

    def get_overlap_margins(base, others):
        probes, min_overlaps = similarity.probes([base, np.zeros(0, np.int64), *others])
        base_probe, _, *other_probes = map(set, probes.to_pylist())
        return np.array(
            [len(base_probe & probe) for probe in other_probes]
        ) - np.maximum(min_overlaps[0], min_overlaps[2:])

    def are_similar(base, other):
        return len(np.intersect1d(base, other)) >= similarity.ratio * len(
            np.union1d(base, other)
        )

    for size in (*range(1, 21), 32, 50):
        base = np.sort(rng.choice(10**6, size, replace=False)) * 2
        similar_sets = [base]
        while similar_sets:
            margins = get_overlap_margins(base, similar_sets)
            assert margins.min() >= 0
            worst_case = similar_sets[margins.argmin()]
            unedited = np.setdiff1d(
                np.union1d(base, base + 1), np.setxor1d(base, worst_case)
            )
            similar_sets = [
                other
                for shingle in unedited
                if are_similar(base, other := np.setxor1d(worst_case, [shingle]))
            ]


def test_keeps_one_row_per_duplicate_cluster(spark):
    text = " ".join(generate_random_words(100, 1))
    rows = [
        (5, text),
        (3, f"{text} more"),
        (3, f"{text} more"),
        (9, text),
        (7, "other"),
        (8, None),
        (None, text),
    ]
    deduped = collect_rows(
        drop_near_duplicates(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert Counter((row["doc_id"], row["text"]) for row in deduped) == Counter(
        [rows[1], *rows[4:]]
    )
    assert preserves_conflicting_columns(deduped)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(create_documents_df(spark, [])).count() == 0


@given(
    st.lists(st.sets(st.integers(-12, 12), min_size=1), min_size=2, max_size=8),
    st.integers(1, 10),
)
def test_find_similar_pairs_matches_brute_force(input_sets, threshold_tenths):
    sets = [np.array(sorted(values)) * 24 for values in input_sets]
    threshold = Fraction(threshold_tenths, 10)
    pairs = combinations(enumerate(input_sets), 2)
    expected = [
        (i, j)
        for (i, left), (j, right) in pairs
        if len(left & right) >= threshold * len(left | right)
    ]
    assert list(zip(*find_similar_pairs(sets, len(sets), threshold))) == expected
    assert list(zip(*find_similar_pairs(sets, 1, threshold))) == [
        pair for pair in expected if pair[0] == 0
    ]


def test_bitmap_filter_prunes_dissimilar_sets():
    sets = list(np.sort(np.random.default_rng(0).integers(-(2**62), 2**62, (50, 300))))
    signatures = build_bitmaps(sets, 5)
    bounds = overlap_upper_bounds(signatures[0], signatures, np.full(50, 600))
    assert bounds[0] == 300
    assert bounds[1:].max() < 0.85 * 300


@pytest.mark.parametrize("threshold", [0.5, 0.8, 0.9, 1.0])
def test_similar_sets_fall_in_same_or_adjacent_size_bands(threshold):
    similarity = SimilaritySettings(3, threshold)
    sizes = np.arange(1, 5000)
    assert (
        similarity.bands(sizes) - similarity.bands(similarity.least_overlap(sizes))
    ).max() <= 1
