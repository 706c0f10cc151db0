"""Tests for boilerplate removal against exact distinct-site counts per line."""

import math
from collections import defaultdict

import pytest

from tests.llm.support import (
    NO_BROADCAST_CONF,
    create_documents_df,
    preserves_conflicting_columns,
    get_query_plan,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_rows
from txnrisk.llm import line_dedup
from txnrisk.llm.line_dedup import remove_boilerplate
from txnrisk.llm.queries import documents_without_boilerplate
from txnrisk.session import overridden


def brute_force_line_dedup(rows, min_sites, min_duplicate_chars=math.inf):
    def trim(line):
        return line.strip(" \t\r\f\v")

    sites_by_line = defaultdict(set)
    sites_by_text = defaultdict(set)
    for _, text, site in rows:
        sites_by_text[text] |= {site} - {None}
        for line in (text or "").split("\n"):
            sites_by_line[trim(line)] |= {site} - {None}
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if not trim(line) or len(sites_by_line[trim(line)]) < min_sites
        ]
        retained_lines = (
            lines
            if len(text or "") >= min_duplicate_chars
            and len(sites_by_text[text]) >= min_sites
            else retained_lines
        )
        yield {
            "doc_id": doc_id,
            "text": text and "\n".join(retained_lines),
            "n_lines_removed": len(lines) - len(retained_lines),
        }


def test_stored_documents_match_brute_force(spark, medium_dir):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_parquet_rows(medium_dir, "documents")
    ]
    expected = [
        row | {"n_chars": len(row["text"])} for row in brute_force_line_dedup(rows, 10)
    ]
    assert any(row["n_lines_removed"] for row in expected)
    assert_same_rows(documents_without_boilerplate(spark, medium_dir), expected)


@pytest.mark.parametrize("hot_lines", [2, 1000])
def test_site_counts_are_exact_near_threshold(spark, monkeypatch, hot_lines):
    monkeypatch.setattr(line_dedup, "HOT_LINES", hot_lines)
    site_counts = [20, *range(290, 311), 600, 700, 800]
    rows = [
        (
            site,
            "\n".join(f"on {n} sites" for n in site_counts if site < n),
            f"site{site}",
        )
        for site in range(800)
    ]
    with overridden(spark, NO_BROADCAST_CONF):
        cleaned_df = remove_boilerplate(
            create_documents_df(spark, rows, "host"),
            "host",
            min_sites=300,
            sketch_bits=7,
        )
        assert_same_rows(cleaned_df, list(brute_force_line_dedup(rows, 300)))


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_handles_edge_case_rows(spark, settings):
    rows = [
        (1, "banner\nown\n\nbanner\n", "a"),
        (1, "banner\nown\n\nbanner\n", "a"),
        (1, "same id\n  banner \r\n \nBanner", "b"),
        (None, "banner", "c"),
        (None, "on two sites\nbanner", "a"),
        (2, "on two sites", "b"),
        (3, "on two sites\nbanner", None),
        (4, None, "a"),
        (5, "", "b"),
        (6, "".join(f"line {i}\nbanner\n" for i in range(30_000)), "d"),
        *((doc_id, "one site's refrain\n\n", "a") for doc_id in range(10, 200)),
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, rows, "source"), "n_lines_removed"
    )
    with overridden(spark, settings):
        cleaned = collect_rows(remove_boilerplate(docs, min_sites=3))
    assert_same_rows(cleaned, list(brute_force_line_dedup(rows, 3)))
    assert preserves_conflicting_columns(cleaned)


def test_copy_chars_preserves_widely_duplicated_documents(spark):
    article = "a line of an article\nand its second line"
    rows = [
        (site, text, str(site))
        for site in range(3)
        for text in (article, f"banner\n{site}")
    ]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, rows, "source"), min_sites=3, copy_chars=20
    )
    assert_same_rows(
        cleaned_df, [{"text": text} for text in (*[article] * 3, "0", "1", "2")]
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_preserves_only_exact_duplicates_meeting_site_and_length_thresholds(
    spark, settings
):
    passage = "p" * 500
    article = "a" * 200 + "\n" + "b" * 199
    unique_lines = [f"page {site} ".ljust(300, "o") for site in range(10)]
    cases = [
        *(
            (f"{unique_lines[site]}\n{passage}", str(site), unique_lines[site], 1)
            for site in range(10)
        ),
        *(
            (f"on nine sites\n{passage}", site, "on nine sites", 1)
            for site in (*"012345678", "0", None)
        ),
        (passage, "0", "", 1),
        *((article, str(site), article, 0) for site in range(10)),
        (article, None, article, 0),
        (f"{article}\na comment", "0", "a comment", 2),
        *(("s" * 399, str(site), "", 1) for site in range(10)),
    ]
    docs = create_documents_df(
        spark, [(doc_id, *case[:2]) for doc_id, case in enumerate(cases)], "source"
    )
    expected = [
        {"doc_id": doc_id, "text": case[2], "n_lines_removed": case[3]}
        for doc_id, case in enumerate(cases)
    ]
    with overridden(spark, settings):
        assert_same_rows(remove_boilerplate(docs, copy_chars=400), expected)


def test_avoids_shuffle_when_boilerplate_can_be_broadcast(spark, small_dir):
    plan = get_query_plan(documents_without_boilerplate(spark, small_dir))
    assert "Exchange" not in plan
    assert plan.count("ArrowEvalPython") == 1


def test_documents_without_boilerplate_are_unchanged(spark):
    rows = [(1, "a line", "a"), (2, None, "b")]
    assert_same_rows(
        remove_boilerplate(create_documents_df(spark, rows, "source")),
        list(brute_force_line_dedup(rows, 10)),
    )


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_empty_input_returns_no_rows(spark, settings):
    with overridden(spark, settings):
        assert (
            remove_boilerplate(create_documents_df(spark, [], "source")).collect() == []
        )
