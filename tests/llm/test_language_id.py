"""Tests for cross-parsing against a naive substring search, and for language predictions on held-out documents."""

import zlib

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
from txnrisk.llm.language_id import (
    BLOCK_BYTES,
    LanguageModel,
    fit_language_model,
    identify_languages,
    normalise_texts,
)
from txnrisk.llm.queries import language_predictions
from txnrisk.llm.tables import is_held_out, read_table

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "schw ach ung ß ür", "cc": "我 们 你 好 是"}


def generate_text(lang, num_words, seed):
    return " ".join(generate_random_words(num_words, seed, SYLLABLES[lang]))


def greedy_phrases(text, reference):
    num_phrases, phrase = 0, None
    for byte in (text[i : i + 1] for i in range(len(text))):
        if phrase is None or phrase + byte not in reference:
            num_phrases, phrase = num_phrases + 1, b""
        phrase += byte
    return num_phrases


@settings(deadline=None)
@given(
    st.text("abé ", max_size=60),
    st.lists(st.text("abAcé ,", max_size=40), min_size=1),
    st.integers(1, 30),
)
def test_automaton_finds_longest_matches(sample, texts, repeats):
    texts = [text * repeats for text in texts]
    reference, *normalised = (
        normalise_texts(pa.array([text]))[0].tobytes()
        for text in (f"a{sample}", *texts)
    )
    expected = [
        sum(
            greedy_phrases(text[start : start + BLOCK_BYTES], reference)
            for start in range(0, len(text), BLOCK_BYTES)
        )
        for text in normalised
    ]
    assert (
        LanguageModel.from_references({"x": f"a{sample}"})
        .phrase_counts(pa.array(texts))[:, 0]
        .tolist()
        == expected
    )


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    labels = {
        row["doc_id"]: row["lang"] for row in read_parquet_rows(medium_dir, "documents")
    }
    rows = collect_rows(language_predictions(spark, medium_dir))
    assert len(rows) == len(labels)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    assert all(0 < row["score"] <= 1 for row in rows)
    is_correct = [
        row["lang_pred"] == labels[row["doc_id"]] for row in rows if row["held_out"]
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)

    masked_lang = when(is_held_out(), "xx").otherwise(col("lang"))
    docs = (
        read_table(spark, medium_dir, "documents")
        .withColumn("lang", masked_lang)
        .repartition(3)
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(language_predictions(spark, str(tmp_path)), rows)


def test_handles_edge_case_rows(spark):
    examples = [
        (seed, generate_text(lang, 80, seed), lang)
        for lang in SYLLABLES
        for seed in range(5)
    ]
    examples = [*examples * 2, (9, None, "dd"), (9, "12", "ee"), (9, "x", None)]
    model = fit_language_model(
        with_conflicting_columns(create_documents_df(spark, examples, "lang"))
    )
    assert list(model.parsers) == list(SYLLABLES)
    cases = [
        *((generate_text(lang, 6, 99).upper(), lang) for lang in SYLLABLES),
        (f"{generate_text('aa', 5000, 1)} {generate_text('bb', 100_000, 2)}", "bb"),
        *((text, "und") for text in (None, "", " \n", "12 + 3 = 😀¿")),
    ] * 2
    docs = with_conflicting_columns(
        create_documents_df(spark, [(None, text) for text, _ in cases]),
        "score",
        "lang_pred",
    )
    rows = collect_rows(identify_languages(docs, model))
    assert [row["lang_pred"] for row in rows] == [lang for _, lang in cases]
    assert all((row["score"] == 0) == (row["lang_pred"] == "und") for row in rows)
    assert preserves_conflicting_columns(rows)
    assert identify_languages(create_documents_df(spark, []), model).collect() == []


def test_breaks_ties_alphabetically():
    model = LanguageModel.from_references({"y": "same words", "x": "same words"})
    assert model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(create_documents_df(spark, [], "lang"))
    assert tuple(
        identify_languages(create_documents_df(spark, [(1, "words")]), model).first()
    ) == (1, "words", "und", 0.0)
    with pytest.raises(ValueError, match="max_passages"):
        fit_language_model(
            create_documents_df(spark, [(1, "a", "x"), (2, "b", "y")], "lang"),
            max_passages=1,
        )
