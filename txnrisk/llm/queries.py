"""Queries that run each operator on the standard tables with production settings, given `(spark, data_dir)`."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from txnrisk.llm.embedding_dedup import find_near_duplicate_vectors
from txnrisk.llm.jaccard_join import SimilaritySettings, jaccard_join
from txnrisk.llm.language_id import fit_language_model, identify_languages
from txnrisk.llm.license_scan import scan_licenses
from txnrisk.llm.line_dedup import remove_boilerplate
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.quality import (
    DEFAULT_QUALITY_THRESHOLD,
    fit_quality_model,
    score_quality,
)
from txnrisk.llm.secret_scan import PATTERN_RULES, scan_secrets
from txnrisk.llm.tables import is_held_out, read_table, read_training_labels
from txnrisk.llm.top_k import top_k
from txnrisk.llm.vectors import quantise


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity of at least 0.9 over 3-word shingles."""
    return jaccard_join(
        read_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=3, threshold=0.9),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for each vector id divisible by 100, after quantising to 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantise(col("embedding"), 1024)
    )
    return top_k(vectors.filter(col("vec_id") % 100 == 0), vectors, k=10)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a digest of their spans, and all spans as `kind:start:end`.

    Pattern spans cover the whole match, so the span of an assignment starts at the key name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    patterns = [replace(rule, whole_match=True) for rule in PATTERN_RULES]
    kinds = [rule.kind for rule in patterns]
    return scan_secrets(read_table(spark, data_dir, "documents"), patterns).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's licenses, their most restrictive category, and the sentences that declare them."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned.select("doc_id", "licenses", "license_category", "license_sentences")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch with each source weighted by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all documents after removing lines that appear in ten or more sources."""
    cleaned = remove_boilerplate(read_table(spark, data_dir, "documents"))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def packed_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed 1,024-token sequences and a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, data_dir, "documents"), capacity=1024, end_id=2
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = read_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class with a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= DEFAULT_QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def vector_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors at a cosine similarity of at least 0.9 and flag the one to keep per cluster."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )
