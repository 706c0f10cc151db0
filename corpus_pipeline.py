"""Five-stage pipeline that turns raw documents into packed training sequences. Part of `txnrisk.llm`.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All stages except the
last preserve their input columns. See each operator for how it handles nulls, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from txnrisk.llm.jaccard_join import SimilaritySettings, drop_near_duplicates
from txnrisk.llm.line_dedup import remove_boilerplate
from txnrisk.llm.mixing import mix_sources
from txnrisk.llm.packing import pack_documents
from txnrisk.llm.quality import fit_quality_model, filter_by_quality
from txnrisk.llm.tables import read_table, read_training_labels
from txnrisk.session import get_unique_work_dir

MIN_DUPLICATE_DOC_CHARS = 400


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest pass-through columns in a `rest` struct so that operator output columns cannot overwrite them."""
    extra_df = docs.drop("doc_id", "text", "source")
    return docs.select("doc_id", "text", "source", struct(extra_df["*"]).alias("rest"))


def _unnest_extra_columns(df: DataFrame, original_df: DataFrame) -> DataFrame:
    return df.select("doc_id", "text", "source", "rest.*").to(
        original_df.schema.toNullable()
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality classifier trained on `labels`, including null and empty texts."""
    return filter_by_quality(
        docs, fit_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources, drop boilerplate-only documents, and update `n_chars`.

    A text of at least `MIN_DUPLICATE_DOC_CHARS` characters that appears in full in ten or more sources is not treated
    as boilerplate. Its exact duplicates are left intact for the next stage to deduplicate.
    """
    cleaned_df = remove_boilerplate(
        _nest_extra_columns(docs), copy_chars=MIN_DUPLICATE_DOC_CHARS
    )
    filtered_df = cleaned_df.filter(
        (col("n_lines_removed") == 0) | col("text").rlike(r"\S")
    )
    return _unnest_extra_columns(filtered_df, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(
        docs, SimilaritySettings(shingle_words=5, threshold=0.8)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size. Upsampled rows keep their ID."""
    return _unnest_extra_columns(mix_sources(_nest_extra_columns(docs)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the chunks with their IDs into 1,024-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("jaccard_join", keep_one_of_each),
    ("source_mixing", balance_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each output to a new shared directory and reading it back."""
    work_dir = get_unique_work_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
