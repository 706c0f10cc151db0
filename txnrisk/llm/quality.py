"""A multiple-instance quality classifier that treats each document as a bag of passages.

Labels are available only at the document level. Passages are encoded, pooled with learned attention weights and then
scored, so a single low-quality section can determine the score of a long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    ceil,
    col,
    lit,
    octet_length,
    xxhash64,
)

from txnrisk.llm.arrays import to_list_array, text_slices
from txnrisk.llm.attention import GatedAttention, train
from txnrisk.llm.frames import limit_arrow_batch_size
from txnrisk.llm.passages import FEATURE_COUNT, PASSAGE_BYTES, extract_passage_features

DEFAULT_QUALITY_THRESHOLD = 0.7


@dataclass(frozen=True)
class QualityModel:
    """A trained network, or a `constant` fallback score if training saw fewer than two distinct labels."""

    network: GatedAttention | None = None
    constant: float = 1.0

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 for null or empty text."""
        return pa.array(
            np.concatenate(
                [
                    self._slice_scores(texts[row_slice])
                    for row_slice in text_slices(texts)
                ]
            )
        )

    def _slice_scores(self, texts: pa.Array) -> np.ndarray:
        features, counts = extract_passage_features(texts)
        scores = np.where(counts > 0, self.constant, 0.0)
        if self.network is not None and len(features):
            scores[counts > 0] = self.network.forward(
                features, counts[counts > 0]
            ).probability
        return scores


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_passages: int, seed: int
) -> DataFrame:
    """Sample labelled documents in hash order within both limits, with their rank (`place`), `label` and `text`."""
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    sizes = texts.select(
        "doc_id",
        "text_hash",
        ceil(octet_length("text") / PASSAGE_BYTES).alias("passages"),
    )
    labelled = sizes.filter(col("passages") > 0).distinct().join(labels, "doc_id")
    candidates = (
        labelled.orderBy(xxhash64(lit(seed), "doc_id", "text_hash"))
        .limit(max_documents)
        .toArrow()
    )
    is_selected = np.zeros(len(candidates), bool)
    passage_budget = max_passages
    for index, num_passages in enumerate(candidates["passages"].to_pylist()):
        if num_passages <= passage_budget:
            is_selected[index], passage_budget = True, passage_budget - num_passages
    selected = docs.sparkSession.createDataFrame(
        candidates.append_column("place", [np.arange(len(candidates))]).filter(
            is_selected
        )
    )
    return texts.join(broadcast(selected), ["doc_id", "text_hash"]).dropDuplicates(
        ["place"]
    )


def _extract_feature_bags(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch["text"])
    ):
        features, counts = extract_passage_features(rows["text"])
        yield rows.select(["place", "label"]).append_column(
            "features", to_list_array(features.ravel(), counts * FEATURE_COUNT)
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_documents: int = 4096,
    max_passages: int = 50_000,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on a bounded sample of the `docs` whose `label_col` in `labels` is 1 (high quality) or 0.

    The sample contains at most `max_documents` whole documents and `max_passages` passages in total, at about 800
    bytes of features per passage. Null or non-binary labels, unmatched ids and empty texts are ignored, and multiple
    labels for a document are averaged. If all labels are equal, the model predicts that constant. With no labels it
    predicts 1, so that documents are not rejected without evidence.
    """
    limit_arrow_batch_size(docs.sparkSession)
    doc_labels = labels.select(
        col("doc_id").cast("long"), col(label_col).cast("double").alias("label")
    )
    doc_labels = (
        doc_labels.filter(col("label").isin(0.0, 1.0))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
    )
    sample = _sample_labelled_docs(docs, doc_labels, max_documents, max_passages, seed)
    bags = (
        sample.mapInArrow(
            _extract_feature_bags, "place long, label double, features array<float>"
        )
        .toArrow()
        .sort_by("place")
    )
    targets = bags["label"].to_numpy()
    features = bags["features"].combine_chunks()
    if len(np.unique(targets)) < 2:
        return QualityModel(constant=float(targets.min(initial=1.0)))
    instances = features.flatten().to_numpy().reshape(-1, FEATURE_COUNT)
    sizes = features.value_lengths().to_numpy()
    return QualityModel(train(instances, sizes // FEATURE_COUNT, targets, seed=seed))


def _score_column(docs: DataFrame, model: QualityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    return arrow_udf(model.scores, "double")("text")


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a `score` column in [0, 1], computed over all passages of each text without truncation or a shuffle.

    The score depends only on the text, and null or empty text scores 0. All rows are preserved, including
    duplicates and rows with a null id. Empty input produces empty output.
    """
    return docs.drop("score").withColumn("score", _score_column(docs, model))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = DEFAULT_QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose quality score (see `score_quality`) is at least `threshold`."""
    return docs.filter(_score_column(docs, model) >= threshold)
