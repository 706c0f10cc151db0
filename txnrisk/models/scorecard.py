"""Fraud probability scoring for transactions, using logistic regression trained on review verdicts.

The fitted model is a small set of weights applied as a plain column expression, so batch and streaming
scores agree, and each score decomposes exactly into per-feature contributions.
"""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    map_from_arrays,
    posexplode,
    sort_array,
    struct,
    try_divide,
)
from pyspark.sql.types import MapType

from txnrisk.functions.times import now
from txnrisk.models.features import FEATURES
from txnrisk.operators.verdicts import resolve_verdicts
from txnrisk.schemas import DOUBLE, STRING, build_struct
from txnrisk.session import checkpointed
from txnrisk.sources.outputs import SnapshotTable

SCORECARD_SCHEMA = build_struct(
    intercept=DOUBLE, weights=MapType(STRING, DOUBLE), means=MapType(STRING, DOUBLE)
)

RIDGE_PENALTY = 0.003
HIGH_SCORE_THRESHOLD = 0.5
SIGNALS_PER_EXPLANATION = 3

# Scores are binned to this many decimal places when computing ROC AUC.
QUALITY_DECIMALS = 4


@dataclass(frozen=True)
class Scorecard:
    """A fitted logistic regression model: its intercept, feature weights and training-set feature means."""

    version: str
    intercept: float
    weights: dict[str, float]
    means: dict[str, float]

    @classmethod
    def train(
        cls, features: DataFrame, labels: DataFrame, cutoff: datetime, version: str
    ) -> "Scorecard":
        """Fit a model on the features and verdicts known before `cutoff`.

        Falls back to an intercept-only model unless the training data contains both classes.
        """
        verdicts = resolve_verdicts(labels.filter(col("labelled_at") < lit(cutoff)))
        training_data = checkpointed(
            features.filter(col("known_at") < lit(cutoff))
            .join(verdicts, "transaction_id")
            .select(
                array(*FEATURES).alias("values"),
                col("is_fraud").cast("double").alias("label"),
            )
        )
        mean_exprs = (
            expr(f"coalesce(avg(values[{index}]), 0)") for index in range(len(FEATURES))
        )
        row_count, fraud_count, *means = training_data.agg(
            count("*"), count_if(col("label") > 0), *mean_exprs
        ).first()
        if 0 < fraud_count < row_count:
            vectors = training_data.withColumn("features", array_to_vector("values"))
            model = LogisticRegression(regParam=RIDGE_PENALTY).fit(vectors)
            intercept, weights = model.intercept, model.coefficients.toArray().tolist()
        else:
            intercept, weights = math.log(
                (fraud_count + 1) / (row_count - fraud_count + 1)
            ), [0.0] * len(FEATURES)
        feature_maps = (
            dict(zip(FEATURES, values, strict=True)) for values in (weights, means)
        )
        return cls(version, intercept, *feature_maps)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model under its version. Versions cannot be overwritten because stored scores reference them."""
        table = SnapshotTable(spark, f"{model_dir}/{self.version}", SCORECARD_SCHEMA)
        if not table.is_empty():
            raise FileExistsError(
                f"model version {self.version} already exists in {model_dir}"
            )
        columns = {
            "intercept": lit(self.intercept),
            "weights": _map_literal(self.weights),
            "means": _map_literal(self.means),
        }
        table.replace(spark.range(1, numPartitions=1).withColumns(columns))

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str, version: str) -> "Scorecard":
        """Load the model saved under `version`."""
        row = (
            SnapshotTable(spark, f"{model_dir}/{version}", SCORECARD_SCHEMA)
            .read()
            .first()
        )
        if row is None:
            raise FileNotFoundError(f"no model version {version} in {model_dir}")
        return cls(version, row.intercept, row.weights, row.means)

    def _with_score(self, features: DataFrame) -> DataFrame:
        log_odds = sum(
            (col(name) * self.weights[name] for name in sorted(self.weights)),
            lit(self.intercept),
        )
        return features.withColumn("score", 1 / (1 + exp(-log_odds)))

    def score(self, features: DataFrame) -> DataFrame:
        """Return one `FRAUD_SCORE` record per row of a feature table."""
        return self._with_score(features).select(
            "transaction_id",
            "score",
            lit(self.version).alias("model_version"),
            now().alias("scored_at"),
        )

    def explain(
        self,
        features: DataFrame,
        min_score: float = HIGH_SCORE_THRESHOLD,
        max_signals: int = SIGNALS_PER_EXPLANATION,
    ) -> DataFrame:
        """Return the top positive feature contributions for each score of at least `min_score`.

        Contributions are measured in log-odds relative to an average payment.
        """
        contributions = (
            struct(
                ((col(name) - self.means[name]) * weight).alias("contribution"),
                lit(name).alias("signal"),
                col(name).alias("signal_value"),
                lit(self.means[name]).alias("typical_value"),
            )
            for name, weight in self.weights.items()
        )
        top_contributions = F.slice(
            sort_array(array(*contributions), asc=False), 1, max_signals
        )
        return (
            self._with_score(features)
            .filter(col("score") >= min_score)
            .select(
                "transaction_id", "account_id", "score", posexplode(top_contributions)
            )
            .filter(col("col.contribution") > 0)
            .select(
                "transaction_id",
                "account_id",
                "score",
                (col("pos") + 1).alias("signal_rank"),
                *(
                    f"col.{name}"
                    for name in (
                        "signal",
                        "signal_value",
                        "typical_value",
                        "contribution",
                    )
                ),
            )
        )


def _map_literal(values: dict[str, float]) -> Column:
    return map_from_arrays(lit(list(values)), lit(list(values.values())))


def evaluate_scores(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row of metrics for the labelled scores: row count, fraud count, ROC AUC and Brier score."""
    squared_error = (col("score") - col("is_fraud").cast("double")) ** 2
    bins = (
        scores.join(resolve_verdicts(labels), "transaction_id")
        .groupBy(F.round("score", QUALITY_DECIMALS).alias("bin"))
        .agg(
            count_if("is_fraud").alias("frauds"),
            count_if(~col("is_fraud")).alias("others"),
            F.sum(squared_error).alias("squared_error"),
        )
    )
    negatives_below = F.sum("others").over(Window.orderBy("bin")) - col("others") / 2
    labelled_count = F.sum("frauds") + F.sum("others")
    return bins.withColumn("wins", col("frauds") * negatives_below).agg(
        coalesce(labelled_count, lit(0)).alias("labelled_count"),
        coalesce(F.sum("frauds"), lit(0)).alias("fraud_count"),
        try_divide(
            F.sum("wins"), F.sum("frauds").cast("double") * F.sum("others")
        ).alias("area_under_roc"),
        (F.sum("squared_error") / labelled_count).alias("brier_score"),
    )
