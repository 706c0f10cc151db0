"""Unsupervised anomaly scoring for transactions.

Normal behaviour is modelled by the mean and covariance of the amount, velocity and location features. A transaction's
score is its Mahalanobis distance from the mean, so a combination of values can be anomalous even if no single value is.
"""

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, sqrt

from txnrisk.models.features import build_feature_table
from txnrisk.operators.running import with_position
from txnrisk.operators.segments import Segments, SortKey
from txnrisk.session import checkpointed, get_shuffle_partitions

BEHAVIOUR_FEATURES = (
    "amount_above_usual",
    "amount_below_usual",
    "faster_than_usual",
    "burst_length",
    "away_from_home",
    "impossible_travel",
)
FLAGGED_FRACTION = Fraction(3, 100)

# Added to every variance so that a constant feature does not make the covariance matrix singular.
VARIANCE_FLOOR = 1e-6

_QUANTILE_ACCURACY = 1_000


def anomaly_scores(
    transactions: DataFrame, flagged_fraction: Fraction = FLAGGED_FRACTION
) -> DataFrame:
    """Compute an `anomaly_score` per transaction.

    `is_flagged` marks the top `flagged_fraction` of rows, rounded up. Ties go to the lower `seq`.
    """
    features = checkpointed(
        build_feature_table(transactions).select(
            "transaction_id", "seq", "account_id", *BEHAVIOUR_FEATURES
        )
    )
    row_count, distance = _fit_distance(features)
    scored = features.select(
        "transaction_id", "seq", "account_id", distance.alias("anomaly_score")
    )
    return scored.withColumn(
        "is_flagged",
        _is_in_top_n(scored, math.ceil(flagged_fraction * row_count), row_count),
    )


def _fit_distance(features: DataFrame) -> tuple[int, Column]:
    """Return the row count and an expression for the Mahalanobis distance from the feature means."""
    means_sql = ", ".join(f"avg({name})" for name in BEHAVIOUR_FEATURES)
    moments_sql = ", ".join(
        f"avg({min(left, right)} * {max(left, right)})"
        for left in BEHAVIOUR_FEATURES
        for right in BEHAVIOUR_FEATURES
    )
    row_count, means, second_moments = features.selectExpr(
        "count(*)", f"array({means_sql})", f"array({moments_sql})"
    ).first()
    if not row_count:
        return 0, lit(0.0)
    num_features = len(BEHAVIOUR_FEATURES)
    covariance = (
        np.reshape(second_moments, (num_features, num_features))
        - np.outer(means, means)
        + VARIANCE_FLOOR * np.eye(num_features)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    deviations = [
        col(name) - mean for name, mean in zip(BEHAVIOUR_FEATURES, means, strict=True)
    ]
    whitened = (
        sum(deviations[column] * whitening[row][column] for column in range(row + 1))
        for row in range(num_features)
    )
    return row_count, sqrt(sum(component * component for component in whitened))


def _is_in_top_n(scored: DataFrame, n: int, row_count: int) -> Column:
    """Build a predicate that matches exactly the `n` highest-scoring rows.

    Rows are prefiltered by an approximate percentile, so only a few need to be ranked.
    """
    if not n:
        return lit(False)
    score = col("anomaly_score")
    prefilter_quantile = max(0.0, 1 - (n + 1) / row_count - 4 / _QUANTILE_ACCURACY)
    approx_cutoff = percentile_approx(score, prefilter_quantile, _QUANTILE_ACCURACY)
    candidates = scored.filter(
        score
        >= scored.coalesce(get_shuffle_partitions(scored.sparkSession))
        .agg(approx_cutoff)
        .first()[0]
    )
    segments = Segments.plan(
        candidates, [], [SortKey("anomaly_score", descending=True), "seq"]
    )
    nth_row = (
        with_position(candidates, segments, "position")
        .filter(col("position") == n)
        .first()
    )
    return (score > nth_row.anomaly_score) | (
        (score == nth_row.anomaly_score) & (col("seq") <= nth_row.seq)
    )
