"""Feature drift detection between a model's training data and the payments it scores."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    least,
    lit,
    log,
    try_divide,
    when,
)

from txnrisk.models.features import FEATURES

# Features are flags, sines and logarithms of doubles, so this width gives at most a few thousand bins per feature.
BIN_WIDTH = 0.25

# Added to every bin's count to keep the index finite when a bin occurs in only one period.
SMOOTHING = 0.5


def feature_drift(features: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each feature's mean before and from `cutoff` onwards, and its population stability index (PSI).

    By convention, a PSI below 0.1 is stable and a PSI above 0.25 calls for retraining.
    """
    is_later = col("is_later")
    value = col("value")
    bins = (
        features.withColumn("is_later", col("ts") >= lit(cutoff))
        .unpivot("is_later", list(FEATURES), "feature", "value")
        .groupBy("feature", floor(value / BIN_WIDTH))
        .agg(
            count_if(~is_later).alias("earlier_count"),
            count_if(is_later).alias("later_count"),
            F.sum(when(~is_later, value)).alias("earlier_total"),
            F.sum(when(is_later, value)).alias("later_total"),
        )
    )

    def compute_bin_share(count_column: str) -> Column:
        smoothed_count = col(count_column) + SMOOTHING
        return smoothed_count / F.sum(smoothed_count).over(
            Window.partitionBy("feature")
        )

    earlier_share = col("earlier_share")
    later_share = col("later_share")
    has_both_periods = least(F.sum("earlier_count"), F.sum("later_count")) > 0
    return (
        bins.withColumns(
            {
                "earlier_share": compute_bin_share("earlier_count"),
                "later_share": compute_bin_share("later_count"),
            }
        )
        .groupBy("feature")
        .agg(
            try_divide(F.sum("earlier_total"), F.sum("earlier_count")).alias(
                "earlier_mean"
            ),
            try_divide(F.sum("later_total"), F.sum("later_count")).alias("later_mean"),
            when(
                has_both_periods,
                F.sum((later_share - earlier_share) * log(later_share / earlier_share)),
            ).alias("stability_index"),
        )
    )
