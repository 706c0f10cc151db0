"""Mergeable summary statistics, stored in one struct column that is null for empty input.

Variance is stored as a sum of squared deviations and merged with the pairwise formula of Chan, Golub and LeVeque
(1983). Constant input yields an exact mean and exactly zero variance regardless of partitioning. Otherwise,
floating-point error would turn the next different amount into a maximum-risk alert.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, sqrt, struct, try_divide, var_pop, when

from txnrisk.schemas import DOUBLE, LONG, build_struct

MOMENTS_SCHEMA = build_struct(
    count=LONG, total=DOUBLE, mean=DOUBLE, squared_diff=DOUBLE
)


def _moments_struct(
    count: Column, total: Column, mean: Column, squared_diff: Column
) -> Column:
    return struct(
        count.alias("count"),
        total.alias("total"),
        mean.alias("mean"),
        squared_diff.alias("squared_diff"),
    )


def from_value(value: Column) -> Column:
    """Build the moments of a single value."""
    return _moments_struct(lit(1).cast("long"), value, value, lit(0.0))


def moment_aggregates(value: Column, window_spec: WindowSpec | None = None) -> Column:
    """Compute the built-in aggregates needed to derive moments, over a group or an optional window."""
    agg_funcs = {
        "count": F.count,
        "total": F.sum,
        "variance": var_pop,
        "least": F.min,
        "greatest": F.max,
    }
    return struct(
        *(
            (func(value).over(window_spec) if window_spec else func(value)).alias(name)
            for name, func in agg_funcs.items()
        )
    )


def from_aggregates(aggregates: Column, other_moments: Column | None = None) -> Column:
    """Build moments from the result of `moment_aggregates`, merging in `other_moments` if provided."""
    count = aggregates["count"]
    total = aggregates["total"]
    min_value = aggregates["least"]
    is_constant = min_value == aggregates["greatest"]
    mean = when(is_constant, min_value).otherwise(try_divide(total, count))
    moments = _moments_struct(
        count,
        total,
        mean,
        when(is_constant, 0.0).otherwise(aggregates["variance"] * count),
    )
    if other_moments is None:
        return when(count > 0, moments)
    return (
        when(count == 0, other_moments)
        .when(other_moments.isNull(), moments)
        .otherwise(_combine(other_moments, moments))
    )


def of_group(value: Column) -> Column:
    """Aggregate a group's non-null values into moments."""
    return from_aggregates(moment_aggregates(value))


def merge(left: Column, right: Column) -> Column:
    """Merge two moments structs, treating null as empty."""
    return (
        when(left.isNull(), right)
        .when(right.isNull(), left)
        .otherwise(_combine(left, right))
    )


def _combine(left: Column, right: Column) -> Column:
    left_count = left["count"]
    right_count = right["count"]
    left_mean = left["mean"]
    count = left_count + right_count
    delta = right["mean"] - left_mean
    mean_shift = delta * (right_count / count)
    squared_diff = (
        left["squared_diff"] + right["squared_diff"] + delta * mean_shift * left_count
    )
    return _moments_struct(
        count, left["total"] + right["total"], left_mean + mean_shift, squared_diff
    )


def stddev(moments: Column) -> Column:
    """Compute the population standard deviation."""
    return sqrt(moments["squared_diff"] / moments["count"])
