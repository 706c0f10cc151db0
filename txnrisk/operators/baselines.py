"""Rolling-window and sigma-clipped alternatives to the amount rule's all-time baseline."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    unix_millis,
    when,
)

from txnrisk.functions import moments
from txnrisk.functions.times import HOUR_MS, period_start_ms
from txnrisk.operators.detection import z_score_against
from txnrisk.operators.folds import Moments
from txnrisk.operators.history import segment_by_arrival
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments, SortKey
from txnrisk.operators.validation import valid_transactions
from txnrisk.session import cached, checkpointed

ROLLING_HOURS = 168

# Slightly above 3, so rounding error never clips an amount at exactly three standard deviations.
CLIP_DEVIATIONS = 3.000001
MAX_CLIP_PASSES = 10


def rolling_zscores(log: DataFrame, hours: int = ROLLING_HOURS) -> DataFrame:
    """Score each amount against its account's amounts in the `hours` before its `ts`, regardless of arrival order.

    A sliding frame would re-aggregate the whole window for every row, and subtracting running sums loses too much
    precision when the variance is small. Instead, time is split into blocks of the window's length. Each row's
    window is then a suffix of the previous block plus a prefix of its own, both simple running aggregates.
    """
    window_ms = hours * HOUR_MS
    block = period_start_ms("ts", window_ms)
    is_copy = col("is_echo")
    row_count = log.count()

    def assign_blocks(df: DataFrame) -> DataFrame:
        offset = unix_millis("ts") - block
        return df.select(
            "account_id", "seq", "amount", block.alias("block"), offset.alias("offset")
        )

    def with_partial_moments(
        df: DataFrame, output_col: str, reverse: bool
    ) -> DataFrame:
        """Aggregate the block's amounts before each row's offset or, if `reverse`, the previous block's at or after it.

        Each row is duplicated and only the copy contributes its amount. The copy's sort position breaks ties, so
        even rows with equal offsets can be split across segments.
        """

        def duplicate_rows(originals: DataFrame) -> DataFrame:
            exploded = originals.withColumn("is_echo", explode(lit([False, True])))
            return (
                exploded.withColumn(
                    "block", col("block") + is_copy.cast("long") * window_ms
                )
                if reverse
                else exploded
            )

        order = [
            SortKey("offset", descending=reverse),
            SortKey("is_echo", descending=reverse),
            "seq",
        ]
        segments = Segments.plan(
            duplicate_rows(assign_blocks(log)),
            ["account_id", "block"],
            order,
            2 * row_count,
        )
        folds = {output_col: Moments(when(is_copy, col("amount")))}
        aggregated = (
            with_preceding(duplicate_rows(df), segments, folds)
            .filter(~is_copy)
            .drop("is_echo")
        )
        return checkpointed(aggregated) if reverse and segments.cuts else aggregated

    suffix_moments = with_partial_moments(
        assign_blocks(valid_transactions(log)), "tail", reverse=True
    )
    window_moments = with_partial_moments(suffix_moments, "head", reverse=False)
    baseline = col("baseline")
    return window_moments.withColumn(
        "baseline", moments.merge(col("tail"), col("head"))
    ).select(
        "seq",
        "account_id",
        "amount",
        coalesce(baseline["count"], lit(0)).alias("baseline_count"),
        baseline["mean"].alias("baseline_avg"),
        moments.stddev(baseline).alias("baseline_stddev"),
        coalesce(z_score_against("baseline"), lit(0.0)).alias("z_score"),
    )


def clipped_baselines(
    log: DataFrame,
    deviations: float = CLIP_DEVIATIONS,
    max_passes: int = MAX_CLIP_PASSES,
) -> DataFrame:
    """Compute each account's mean and standard deviation after iterative sigma clipping at `deviations` sigma."""
    amounts = valid_transactions(log).select("account_id", "amount")
    segments = segment_by_arrival(log)

    def is_outlier(amount: Column, baseline: Column) -> Column:
        return F.abs(amount - baseline["mean"]) > deviations * moments.stddev(baseline)

    clipped = _clip_with_windows(
        amounts.filter(~segments.is_split()), is_outlier, max_passes
    )
    if segments.cuts:
        clipped = clipped.unionByName(
            _clip_hot_accounts(
                amounts.filter(segments.is_split()), is_outlier, max_passes
            )
        )
    baseline = col("kept")
    return clipped.select(
        "account_id",
        "txn_count",
        baseline["count"].alias("kept_count"),
        "clip_rounds",
        baseline["mean"].alias("clipped_avg"),
        moments.stddev(baseline).alias("clipped_stddev"),
    )


def _clip_with_windows(
    amounts: DataFrame, is_outlier: Callable[[Column, Column], Column], max_passes: int
) -> DataFrame:
    """Clip outliers for non-skewed accounts in one shuffle, running each pass as a window over the remaining rows."""
    account_window = Window.partitionBy("account_id")
    stats = col("measured")
    baseline = moments.from_aggregates(stats)
    has_outliers = is_outlier(stats["least"], baseline) | is_outlier(
        stats["greatest"], baseline
    )
    stats_expr = moments.moment_aggregates(col("amount"), account_window)
    is_inlier = ~is_outlier(col("amount"), baseline)
    counters = [
        greatest("txn_count", stats["count"]).alias("txn_count"),
        (col("clip_rounds") + has_outliers.cast("int")).alias("clip_rounds"),
    ]
    df = amounts.withColumns({"txn_count": lit(0), "clip_rounds": lit(0)})
    for _ in range(max_passes):
        df = (
            df.withColumn("measured", stats_expr)
            .filter(is_inlier)
            .select("account_id", "amount", *counters)
        )
    return df.groupBy("account_id", "txn_count", "clip_rounds").agg(
        moments.of_group(col("amount")).alias("kept")
    )


def _clip_hot_accounts(
    amounts: DataFrame, is_outlier: Callable[[Column, Column], Column], max_passes: int
) -> DataFrame:
    """Clip outliers for hot accounts, using map-side aggregation in each pass to avoid shuffling their rows.

    Clipping only removes extreme values, so the retained amounts are exactly those between `least` and `greatest`.
    Only these summaries are broadcast, for the few accounts that `Segments` has split.

    The predicates avoid lambdas: in a session's first query, Spark can mistake a column inside a lambda for the
    lambda's argument and push the predicate to the wrong side of the join.
    """
    amount, baseline, min_amount, max_amount = map(
        col, ("amount", "kept", "least", "greatest")
    )
    agg_exprs = [
        moments.of_group(amount).alias("kept"),
        F.min(amount).alias("least"),
        F.max(amount).alias("greatest"),
    ]
    has_outliers = is_outlier(min_amount, baseline) | is_outlier(max_amount, baseline)
    is_inlier = amount.between(min_amount, max_amount) & ~is_outlier(amount, baseline)
    with cached(amounts):
        initial_stats = amounts.groupBy("account_id").agg(*agg_exprs)
        stats = _collect_to_local_table(
            initial_stats.withColumns(
                {"txn_count": baseline["count"], "clip_rounds": lit(0)}
            )
        )
        for _ in range(max_passes):
            unconverged = stats.filter(has_outliers).withColumn(
                "clip_rounds", col("clip_rounds") + 1
            )
            if unconverged.isEmpty():
                break
            inliers = amounts.join(broadcast(unconverged), "account_id").filter(
                is_inlier
            )
            clipped = inliers.groupBy("account_id", "txn_count", "clip_rounds").agg(
                *agg_exprs
            )
            stats = _collect_to_local_table(
                stats.filter(~has_outliers).unionByName(clipped)
            )
    return stats.select("account_id", "txn_count", "clip_rounds", "kept")


def _collect_to_local_table(summaries: DataFrame) -> DataFrame:
    """Collect the summaries into a driver-local table: one row per hot account, up to about `MAX_SHARES` rows.

    A checkpoint would retain the mostly empty partitions of all previous passes, each costing a task and a file.
    """
    return summaries.sparkSession.createDataFrame(summaries.toArrow(), summaries.schema)
