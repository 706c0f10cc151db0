"""Approximate aggregates using mergeable sketches, which shuffle a few kilobytes per task and group instead of rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    unix_date,
    xxhash64,
)

from txnrisk.functions.times import millis_between, utc_date
from txnrisk.operators.detection import amount_zscores
from txnrisk.operators.keyed import first_by_key
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.validation import deduplicate_transactions, valid_transactions
from txnrisk.session import get_shuffle_partitions

# A quantile's rank error is at most the row count divided by the accuracy.
QUANTILE_ACCURACY = 4_000
TAIL_QUANTILE_ACCURACY = 20_000

# 2 ** 15 HyperLogLog registers give distinct counts with a standard error of about 0.6%.
HLL_LG_REGISTERS = 15

# This many counters limit the error in a frequent item's count to about 0.1% of the row count.
FREQUENT_ITEM_COUNTERS = 3_000
HOT_ACCOUNT_FRACTION = 0.015

BUDGETS_PER_MILLE = (1, 5, 10, 20, 50)


def _limit_sketch_partitions(df: DataFrame) -> DataFrame:
    """Coalesce so the sketch count scales with cluster size, not table size, as one task merges a group's sketches."""
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def _quantiles(column: str, levels: Mapping[str, float]) -> list[Column]:
    estimates = percentile_approx(column, list(levels.values()), QUANTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(levels)]


def amount_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 amounts per country, plus an overall rollup row with a null country."""
    country_rollup = _limit_sketch_partitions(valid_transactions(log)).rollup("country")
    quantiles = _quantiles("amount", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    return country_rollup.agg(count("*").alias("txn_count"), *quantiles)


def alert_latency(alert_log: DataFrame, log: DataFrame) -> DataFrame:
    """Summarise the latency in milliseconds from a transaction to the first publication of each alert, per reason."""
    alerts = first_by_key(alert_log, ["alert_id"])
    transactions = deduplicate_transactions(log, "ts").drop("seq")
    matched = skew_join(
        alerts, transactions, Segments.plan(alert_log, ["transaction_id"], ["seq"])
    )
    latencies = matched.select(
        "reason", millis_between("ts", "record_ts").alias("latency_ms")
    )
    return (
        _limit_sketch_partitions(latencies)
        .groupBy("reason")
        .agg(
            count("*").alias("alert_count"),
            F.max("latency_ms").alias("max_ms"),
            *_quantiles("latency_ms", {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}),
        )
    )


def active_accounts(log: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct accounts per UTC day, as a measure of state size."""
    # Hash the IDs first, because the sketch ignores empty strings, which are valid IDs.
    sketch = hll_sketch_agg(xxhash64("account_id"), HLL_LG_REGISTERS)
    daily_sketches = (
        _limit_sketch_partitions(valid_transactions(log))
        .groupBy(utc_date("ts").alias("txn_date"))
        .agg(count("*").alias("txn_count"), sketch.alias("sketch"))
    )
    date_window = Window.orderBy(unix_date("txn_date"))

    def estimate_distinct_accounts(start_offset: int) -> Column:
        merged = hll_union_agg("sketch").over(
            date_window.rangeBetween(start_offset, Window.currentRow)
        )
        # The estimate depends on update order unless it comes from a union of two full sketches.
        return hll_sketch_estimate(hll_union(merged, merged))

    return daily_sketches.select(
        "txn_date",
        "txn_count",
        estimate_distinct_accounts(0).alias("accounts_day"),
        estimate_distinct_accounts(-6).alias("accounts_week"),
        estimate_distinct_accounts(Window.unboundedPreceding).alias("accounts_to_date"),
    )


def hot_accounts(
    log: DataFrame, min_fraction: float = HOT_ACCOUNT_FRACTION
) -> DataFrame:
    """Find accounts with an estimated `min_fraction` or more of a log partition's rows, including invalid rows."""
    top_k = int(1 / min_fraction) + 1
    frequent_items = expr(
        f"approx_top_k(account_id, {top_k}, {max(top_k, FREQUENT_ITEM_COUNTERS)})"
    )
    return (
        _limit_sketch_partitions(log.filter(isnotnull("account_id")))
        .groupBy("log_partition")
        .agg(frequent_items.alias("frequent"), count("*").alias("partition_rows"))
        .select(
            "log_partition",
            inline("frequent").alias("account_id", "estimated_rows"),
            "partition_rows",
        )
        .filter(col("estimated_rows") >= min_fraction * col("partition_rows"))
    )


def thresholds_for_budgets(
    log: DataFrame, budgets_per_mille: Sequence[int] = BUDGETS_PER_MILLE
) -> DataFrame:
    """Estimate the amount rule's z-score threshold for each budget, given in alerts per thousand scored rows."""
    levels = [1 - budget / 1000 for budget in budgets_per_mille]
    summary = amount_zscores(log).agg(
        count("*").alias("scored_count"),
        percentile_approx(F.abs("z_score"), levels, TAIL_QUANTILE_ACCURACY).alias(
            "thresholds"
        ),
    )
    budgets = summary.select(
        "*",
        posexplode(lit(list(budgets_per_mille))).alias("position", "budget_per_mille"),
    )
    return budgets.select(
        "budget_per_mille",
        "scored_count",
        get("thresholds", "position").alias("z_threshold"),
    )
