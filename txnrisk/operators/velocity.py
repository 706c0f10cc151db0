"""Windowed transaction counts for the velocity rule.

Windows have no grace period: once an account has a transaction in a later window, its earlier windows close and any
rows that arrive for them are late. Lateness affects only the velocity rule.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from txnrisk.config import DEFAULT_RULES, VELOCITY, RuleSettings
from txnrisk.functions.times import (
    MINUTE_MS,
    SECOND_MS,
    millis_between,
    window_end,
    window_start,
)
from txnrisk.operators.columns import aggregate_to_rows
from txnrisk.operators.detection import raise_alerts
from txnrisk.operators.folds import Greatest, Sum
from txnrisk.operators.history import velocity_window, with_history
from txnrisk.operators.running import with_position, with_preceding
from txnrisk.operators.segments import Segments
from txnrisk.operators.validation import valid_transactions

GRACE_SECONDS = (0, 10, 60, 600, 3600, 86400)


def with_window_count(log: DataFrame, minutes: int) -> DataFrame:
    """Add `window_start` and `window_count` to each valid transaction. The count is null for late rows."""
    window = velocity_window(minutes)
    history = with_history(log, {"open_window": window})
    return history.withColumns(
        {"window_start": window.value, "window_count": window.count(col("open_window"))}
    )


def running_counts(
    log: DataFrame, minutes: int = DEFAULT_RULES.window_minutes
) -> DataFrame:
    """Return each valid transaction's running count within its account's window, or flag it as late."""
    return with_window_count(log, minutes).select(
        "seq",
        "transaction_id",
        "account_id",
        "window_start",
        isnull("window_count").alias("is_late"),
        col("window_count").alias("running_count"),
    )


def velocity_alerts(
    log: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """An alert for every transaction from the threshold on within a window; none is suppressed."""
    velocity_counts = with_window_count(log, settings.window_minutes)
    alerts = raise_alerts(
        velocity_counts, settings, [VELOCITY], keep=["window_start", "window_count"]
    )
    return alerts.withColumnRenamed("window_count", "txn_count")


def _with_lateness(log: DataFrame, minutes: int) -> DataFrame:
    """Add `late_by_ms`: the account's watermark minus the row's window end, or null for the account's first row."""
    history = with_history(log, {"clock": Greatest("ts")})
    return history.withColumn(
        "late_by_ms", millis_between(window_end("ts", minutes), "clock")
    )


def count_windows(df: DataFrame, minutes: int, **aggregations: Column) -> DataFrame:
    """Aggregate rows per account and window."""
    grouped = df.groupBy(
        "account_id", window_start("ts", minutes).alias("window_start")
    )
    totals = grouped.agg(*(expr.alias(name) for name, expr in aggregations.items()))
    return totals.select(
        "account_id",
        "window_start",
        window_end("window_start", minutes).alias("window_end"),
        *aggregations,
    )


def window_counts(
    log: DataFrame, minutes: int = DEFAULT_RULES.window_minutes
) -> DataFrame:
    """Return the on-time count, late count and last on-time transaction ID per account and window."""
    is_late = coalesce(col("late_by_ms") >= 0, lit(False))
    return count_windows(
        _with_lateness(log, minutes),
        minutes,
        txn_count=count_if(~is_late),
        late_count=count_if(is_late),
        last_transaction_id=max_by("transaction_id", when(~is_late, col("seq"))),
    )


def grace_report(
    log: DataFrame,
    minutes: int = DEFAULT_RULES.window_minutes,
    grace_seconds: Sequence[int] = GRACE_SECONDS,
) -> DataFrame:
    """Count the late rows the velocity rule would drop, and the accounts affected, for each grace period."""
    count_columns = {
        grace: f"dropped_{position}" for position, grace in enumerate(grace_seconds)
    }
    counts = (
        count_if(col("late_by_ms") >= grace * SECOND_MS).alias(name)
        for grace, name in count_columns.items()
    )
    account_counts = (
        _with_lateness(log, minutes)
        .groupBy("account_id")
        .agg(count("*").alias("txn_count"), *counts)
    )
    metric_rows = [
        {
            "grace_seconds": lit(grace).cast("long"),
            "dropped_rows": coalesce(F.sum(name), lit(0)),
            "dropped_accounts": count_if(col(name) > 0),
            "dropped_share": F.sum(name) / F.sum("txn_count"),
        }
        for grace, name in count_columns.items()
    ]
    return aggregate_to_rows(account_counts, metric_rows)


def partition_clock_counts(
    log: DataFrame, minutes: int, state: DataFrame | None = None
) -> DataFrame:
    """Return on-time transactions with `window_start` and a running `txn_count`, as a stream processor counts them.

    Windows are based on `record_ts` and the watermark is tracked per log partition, so one account can close the
    window of another in the same partition. The optional `state` holds prior state: rows with a log partition's
    `newest_window`, and rows with the `txn_count` per log partition, account and `window_start`.
    """
    start = window_start("record_ts", minutes).alias("window_start")
    transactions = valid_transactions(log).select(
        "seq", "transaction_id", "account_id", "ts", "log_partition", start
    )
    watermark_state, count_state = (
        state and state.filter(isnotnull(name))
        for name in ("newest_window", "txn_count")
    )
    row_count = log.count()
    partition_segments = Segments.plan(log, ["log_partition"], ["seq"], row_count)
    watermarked = with_preceding(
        transactions,
        partition_segments,
        {"newest_window": Greatest("window_start")},
        start=watermark_state,
    )
    on_time = watermarked.filter(
        greatest("newest_window", "window_start") == col("window_start")
    ).drop("newest_window")
    window_segments = Segments.plan(
        transactions,
        ["log_partition", "account_id", "window_start"],
        ["seq"],
        row_count,
    )
    return with_position(
        on_time, window_segments, "txn_count", start=count_state, costly_rows=True
    )


def partition_clock_alerts(
    log: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Return the velocity alerts a stream processor would raise, based on `partition_clock_counts`."""
    velocity_counts = partition_clock_counts(log, settings.window_minutes).drop("ts")
    return velocity_counts.filter(col("txn_count") >= settings.velocity_threshold)


def sliding_alerts(log: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Detect bursts in a sliding event-time window and flag those that tumbling windows miss.

    Each transaction emits a +1 delta for its account at its event time and a -1 delta one window length later.
    Unlike a sliding window frame, a running sum of the deltas has constant cost per row regardless of burst density.
    """
    time_ms = unix_millis("ts")
    increment = struct(time_ms.alias("at_ms"), lit(1).alias("step"), "transaction_id")
    expiry_ms = time_ms + settings.window_minutes * MINUTE_MS
    decrement = struct(
        expiry_ms.alias("at_ms"),
        lit(-1).alias("step"),
        lit(None).alias("transaction_id"),
    )

    def explode_deltas(df: DataFrame) -> DataFrame:
        return df.select("account_id", "seq", inline(array(increment, decrement)))

    segments = Segments.plan(
        explode_deltas(log), ["account_id"], ["at_ms", "step", "seq"], 2 * log.count()
    )
    bursts = (
        with_preceding(
            explode_deltas(valid_transactions(log)), segments, {"in_span": Sum("step")}
        )
        .withColumn("recent_count", coalesce("in_span", lit(0)) + 1)
        .filter(
            (col("step") > 0) & (col("recent_count") >= settings.velocity_threshold)
        )
    )
    tumbling_alerts = velocity_alerts(log, settings).select("seq", "reason")
    return bursts.join(tumbling_alerts, "seq", "left").select(
        "seq",
        "transaction_id",
        "account_id",
        timestamp_millis("at_ms").alias("ts"),
        "recent_count",
        isnull("reason").alias("missed_by_fixed_window"),
    )
