"""Enrich alerts with transaction details using a stream-stream join."""

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
)
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.deployment import Deployment
from txnrisk.functions.times import DAY_MS, MINUTE_MS, period_start_ms
from txnrisk.operators.validation import valid_transactions
from txnrisk.schemas import DOUBLE, LONG, STRING, build_struct
from txnrisk.session import cached, get_shuffle_partitions
from txnrisk.sources.outputs import AppendOnlyLog
from txnrisk.streaming.batches import (
    force_state_commit,
    for_each_batch,
    configure_state_store,
)
from txnrisk.streaming.pruning import (
    ALERT,
    JOIN_KEYS,
    PAYMENT,
    SETTLED,
    of_role,
    pruned,
)

MATCH_WINDOW_MINUTES = 60
MAX_OUT_OF_ORDER_MINUTES = 1

# Hot transaction IDs are spread by time bucketing and salting. Each bucket (`period`) spans this many match windows.
SPANS_PER_PERIOD = 8

# The watermark starts at the Unix epoch and drops rows at or before it, so the join shifts event times forward.
CLOCK_SHIFT_MS = 2000 * 365 * DAY_MS

ENRICHED_ALERT = build_struct(
    alert_seq=LONG,
    txn_seq=LONG,
    alert_id=STRING,
    transaction_id=STRING,
    reason=STRING,
    amount=DOUBLE,
    merchant=STRING,
    country=STRING,
)


def get_enriched_alert_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the output log of `build_alert_enricher`."""
    return AppendOnlyLog(
        deployment.spark, deployment.path("enriched_alerts"), ENRICHED_ALERT
    )


def get_salt_count(deployment: Deployment) -> int:
    """Return the salt count, fixed by the first run's shuffle partition count because salts are part of the join state.

    More salts reduce skew but replicate each alert more often. About twice the square root of the partition count
    minimizes the largest task, assuming one ID has a third of the transactions and one in twelve triggers an alert.
    """
    num_partitions = get_shuffle_partitions(deployment.spark)
    return deployment.first_value(
        "enricher.salts", min(num_partitions, math.ceil(2 * math.sqrt(num_partitions)))
    )


def _add_join_keys(
    alerts: DataFrame, transactions: DataFrame, match_minutes: int
) -> tuple[DataFrame, DataFrame]:
    """Add `time_ms` and `period` to both inputs, replicating each transaction to every period its alerts may be in."""
    period_ms = SPANS_PER_PERIOD * max(match_minutes, 1) * MINUTE_MS
    time_ms = unix_millis("record_ts") + CLOCK_SHIFT_MS
    period, last_period = (
        period_start_ms(timestamp_millis(time_ms + offset_ms), period_ms)
        for offset_ms in (0, match_minutes * MINUTE_MS)
    )
    keyed_alerts_df = alerts.select(
        col("seq").alias("alert_seq"),
        "alert_id",
        "transaction_id",
        "reason",
        time_ms.alias("time_ms"),
        period.alias("period"),
    )
    keyed_transactions_df = valid_transactions(transactions).select(
        col("seq").alias("txn_seq"),
        "transaction_id",
        "amount",
        "merchant",
        "country",
        time_ms.alias("time_ms"),
        explode(array_distinct(array(period, last_period))).alias("period"),
    )
    return keyed_alerts_df, keyed_transactions_df


def _prune_join_inputs(
    alerts: DataFrame,
    transactions: DataFrame,
    match_minutes: int,
    out_of_order_minutes: int,
) -> list[DataFrame]:
    """Return the alerts and transactions that need the stateful join, and the alerts resolved within their micro-batch.

    Spark's join writes every row to state before the watermark can evict it, even though only rows near the
    boundaries of a long micro-batch can match rows in another batch.
    """
    join_inputs = alerts.withColumn("role", lit(ALERT)), transactions.withColumn(
        "role", lit(PAYMENT)
    )
    combined_df = (
        join_inputs[0]
        .unionByName(join_inputs[1], allowMissingColumns=True)
        .repartition(*JOIN_KEYS)
    )
    prune_partition = partial(
        pruned,
        span_ms=match_minutes * MINUTE_MS,
        disorder_ms=out_of_order_minutes * MINUTE_MS,
    )
    pruned_df = combined_df.mapInArrow(prune_partition, combined_df.schema).repartition(
        "alert_seq", "txn_seq"
    )
    # All three outputs reuse this shuffle. A `where` would be pushed below it, making each output repeat the pruning.
    return [
        pruned_df.mapInArrow(partial(of_role, role=role), pruned_df.schema)
        for role in (ALERT, PAYMENT, SETTLED)
    ]


def _join_with_salt(
    alerts: DataFrame,
    transactions: DataFrame,
    num_salts: int,
    match_minutes: int,
    watermark_delay: str,
) -> DataFrame:
    """Left join alerts to transactions, replicating each alert across all salts and giving each transaction one."""
    match_interval = expr(f"INTERVAL {match_minutes} MINUTES")
    paid_at = col("paid_at")
    event_time = timestamp_millis("time_ms")
    transactions = (
        transactions.withColumnsRenamed(
            {"transaction_id": "paid_id", "period": "paid_period"}
        )
        .select(
            "txn_seq",
            "paid_id",
            "amount",
            "merchant",
            "country",
            event_time.alias("paid_at"),
            "paid_period",
        )
        .withColumn("paid_salt", pmod(F.hash("txn_seq"), lit(num_salts)))
        .withWatermark("paid_at", watermark_delay)
    )
    alerts = (
        alerts.select(
            "alert_seq",
            "alert_id",
            "transaction_id",
            "reason",
            event_time.alias("alerted_at"),
            "period",
        )
        .withColumn("salt", explode(lit(list(range(num_salts)))))
        .withWatermark("alerted_at", watermark_delay)
    )
    join_condition = (
        (col("transaction_id") == col("paid_id"))
        & (col("period") == col("paid_period"))
        & (col("salt") == col("paid_salt"))
        & col("alerted_at").between(paid_at, paid_at + match_interval)
    )
    return alerts.join(transactions, join_condition, "left").select(
        ENRICHED_ALERT.names
    )


def merge_salted_matches(joined_df: DataFrame, num_salts: int) -> DataFrame:
    """Return all matched rows, plus one row for each alert that had no match under any salt."""
    miss_counts_df = (
        joined_df.filter(isnull("txn_seq"))
        .groupBy("alert_seq", "alert_id", "transaction_id", "reason")
        .count()
    )
    unmatched_df = miss_counts_df.filter(col("count") == num_salts).drop("count")
    return joined_df.filter(isnotnull("txn_seq")).unionByName(
        unmatched_df, allowMissingColumns=True
    )


def build_alert_enricher(
    alerts: DataFrame,
    transactions: DataFrame,
    deployment: Deployment,
    match_minutes: int = MATCH_WINDOW_MINUTES,
    out_of_order_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
) -> DataStreamWriter:
    """Append each alert joined to every valid record of its transaction from the preceding `match_minutes`.

    Both streams must be ordered by `record_ts` to within `out_of_order_minutes`. Rows resolved within a micro-batch
    never enter the state. Watermarks evict the rest once they can no longer match, and all salted copies of an
    unmatched alert are emitted in the same batch, with null transaction details.
    """
    configure_state_store(deployment.spark)
    num_salts = get_salt_count(deployment)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            force_state_commit(batch_df)
            resolved_df, joined_df = (
                batch_df.filter(condition).drop("is_settled")
                for condition in ("is_settled", "NOT is_settled")
            )
            get_enriched_alert_log(deployment).append(
                merge_salted_matches(joined_df, num_salts).unionByName(resolved_df),
                label,
            )

    *join_inputs, resolved_df = _prune_join_inputs(
        *_add_join_keys(alerts, transactions, match_minutes),
        match_minutes,
        out_of_order_minutes,
    )
    joined_df = _join_with_salt(
        *join_inputs, num_salts, match_minutes, f"{out_of_order_minutes} minutes"
    ).withColumn("is_settled", lit(False))
    combined_df = joined_df.unionByName(
        resolved_df.select(*ENRICHED_ALERT.names, lit(True).alias("is_settled"))
    )
    return for_each_batch(combined_df, deployment.progress("enricher"), process_batch)


def flush_pending_alerts(
    deployment: Deployment,
    alert_log: DataFrame,
    transaction_log: DataFrame,
    match_minutes: int = MATCH_WINDOW_MINUTES,
) -> None:
    """Append the alerts still pending after both streams end permanently, as the watermark will no longer advance.

    They are joined to the stored `transaction_log` so that late alerts are not wrongly reported as unmatched.
    """
    enriched_log = get_enriched_alert_log(deployment)
    num_salts = get_salt_count(deployment)
    pending_df = alert_log.join(
        enriched_log.read().select(col("alert_seq").alias("seq")).distinct(),
        "seq",
        "left_anti",
    )
    time_ms = unix_millis("record_ts")
    with cached(pending_df):
        start_ms, end_ms = pending_df.agg(
            F.min(time_ms) - match_minutes * MINUTE_MS, F.max(time_ms)
        ).first()
        join_inputs = _add_join_keys(
            pending_df,
            transaction_log.filter(time_ms.between(start_ms, end_ms)),
            match_minutes,
        )
        with cached(
            _join_with_salt(*join_inputs, num_salts, match_minutes, "0 minutes")
        ) as joined_df:
            enriched_log.append(merge_salted_matches(joined_df, num_salts), "end")
