"""Reduce the alert join's state by pruning rows that can only match within their own micro-batch."""

from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
import pyarrow.compute as pc

JOIN_KEYS = ["transaction_id", "period"]
TRANSACTION_DETAIL_COLUMNS = ["txn_seq", "amount", "merchant", "country"]

# Values of the `role` column: either side of the join, or an alert that is already resolved and needs no state.
ALERT, PAYMENT, SETTLED = range(3)

# Buffer limit per task. Larger partitions are passed to the join unpruned, which gives the same result.
MAX_HELD_BYTES = 256 << 20
_FIXED_ROW_BYTES = 64


def pruned(
    batches: Iterator[pa.RecordBatch], span_ms: int, disorder_ms: int
) -> Iterator[pa.RecordBatch]:
    """Resolve alerts and drop unneeded transactions in one partition of a micro-batch partitioned by `JOIN_KEYS`.

    Both streams are ordered to within `disorder_ms`, so the partition's earliest and latest timestamps bound a range
    that no other micro-batch overlaps. A row is eligible for pruning only if all its possible matches are in that
    range. Eligible alerts are resolved unless their transaction is duplicated; the salted join handles those pairs.
    Eligible transactions are dropped unless an unresolved alert references their ID.
    """
    buffered_batches, buffered_bytes = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        buffered_bytes += _estimate_batch_bytes(batch)
        if buffered_bytes > MAX_HELD_BYTES:
            yield from chain(buffered_batches, batches)
            return
    if buffered_batches:
        yield from _prune(
            pa.Table.from_batches(buffered_batches), span_ms, disorder_ms
        ).to_batches()


def of_role(batches: Iterator[pa.RecordBatch], role: int) -> Iterator[pa.RecordBatch]:
    """Filter each batch to rows with the given role."""
    return (batch.filter(pc.equal(batch["role"], role)) for batch in batches)


def _estimate_batch_bytes(batch: pa.RecordBatch) -> int:
    """Estimate a batch's size. Unlike `nbytes`, the total is independent of batching, so retries are deterministic."""
    column_lengths = (
        pc.binary_length(column)
        for column in batch.columns
        if not pa.types.is_primitive(column.type)
    )
    return _FIXED_ROW_BYTES * len(batch) + sum(
        pc.sum(lengths, min_count=0).as_py() for lengths in column_lengths
    )


def _prune(rows: pa.Table, span_ms: int, disorder_ms: int) -> pa.Table:
    time_ms = pc.field("time_ms")
    transaction_id = pc.field("transaction_id")
    is_alert = pc.field("role") == ALERT
    timestamps = rows.select(["role", "time_ms"])
    time_ranges = [
        pc.min_max(timestamps.filter(condition)["time_ms"]).as_py()
        for condition in (is_alert, ~is_alert)
    ]
    if any(bounds["min"] is None for bounds in time_ranges):
        return rows
    start_ms = max(bounds["min"] for bounds in time_ranges) + disorder_ms
    end_ms = min(bounds["max"] for bounds in time_ranges) - disorder_ms

    alerts = rows.filter(is_alert)
    alerted_transactions = rows.filter(
        ~is_alert & transaction_id.isin(alerts["transaction_id"].unique())
    )
    key_counts = alerted_transactions.group_by(JOIN_KEYS, use_threads=False).aggregate(
        [([], "count_all")]
    )
    has_duplicates = transaction_id.isin(
        key_counts.filter(pc.field("count_all") > 1)["transaction_id"].unique()
    )
    is_resolvable = (
        time_ms.is_valid()
        & (time_ms > start_ms + span_ms)
        & (time_ms < end_ms)
        & ~has_duplicates
    )
    resolved_alerts = _resolve_alerts_in_batch(
        alerts.filter(is_resolvable), alerted_transactions, span_ms
    )

    pending_alerts = alerts.filter(~is_resolvable)
    needs_join = (
        transaction_id.isin(pending_alerts["transaction_id"].unique())
        | (time_ms <= start_ms)
        | (time_ms >= end_ms - span_ms)
    )
    return pa.concat_tables(
        [pending_alerts, rows.filter(~is_alert & needs_join), resolved_alerts]
    )


def _resolve_alerts_in_batch(
    alerts: pa.Table, transactions: pa.Table, span_ms: int
) -> pa.Table:
    """Enrich alerts with transactions from the preceding `span_ms`. Assumes at most one transaction per alert key."""
    details = transactions.select(
        [*JOIN_KEYS, *TRANSACTION_DETAIL_COLUMNS, "time_ms"]
    ).rename_columns({"time_ms": "paid_ms"})
    joined = alerts.drop_columns(TRANSACTION_DETAIL_COLUMNS).join(
        details, JOIN_KEYS, join_type="left outer", use_threads=False
    )
    delay_ms = pc.subtract(joined["time_ms"], joined["paid_ms"])
    is_match = pc.and_(pc.greater_equal(delay_ms, 0), pc.less_equal(delay_ms, span_ms))
    columns = {name: joined[name] for name in alerts.column_names}
    columns |= {
        name: pc.if_else(is_match, joined[name], None)
        for name in TRANSACTION_DETAIL_COLUMNS
    }
    return pa.table(columns | {"role": pa.repeat(SETTLED, len(joined))}).cast(
        alerts.schema
    )
