"""Alert throttling: emit at most one alert per cooldown period for each account and reason.

Each emitted record determines the next, a sequential dependency that window functions cannot express. However, only
candidates can be emitted: records detected later than all earlier arrivals for their key. Candidates are found in
parallel, and a non-skewed key needs just one built-in fold over their sorted timestamps. A hot key's timestamps
would not fit in one array, but there is at most one candidate per millisecond regardless of skew. Its timestamps
are therefore grouped into one row per cooldown-length period and processed with one binary search per period.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    bool_or,
    col,
    collect_list,
    explode,
    isnotnull,
    isnull,
    lag,
    lit,
    sort_array,
    timestamp_millis,
    try_element_at,
    unix_millis,
    when,
)

from txnrisk.functions.times import MINUTE_MS, period_start_ms
from txnrisk.operators.folds import Greatest, Sum
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments
from txnrisk.schemas import LONG, STRING, TIMESTAMP, build_struct
from txnrisk.session import checkpointed
from txnrisk.sources.tables import create_empty_dataframe

COOLDOWN_MINUTES = 30
COOLDOWN_KEYS = ["account_id", "reason"]

# Each key's records are numbered from 0, whether emitted or suppressed. The state holds the next record's `position`,
# the latest detection time, and the position and time of the last emitted record.
COOLDOWN_STATE_SCHEMA = build_struct(
    account_id=STRING,
    reason=STRING,
    position=LONG,
    latest_at=TIMESTAMP,
    passed_position=LONG,
    passed_at=TIMESTAMP,
)
NOTIFICATION_SCHEMA = build_struct(
    seq=LONG,
    alert_id=STRING,
    account_id=STRING,
    reason=STRING,
    detected_at=TIMESTAMP,
    suppressed_before=LONG,
)


def throttle(
    alerts: DataFrame,
    state: DataFrame | None = None,
    cooldown_minutes: int = COOLDOWN_MINUTES,
) -> tuple[DataFrame, DataFrame]:
    """Throttle alerts that arrived after `state`, returning notifications and the updated state for their keys.

    A record is emitted if it is the first for its key, or was detected at least one full cooldown after the last
    emitted record. Suppressed records do not extend the cooldown. The results follow `NOTIFICATION_SCHEMA` and
    `COOLDOWN_STATE_SCHEMA`, respectively.
    """
    if cooldown_minutes < 1:
        raise ValueError("the pause must last at least a minute")
    state = (
        create_empty_dataframe(alerts.sparkSession, COOLDOWN_STATE_SCHEMA)
        if state is None
        else state
    )
    records = alerts.select(*COOLDOWN_KEYS, "seq", "alert_id", "detected_at")
    segments = Segments.plan(records, COOLDOWN_KEYS, ["seq"])
    cooldown_ms = cooldown_minutes * MINUTE_MS
    candidates = checkpointed(_find_candidates(records, segments, state))
    if segments.cuts:
        is_split = segments.is_split()
        emit_times = _apply_cooldown(candidates.where(~is_split), cooldown_ms).union(
            _apply_cooldown_to_hot_keys(candidates.where(is_split), cooldown_ms)
        )
    else:
        emit_times = _apply_cooldown(candidates, cooldown_ms)
    emitted = checkpointed(
        candidates.join(emit_times, [*COOLDOWN_KEYS, "detected_at"], "left_semi")
    )

    previous_position = lag("position", default=-1).over(
        Window.partitionBy(*COOLDOWN_KEYS).orderBy("position")
    )
    emitted_with_counts = emitted.withColumn(
        "suppressed_before", col("position") - previous_position - 1
    )
    notifications = emitted_with_counts.where(isnotnull("seq")).select(
        NOTIFICATION_SCHEMA.names
    )
    return notifications, _next_state(state, records, emitted)


def _find_candidates(
    records: DataFrame, segments: Segments, state: DataFrame
) -> DataFrame:
    """Return candidates with their `position`, plus each key's last emitted record as a seed row with a null `seq`."""
    folds = {"position": Sum(lit(1)), "latest_at": Greatest("detected_at")}
    numbered = with_preceding(records, segments, folds, start=state)
    is_candidate = isnull("latest_at") | (col("detected_at") > col("latest_at"))
    new_candidates = (
        numbered.where(is_candidate).fillna({"position": 0}).drop("latest_at")
    )
    last_emitted = state.selectExpr(
        *COOLDOWN_KEYS, "passed_position AS position", "passed_at AS detected_at"
    )
    return new_candidates.unionByName(last_emitted, allowMissingColumns=True)


def _apply_cooldown(candidates: DataFrame, cooldown_ms: int) -> DataFrame:
    """Return the keys and timestamps to emit: each key's first candidate, then the first after each cooldown."""

    def append_if_due(acc: Column, ts_ms: Column) -> Column:
        in_cooldown = ts_ms < try_element_at(acc, lit(-1)) + cooldown_ms
        return when(in_cooldown, acc).otherwise(array_append(acc, ts_ms))

    timestamps = sort_array(collect_list(unix_millis("detected_at")))
    grouped = candidates.groupBy(*COOLDOWN_KEYS).agg(
        aggregate(timestamps, array().cast("array<long>"), append_if_due).alias(
            "passed"
        )
    )
    emitted = grouped.select(*COOLDOWN_KEYS, explode("passed").alias("at_ms"))
    return emitted.select(
        *COOLDOWN_KEYS, timestamp_millis("at_ms").alias("detected_at")
    )


def _apply_cooldown_to_hot_keys(candidates: DataFrame, cooldown_ms: int) -> DataFrame:
    """Apply the `_apply_cooldown` logic to the few hot keys with too many timestamps to collect into one array."""

    def throttle_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key, cooldown_end_ms = None, 0
        for batch in batches:
            emitted = []
            for *key, _, timestamps in batch.itertuples(index=False):
                next_index = (
                    timestamps.searchsorted(cooldown_end_ms)
                    if key == current_key
                    else 0
                )
                if next_index < len(timestamps):
                    emitted.append((*key, timestamps[next_index]))
                    current_key = key
                    cooldown_end_ms = timestamps[next_index] + cooldown_ms
            yield pd.DataFrame(emitted, columns=[*COOLDOWN_KEYS, "at_ms"])

    return (
        candidates.groupBy(
            *COOLDOWN_KEYS, period_start_ms("detected_at", cooldown_ms).alias("period")
        )
        .agg(sort_array(collect_list(unix_millis("detected_at"))).alias("times"))
        .repartition(*COOLDOWN_KEYS)
        .sortWithinPartitions(*COOLDOWN_KEYS, "period")
        .mapInPandas(
            throttle_partition,
            build_struct(account_id=STRING, reason=STRING, at_ms=LONG),
        )
        .select(*COOLDOWN_KEYS, timestamp_millis("at_ms").alias("detected_at"))
    )


def _next_state(state: DataFrame, records: DataFrame, emitted: DataFrame) -> DataFrame:
    arrivals = records.selectExpr(
        *COOLDOWN_KEYS,
        "1 AS position",
        "detected_at AS latest_at",
        "true AS is_touched"
    )
    emissions = emitted.selectExpr(
        *COOLDOWN_KEYS, "position AS passed_position", "detected_at AS passed_at"
    )
    max_exprs = (
        F.max(name).alias(name)
        for name in ("latest_at", "passed_position", "passed_at")
    )
    return (
        state.unionByName(arrivals, allowMissingColumns=True)
        .unionByName(emissions, allowMissingColumns=True)
        .groupBy(*COOLDOWN_KEYS)
        .agg(
            F.sum("position").alias("position"),
            *max_exprs,
            bool_or("is_touched").alias("is_touched")
        )
        .where("is_touched")
        .drop("is_touched")
    )
