"""The fraud rules as applied by a stream processor that reads from and writes to broker topics.

Accounts are identified by the record key, regardless of the account ID in the payload. Velocity windows use record
time, with a watermark shared by all keys in a log partition. The other two rules use the latest profile for the key,
whether it was written by this processor or by an external producer.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, regexp_replace, stack, struct, when

from txnrisk.config import DEFAULT_RULES, VELOCITY, RuleSettings
from txnrisk.functions import moments
from txnrisk.operators import supplied
from txnrisk.operators.detection import raise_alerts
from txnrisk.operators.folds import Latest, Moments
from txnrisk.operators.history import SEGMENT_END_COLUMN
from txnrisk.operators.keyed import latest_by_key
from txnrisk.operators.profiles import profile_updates
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments
from txnrisk.operators.validation import valid_transactions
from txnrisk.operators.velocity import partition_clock_counts
from txnrisk.schemas import INT, LONG, STRING, TIMESTAMP, build_struct
from txnrisk.session import cached

# Three kinds of state share this schema: per account (`spending` and `profile`), per log partition
# (`newest_window`), and per account and log partition (the `txn_count` for a `window_start`).
STATE_KEYS = ["account_id", "log_partition"]
DETECTOR_STATE_SCHEMA = build_struct(
    account_id=STRING,
    log_partition=INT,
    spending=moments.MOMENTS_SCHEMA,
    profile=supplied.BASELINE_SCHEMA,
    newest_window=TIMESTAMP,
    window_start=TIMESTAMP,
    txn_count=LONG,
)


class DetectionResult(NamedTuple):
    """Alerts with their `record_key`, profile updates emitted by the processor, and updated state rows."""

    alerts: DataFrame
    profiles: DataFrame
    state: DataFrame


def state_keys(records: DataFrame) -> DataFrame:
    """Return the `STATE_KEYS` to look up in order to process the raw records."""
    key = col("record_key")
    partition = col("log_partition")
    null = lit(None)
    keys = stack(lit(3), key, null, null, partition, key, partition)
    return records.filter(key.isNotNull()).select(keys.alias(*STATE_KEYS))


def _restore_payload_account_id(alerts: DataFrame) -> DataFrame:
    return alerts.withColumnRenamed("account_id", "record_key").withColumnRenamed(
        "payload_account_id", "account_id"
    )


def score_records(
    log: DataFrame,
    changelog: DataFrame,
    settings: RuleSettings = DEFAULT_RULES,
    state: DataFrame | None = None,
    by_record_time: bool = False,
) -> DataFrame:
    """Run `supplied.score_with_history` on decoded topics. Alerts include `record_key` and the payload's account ID."""
    passthrough_columns = ["payload_account_id"]
    return _restore_payload_account_id(
        supplied.score_with_history(
            log, changelog, settings, state, by_record_time, passthrough_columns
        )
    )


def _profile_history(
    log: DataFrame, changelog: DataFrame, state: DataFrame, by_record_time: bool
) -> DataFrame:
    """Union payments and profile records, adding each row's update (`writes`) and prior `spending` and `profile`."""
    profile_fields = {
        "is_deleted": lit(False),
        "avg_amount": lit(None).cast("double"),
        "stddev": lit(None).cast("double"),
    }
    profile_fields |= {
        "last_city": col("city"),
        "last_country": col("country"),
        "last_transaction_ts": col("ts"),
    }
    payments = supplied.with_merge_order(
        valid_transactions(log).drop("currency", "merchant"), False, by_record_time
    )
    payments = (
        payments.withColumns(profile_fields)
        .withColumn("profile", struct(*supplied.BASELINE_SCHEMA.names))
        .drop(*profile_fields)
    )
    events = payments.unionByName(
        supplied.to_baselines(changelog, by_record_time), allowMissingColumns=True
    )
    events = events.withColumnRenamed("profile", "writes")
    folds = {"spending": Moments("amount"), "profile": Latest("writes")}
    segments = Segments.plan(events, ["account_id"], supplied.MERGED_ORDER)
    return with_preceding(
        events, segments, folds, start=state, last_marker=SEGMENT_END_COLUMN
    )


def _profile_alerts(payments: DataFrame, settings: RuleSettings) -> DataFrame:
    """Score payments against the prior profile. Payment-derived profiles lack statistics, so use prior `spending`."""
    profile = col("profile")
    spending = col("spending")
    derived_profile = profile.withField("avg_amount", spending["mean"]).withField(
        "stddev", moments.stddev(spending)
    )
    enriched = payments.withColumn(
        "profile", when(profile["is_record"], profile).otherwise(derived_profile)
    )
    return _restore_payload_account_id(
        supplied.alerts_against_profile(enriched, settings, keep=["payload_account_id"])
    )


def _next_state(history: DataFrame, velocity_counts: DataFrame) -> DataFrame:
    spending = when(col("is_record"), col("spending")).otherwise(
        Moments("amount").after(col("spending"))
    )
    segment_ends = history.filter(SEGMENT_END_COLUMN).select(
        "account_id", spending.alias("spending"), "writes"
    )
    windows = velocity_counts.select(*STATE_KEYS, "seq", "window_start", "txn_count")
    states = (
        latest_by_key(segment_ends, ["account_id"], "writes").withColumnRenamed(
            "writes", "profile"
        ),
        velocity_counts.groupBy("log_partition").agg(
            F.max("window_start").alias("newest_window")
        ),
        latest_by_key(windows, STATE_KEYS),
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), states)


@contextmanager
def detect_records(
    log: DataFrame,
    changelog: DataFrame,
    settings: RuleSettings,
    state: DataFrame,
    by_record_time: bool = False,
) -> Iterator[DetectionResult]:
    """Apply all three rules to decoded topics, resuming from a `state` that matches `DETECTOR_STATE_SCHEMA`.

    Each payment is scored and then emits a profile computed from all payments for its key. External updates and
    deletes replace the profile used to score the next payment, but never modify that payment history. The results
    share intermediate DataFrames that stay cached until the context exits.
    """
    account_state = state.filter(isnull("log_partition"))
    with (
        cached(
            _profile_history(log, changelog, account_state, by_record_time)
        ) as history,
        cached(
            partition_clock_counts(log, settings.window_minutes, state)
        ) as velocity_counts,
    ):
        payments = history.filter(~col("is_record"))
        velocity_alerts = raise_alerts(
            velocity_counts.withColumnRenamed("txn_count", "window_count"),
            settings,
            [VELOCITY],
        )
        alerts = _profile_alerts(payments, settings).unionByName(
            velocity_alerts.withColumn("record_key", col("account_id"))
        )
        alert_uuid = regexp_replace(
            "alert_id", "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
        )
        yield DetectionResult(
            alerts.withColumn("alert_id", alert_uuid),
            profile_updates(payments),
            _next_state(history, velocity_counts),
        )
