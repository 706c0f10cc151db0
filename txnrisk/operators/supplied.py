"""Transaction scoring and data quality checks for profiles supplied by an external changelog.

Supplied profiles are read-only lookups: transactions never update them, and a transaction without a profile raises
no alerts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    unix_millis,
    when,
)

from txnrisk.config import AMOUNT_ANOMALY, DEFAULT_RULES, IMPOSSIBLE_GEO, RuleSettings
from txnrisk.functions import rules
from txnrisk.operators.detection import raise_alerts
from txnrisk.operators.folds import Latest, PreviousRow
from txnrisk.operators.history import segment_by_arrival
from txnrisk.operators.keyed import latest_by_key
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.validation import valid_transactions
from txnrisk.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    SEQUENCED_PROFILE,
    STRING,
    TIMESTAMP,
    build_struct,
)

# Sort order for merged transactions and changelog records. On a tie the transaction sorts first, so it does not see
# the record.
MERGED_ORDER = ["clock", "is_record", "seq"]

# A changelog record's sort columns, followed by the fields that the rules read.
BASELINE_SCHEMA = build_struct(
    clock=LONG,
    is_record=BOOLEAN,
    seq=LONG,
    is_deleted=BOOLEAN,
    avg_amount=DOUBLE,
    stddev=DOUBLE,
    last_city=STRING,
    last_country=STRING,
    last_transaction_ts=TIMESTAMP,
)

# Relative tolerance for consistency checks between a profile's statistics.
STATS_TOLERANCE = 1e-6


def current_profiles(changelog: DataFrame) -> DataFrame:
    """Return the latest record per account, dropping accounts whose latest record is a tombstone."""
    return (
        latest_by_key(changelog, ["account_id"])
        .filter(~col("is_deleted"))
        .select(SEQUENCED_PROFILE.names)
    )


def with_merge_order(
    log: DataFrame, is_record: bool | Column, by_record_time: bool = False
) -> DataFrame:
    """Add the `MERGED_ORDER` columns. The shared `clock` is `seq`, or the record timestamp if `by_record_time`."""
    clock = unix_millis("record_ts") if by_record_time else col("seq")
    return log.withColumns({"clock": clock, "is_record": lit(is_record)})


def segment_merged_logs(
    merged_logs: DataFrame, row_count: int | None = None
) -> Segments:
    """Plan per-account segments in `MERGED_ORDER` for the union of transactions and changelog records.

    `merged_logs` must have the columns added by `with_merge_order`.
    """
    return Segments.plan(merged_logs, ["account_id"], MERGED_ORDER, row_count)


def to_baselines(changelog: DataFrame, by_record_time: bool = False) -> DataFrame:
    """Project the changelog to `account_id`, the `MERGED_ORDER` columns and a `profile` struct (`BASELINE_SCHEMA`)."""
    records = with_merge_order(changelog, True, by_record_time)
    return records.select(
        "account_id", *MERGED_ORDER, struct(*BASELINE_SCHEMA.names).alias("profile")
    )


def latest_baselines(changelog: DataFrame, by_record_time: bool = False) -> DataFrame:
    """Return the latest `profile` for each `account_id` in the changelog, including tombstones."""
    return (
        to_baselines(changelog, by_record_time)
        .groupBy("account_id")
        .agg(F.max("profile").alias("profile"))
    )


def snapshot_baselines(profiles: DataFrame) -> DataFrame:
    """Convert a `current_profiles` snapshot to `account_id` and `profile` columns."""
    return to_baselines(profiles.withColumn("is_deleted", lit(False))).select(
        "account_id", "profile"
    )


def score_with_baselines(
    log: DataFrame,
    baselines: DataFrame,
    settings: RuleSettings,
    row_count: int | None = None,
) -> DataFrame:
    """Generate amount and travel alerts against `baselines`, which holds one `profile` per account."""
    return alerts_against_profile(
        skew_join(
            valid_transactions(log), baselines, segment_by_arrival(log, row_count)
        ),
        settings,
    )


def score_with_snapshot(
    log: DataFrame, profiles: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Generate amount and travel alerts against a `current_profiles` snapshot."""
    return score_with_baselines(log, snapshot_baselines(profiles), settings)


def score_with_history(
    log: DataFrame,
    changelog: DataFrame,
    settings: RuleSettings = DEFAULT_RULES,
    state: DataFrame | None = None,
    by_record_time: bool = False,
    keep: Sequence[str] = (),
    segments: Segments | None = None,
) -> DataFrame:
    """Generate amount and travel alerts against the profile version (`profile_seq`) as of each transaction's arrival.

    This as-of join merges both logs into one sequence per account and forward-fills the latest profile. `state`
    may hold the `latest_baselines` from before the start of both logs. Set `by_record_time` if the logs have
    independent sequence numbers, such as broker offsets. Log columns listed in `keep` are passed through. Both logs
    are counted and sampled for hot accounts, unless `segments` provides a plan from `segment_merged_logs`.
    """
    txn_log = with_merge_order(log, False, by_record_time)
    baselines = to_baselines(changelog, by_record_time)
    segments = segments or segment_merged_logs(
        txn_log.unionByName(baselines, allowMissingColumns=True)
    )
    merged = valid_transactions(txn_log).unionByName(
        baselines, allowMissingColumns=True
    )
    forward_filled = with_preceding(
        merged, segments, {"profile": Latest("profile")}, start=state
    )
    transactions = forward_filled.filter(~col("is_record")).withColumn(
        "profile_seq", col("profile.seq")
    )
    return alerts_against_profile(transactions, settings, keep=["profile_seq", *keep])


def alerts_against_profile(
    transactions: DataFrame, settings: RuleSettings, keep: Sequence[str] = ()
) -> DataFrame:
    """Generate amount and travel alerts for transactions enriched with a `profile` struct (`BASELINE_SCHEMA`)."""
    profile = col("profile")
    mean = profile["avg_amount"]
    stddev = profile["stddev"]
    z_score = rules.z_score(col("amount"), mean, stddev)
    travel_minutes = rules.travel_minutes(
        profile["last_country"], profile["last_transaction_ts"]
    )
    scored = transactions.filter(~profile["is_deleted"]).withColumns(
        {
            "z_score": when(rules.is_finite(mean) & rules.is_finite(stddev), z_score),
            "travel_minutes": when(profile["last_city"].isNotNull(), travel_minutes),
        }
    )
    return raise_alerts(scored, settings, [AMOUNT_ANOMALY, IMPOSSIBLE_GEO], keep)


def audit_changelog(changelog: DataFrame) -> DataFrame:
    """Count updates per account with a missing location, a decreased `txn_count` (lost state) or inconsistent stats."""
    count = col("txn_count")
    previous = col("previous")

    def is_close(column: str, expected: Column) -> Column:
        actual = _finite_or_null(column)
        return F.abs(actual - expected) <= STATS_TOLERANCE * greatest(
            lit(1.0), F.abs(actual)
        )

    stddev = _finite_or_null("stddev")
    is_consistent = (
        (count >= 1)
        & is_close("total_amount", _finite_or_null("avg_amount") * count)
        & is_close("sum_squared_diff", stddev * stddev * count)
    )
    is_update = ~col("is_deleted")
    is_missing_location = (
        isnull("last_city") | isnull("last_country") | isnull("last_transaction_ts")
    )
    folds = {"previous": PreviousRow("is_deleted", "txn_count")}
    return (
        with_preceding(changelog, segment_by_arrival(changelog), folds)
        .groupBy("account_id")
        .agg(
            count_if(is_update).alias("updates"),
            count_if("is_deleted").alias("deletes"),
            count_if(is_update & is_missing_location).alias("without_place"),
            count_if(
                is_update & ~previous["is_deleted"] & (count < previous["txn_count"])
            ).alias("count_drops"),
            count_if(is_update & ~is_consistent.eqNullSafe(True)).alias("inconsistent"),
        )
    )


def profile_drift(log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Measure the drift of each account's observed mean amount from its profile mean, in profile standard deviations."""
    observed = (
        valid_transactions(log)
        .groupBy("account_id")
        .agg(F.count("*").alias("txn_count"), avg("amount").alias("observed_avg"))
    )
    supplied = profiles.select(
        "account_id",
        "seq",
        _finite_or_null("avg_amount").alias("profile_avg"),
        _finite_or_null("stddev").alias("profile_stddev"),
    )
    status = (
        when(isnull("seq"), "no_profile")
        .when(isnull("txn_count"), "no_transactions")
        .otherwise("both")
    )
    stddev = col("profile_stddev")
    return observed.join(supplied, "account_id", "full").select(
        "account_id",
        status.alias("status"),
        coalesce("txn_count", lit(0)).alias("txn_count"),
        "observed_avg",
        "profile_avg",
        "profile_stddev",
        when(stddev > 0, (col("observed_avg") - col("profile_avg")) / stddev).alias(
            "drift"
        ),
    )


def _finite_or_null(name: str) -> Column:
    return when(rules.is_finite(col(name)), col(name))
