"""Feature engineering for transactions. Features use only the current row and its account's preceding rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    exp,
    expr,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
)

from txnrisk.functions.moments import MOMENTS_SCHEMA
from txnrisk.functions.times import SECOND_MS, millis_between, utc_hour
from txnrisk.operators.columns import with_computed
from txnrisk.operators.detection import with_signals
from txnrisk.operators.folds import Fold, Greatest, Moments, PreviousRow
from txnrisk.operators.history import (
    ACCOUNT_STATE_SCHEMA,
    account_folds,
    segment_by_arrival,
)
from txnrisk.operators.running import with_preceding
from txnrisk.operators.validation import deduplicate_transactions
from txnrisk.schemas import LONG, STRING, TIMESTAMP, get_field_types, build_struct

# Saved models depend on these values, so they are independent of the rule settings.
BURST_MINUTES = 2
TRAVEL_MINUTES = 60

# Model inputs, as SQL expressions over the raw features. Each is finite, and nulls are imputed with 0.
FEATURES = {
    "amount_size": "log1p(abs(amount))",
    "amount_above_usual": "greatest(ln(times_usual_amount), 0)",
    "amount_below_usual": "greatest(-ln(times_usual_amount), 0)",
    "amount_z_score": "log1p(least(coalesce(abs(z_score), 0), 100))",
    "faster_than_usual": "greatest(log1p(usual_gap_seconds) - log1p(seconds_since_previous), 0)",
    "burst_length": "ln(window_count)",
    "same_merchant_again": "is_same_merchant",
    "away_from_home": "is_abroad",
    "country_changed": "travel_minutes IS NOT NULL",
    "impossible_travel": f"travel_minutes < {TRAVEL_MINUTES}",
    "time_of_day_sine": "sin(2 * pi() * utc_hour / 24)",
    "time_of_day_cosine": "cos(2 * pi() * utc_hour / 24)",
    "thin_history": "1 / (1 + prior_count)",
}

BEHAVIOUR_STATE_SCHEMA = build_struct(
    **{
        **get_field_types(ACCOUNT_STATE_SCHEMA),
        "previous": build_struct(
            seq=LONG, ts=TIMESTAMP, country=STRING, merchant=STRING
        ),
        "log_spending": MOMENTS_SCHEMA,
        "clock": TIMESTAMP,
        "opening": build_struct(seniority=LONG, ts=TIMESTAMP, country=STRING),
    }
)


def _log_amount() -> Column:
    return log1p(F.abs("amount"))


def behaviour_folds() -> dict[str, Fold]:
    """Return the folds that populate `BEHAVIOUR_STATE_SCHEMA`.

    They extend the rule folds with log-scale spending moments, the latest timestamp and the account's first row.
    """
    return {
        **account_folds(BURST_MINUTES),
        "previous": PreviousRow("ts", "country", "merchant"),
        "log_spending": Moments(_log_amount()),
        "clock": Greatest("ts"),
        "opening": Greatest(
            struct(bitwise_not("seq").alias("seniority"), "ts", "country")
        ),
    }


def with_raw_features(history: DataFrame) -> DataFrame:
    """Add the rule signals and human-readable raw features, derived from the `behaviour_folds` aggregates."""
    prior_count = coalesce(col("spending.count"), lit(0))
    active_seconds = F.abs(millis_between("opening.ts", "ts")) / SECOND_MS
    feature_exprs = {
        "prior_count": prior_count,
        "times_usual_amount": exp(_log_amount() - col("log_spending.mean")),
        "seconds_since_previous": F.abs(millis_between("previous.ts", "ts"))
        / SECOND_MS,
        "usual_gap_seconds": try_divide(active_seconds, prior_count),
        "is_abroad": col("country") != col("opening.country"),
        "is_same_merchant": col("merchant") == col("previous.merchant"),
        "utc_hour": utc_hour("ts"),
    }
    return with_computed(with_signals(history, BURST_MINUTES), feature_exprs)


def compute_raw_features(transactions: DataFrame) -> DataFrame:
    """Compute raw features for each transaction's first valid row. Duplicates are excluded from account history."""
    deduplicated = deduplicate_transactions(
        transactions, "account_id", "amount", "merchant", "country", "ts"
    )
    return with_raw_features(
        with_preceding(
            deduplicated,
            segment_by_arrival(transactions),
            behaviour_folds(),
            costly_rows=True,
        )
    )


def to_features(raw_features: DataFrame) -> DataFrame:
    """Return each transaction's ids, `ts`, `FEATURES` and `known_at`, the latest payment time the features use."""
    feature_exprs = {
        name: expr(f"coalesce(double({sql}), 0)") for name, sql in FEATURES.items()
    }
    features = with_computed(
        raw_features, {"known_at": greatest("clock", "ts"), **feature_exprs}
    )
    return features.select(
        "transaction_id", "seq", "account_id", "ts", "known_at", *FEATURES
    )


def build_feature_table(transactions: DataFrame) -> DataFrame:
    """Build the feature table for a transaction log (see `to_features`). Checkpoint the result before reusing it."""
    return to_features(compute_raw_features(transactions))
