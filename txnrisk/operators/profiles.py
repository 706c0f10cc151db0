"""Account profiles: all-time spending statistics and last-seen location.

History never expires, and flagged amounts stay in the baseline. "Last" refers to arrival order, so a late-arriving
record moves the last-seen timestamp backwards.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, max_by, struct

from txnrisk.functions import moments
from txnrisk.operators.folds import Moments
from txnrisk.operators.history import with_history
from txnrisk.operators.validation import valid_transactions
from txnrisk.schemas import LONG, STRING, TIMESTAMP, build_struct

LAST_SEEN_SCHEMA = build_struct(seq=LONG, city=STRING, country=STRING, ts=TIMESTAMP)

# Intermediate form of a profile that can be merged with another summary of the same account.
PROFILE_SUMMARY_SCHEMA = build_struct(
    account_id=STRING, spending=moments.MOMENTS_SCHEMA, last_seen=LAST_SEEN_SCHEMA
)


def profile_columns(spending: Column, last_seen: Column) -> list[Column]:
    """Return the published profile columns that follow `account_id`."""
    return [
        spending["count"].alias("txn_count"),
        spending["total"].alias("total_amount"),
        spending["mean"].alias("avg_amount"),
        moments.stddev(spending).alias("stddev"),
        last_seen["ts"].alias("last_updated"),
        last_seen["city"].alias("last_city"),
        last_seen["country"].alias("last_country"),
        last_seen["ts"].alias("last_transaction_ts"),
        spending["squared_diff"].alias("sum_squared_diff"),
    ]


def summarise_accounts(log: DataFrame) -> DataFrame:
    """Aggregate valid transactions into one `PROFILE_SUMMARY_SCHEMA` row per account."""
    spending = moments.of_group(col("amount")).alias("spending")
    last_seen = max_by(struct(*LAST_SEEN_SCHEMA.names), "seq").alias("last_seen")
    return valid_transactions(log).groupBy("account_id").agg(spending, last_seen)


def merge_summaries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge each summary in `updates` with the account's `stored` summary. Either side may hold the later data."""
    existing = stored.withColumnsRenamed(
        {"spending": "stored_spending", "last_seen": "stored_last_seen"}
    )
    return updates.join(existing, "account_id", "left").select(
        "account_id",
        moments.merge(col("stored_spending"), col("spending")).alias("spending"),
        greatest("stored_last_seen", "last_seen").alias("last_seen"),
    )


def to_profiles(summaries: DataFrame) -> DataFrame:
    """Convert summaries to the published profile schema, plus the `last_seq` that each covers."""
    last_seen = col("last_seen")
    columns = profile_columns(col("spending"), last_seen)
    return summaries.select("account_id", *columns, last_seen["seq"].alias("last_seq"))


def account_profiles(log: DataFrame) -> DataFrame:
    """Build each account's profile from all its valid transactions."""
    return to_profiles(summarise_accounts(log)).drop("last_seq")


def profile_updates(history: DataFrame) -> DataFrame:
    """Compute the profile after each transaction from the preceding `spending` statistics."""
    updated = history.withColumn("spending", Moments("amount").after(col("spending")))
    return updated.select(
        "seq",
        "account_id",
        *profile_columns(col("spending"), struct(*LAST_SEEN_SCHEMA.names))
    )


def profile_history(log: DataFrame) -> DataFrame:
    """Return a snapshot of the account's profile after each valid transaction."""
    return profile_updates(with_history(log, {"spending": Moments("amount")}))
