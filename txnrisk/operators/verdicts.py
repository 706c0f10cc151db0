"""Manual review verdicts. A transaction is labelled if any verdict is non-null, and fraudulent if any is true."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, isnotnull

from txnrisk.operators.keyed import first_by_key
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.validation import valid_transactions


def resolve_verdicts(labels: DataFrame) -> DataFrame:
    """Aggregate verdicts into a single `is_fraud` value per labelled transaction."""
    return (
        labels.filter(isnotnull("is_fraud"))
        .groupBy("transaction_id")
        .agg(bool_or("is_fraud").alias("is_fraud"))
    )


def join_verdicts(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the first row in `df` for each labelled transaction, joined with its `is_fraud` label."""
    return first_by_key(df, ["transaction_id"]).join(
        resolve_verdicts(labels), "transaction_id"
    )


def with_confirmed_fraud(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `is_fraud` to every valid row, including duplicates: true for confirmed fraud, otherwise null."""
    confirmed_fraud = resolve_verdicts(labels.filter("is_fraud"))
    return skew_join(
        valid_transactions(log),
        confirmed_fraud,
        Segments.plan(log, ["transaction_id"], ["seq"]),
        "left",
    )
