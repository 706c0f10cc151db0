"""Validation of ingested transactions before scoring.

Input files do not enforce required fields, and Spark orders NaN above every number, so a single NaN amount would
raise a false alert and permanently corrupt the account's statistics. All transaction log operators skip invalid rows.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, when

from txnrisk.functions.rules import is_finite
from txnrisk.operators.keyed import first_by_key
from txnrisk.schemas import TRANSACTION


def _is_valid_field(field: str) -> Column:
    is_not_null = isnotnull(field)
    return is_not_null & is_finite(col(field)) if field == "amount" else is_not_null


def is_valid() -> Column:
    """Check that every transaction field is non-null and the amount is finite."""
    return reduce(and_, map(_is_valid_field, TRANSACTION.names))


def valid_transactions(log: DataFrame) -> DataFrame:
    """Return the valid rows unchanged, including duplicates."""
    return log.filter(is_valid())


def rejected_transactions(log: DataFrame) -> DataFrame:
    """Return the invalid rows, with a comma-separated list of the failing fields in `bad_fields`."""
    bad_fields = concat_ws(
        ",", *(when(~_is_valid_field(field), field) for field in TRANSACTION.names)
    )
    return log.filter(~is_valid()).withColumn("bad_fields", bad_fields)


def deduplicate_transactions(log: DataFrame, *columns: str) -> DataFrame:
    """Return the first valid row per `transaction_id`, with its `seq` and the requested `columns`."""
    return first_by_key(
        valid_transactions(log).select("transaction_id", "seq", *columns),
        ["transaction_id"],
    )
