"""Deduplication by key, using aggregates that combine map-side so that hot keys add no extra cost."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct
from pyspark.sql.types import BooleanType, NumericType, TimestampType


def first_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the row with the lowest `order_by` value per key. The values must be unique within a key."""
    return _select_by_key(df, keys, order_by, min_by)


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str = "seq"
) -> DataFrame:
    """Return the row with the highest `order_by` value per key. The values must be unique within a key."""
    return _select_by_key(df, keys, order_by, max_by)


def _select_by_key(
    df: DataFrame, keys: Sequence[str], order_by: str, agg_func: Callable[..., Column]
) -> DataFrame:
    """Select one row per key with `agg_func`.

    If all value columns are fixed-width, they are aggregated separately to allow a hash aggregate. Otherwise it is
    cheaper to aggregate them as a single struct.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    grouped = df.groupBy(*keys)
    if all(
        isinstance(field.dataType, NumericType | BooleanType | TimestampType)
        for field in value_fields
    ):
        deduplicated = grouped.agg(
            *(
                agg_func(field.name, order_by).alias(field.name)
                for field in value_fields
            )
        )
    else:
        value_struct = struct(*(field.name for field in value_fields))
        deduplicated = grouped.agg(
            agg_func(value_struct, order_by).alias("_row")
        ).select(*keys, "_row.*")
    return deduplicated.select(df.columns)
