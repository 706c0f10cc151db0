"""Helpers for projecting and reshaping DataFrame columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def _named_struct(columns: Mapping[str, Column]) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))


def with_computed(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add columns like `withColumns`, but prevent their expressions from being inlined into later steps.

    Predicate pushdown inlines a projection's expressions into the filter. An expensive expression, such as a parser,
    then runs repeatedly, and after a few layers the generated method becomes too large for the JVM to compile.
    A generator acts as an optimization barrier, even if it yields a single row.
    """
    passthrough_columns = (name for name in df.columns if name not in columns)
    return df.select(*passthrough_columns, inline(array(_named_struct(columns))))


def aggregate_to_rows(
    df: DataFrame, row_aggregates: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one output row per mapping of aggregates in a single pass, even if `df` is empty."""
    return df.agg(array(*map(_named_struct, row_aggregates)).alias("lines")).select(
        inline("lines")
    )
