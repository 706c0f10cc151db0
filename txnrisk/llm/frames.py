"""Skew-resistant joins and column expressions shared by several operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    broadcast,
    ceil,
    element_at,
    flatten,
    lit,
    pmod,
    size,
    transform,
    xxhash64,
    zip_with,
)

from txnrisk.session import checkpointed, overridden, get_shuffle_partitions

BROADCAST_ROWS_SETTING = "spark.txnrisk.llm.maxBroadcastRows"
DEFAULT_MAX_BROADCAST_ROWS = 500_000

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_SUM_BLOCK_SIZE = 256


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    Spark's default allows text batches of up to 64 MB, and the executor and its worker each hold several copies.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint `df` and clean up its upstream shuffle files immediately instead of at garbage collection."""
    with overridden(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        cleanup_enabled_df = df.select("*")
    return checkpointed(cleanup_enabled_df)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow `df` is small enough to broadcast. This triggers a count, so checkpoint `df` first."""
    return df.count() <= int(
        df.sparkSession.conf.get(
            BROADCAST_ROWS_SETTING, str(DEFAULT_MAX_BROADCAST_ROWS)
        )
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast join for a narrow, checkpointed `df` if it is small, and a sort-merge join otherwise."""
    return broadcast(df) if is_broadcastable(df) else df.hint("merge")


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join `df` to `lookup_df`, salting by the `salt_by` column to spread hot keys across all tasks.

    `lookup_df` must have one row per key. Each lookup row is replicated only for the salt values that occur with its
    key, so rare keys add no overhead.
    """
    salted_df = df.withColumn(
        "salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(df.sparkSession)))
    )
    salted_lookup_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "salt"], how).drop("salt")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if it is referenced repeatedly or inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array 0, 1, ..., `count` - 1, or an empty array if `count` is zero."""
    return transform(array_repeat(lit(0), count.cast("int")), lambda _, index: index)


def _prefix_sums_from(values: Column, start: Column) -> Column:
    return aggregate(
        values,
        F.array(start),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array, computed in blocks because each append copies an array."""

    def split_into_blocks(array: Column) -> Column:
        block_indices = indices(ceil(size(array) / _SUM_BLOCK_SIZE))
        return transform(
            block_indices,
            lambda index: F.slice(array, index * _SUM_BLOCK_SIZE + 1, _SUM_BLOCK_SIZE),
        )

    def compute_prefix_sums(blocks: Column) -> Column:
        totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(_prefix_sums_from(totals, lit(0)), 1, size(blocks))
        return flatten(
            zip_with(
                blocks,
                offsets,
                lambda block, offset: F.slice(
                    _prefix_sums_from(block, offset), 2, _SUM_BLOCK_SIZE
                ),
            )
        )

    return bind(bind(values, split_into_blocks), compute_prefix_sums)
