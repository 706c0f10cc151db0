"""Keyed state backed by Spark's state store, for jobs that process micro-batches with the batch operators.

A per-key state function such as `applyInPandasWithState` would route all rows of a hot account through one task, and
every key through Python. Instead, state is a built-in streaming aggregation (latest value per key) over the job's
own changelog. Each micro-batch's keys enter that aggregation with null values. This leaves the state unchanged, but
in update mode Spark looks up and emits the state once per key, regardless of row count. The batch runs the
segment-parallel operators from that state and appends the updates to the changelog, which the next batch reads.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from txnrisk.operators.keyed import latest_by_key
from txnrisk.schemas import build_struct
from txnrisk.session import cached
from txnrisk.sources.folders import Directory
from txnrisk.sources.outputs import COMMIT_NUMBER_COLUMN, AppendOnlyLog
from txnrisk.streaming.batches import (
    aggregate_while_caching,
    for_each_batch,
    configure_state_store,
)


@dataclass(frozen=True)
class StatefulBatch:
    """A micro-batch and its starting state.

    Attributes:
        rows: The new input rows.
        row_count: The number of input rows.
        state: One row per looked-up key with existing state. May also include recently saved keys.
        seq_ends: The minimum `seq` in `rows` and the maximum `seq` in `state`; empty if unknown.
        label: The idempotency key for output writes, so that retries add no duplicates.
        save: Callback that persists the updated state, one row per key. Call at most once.
    """

    rows: DataFrame
    row_count: int
    state: DataFrame
    seq_ends: Sequence[int | None]
    label: str
    save: Callable[[DataFrame], None]


def with_keyed_state(
    stream_df: DataFrame,
    key_cols: Sequence[str],
    state_schema: StructType,
    progress_dir: str,
    batch_handler: Callable[[StatefulBatch], None],
    initial_state: DataFrame | None = None,
    lookups: DataFrame | None = None,
) -> DataStreamWriter:
    """Call `batch_handler` for each non-empty micro-batch. State never expires, and retries start from the same state.

    Args:
        stream_df: The input stream.
        key_cols: The columns of `state_schema` that form the state key.
        state_schema: The schema of a state row.
        progress_dir: The directory for the query's checkpoint and the changelog.
        batch_handler: The function that processes one micro-batch.
        initial_state: State to bootstrap from. Only applied before the query processes its first rows.
        lookups: The keys to look up, derived from `stream_df`. Defaults to the `key_cols` of every input row.
    """
    spark = stream_df.sparkSession
    configure_state_store(spark)
    value_schema = StructType(
        [field for field in state_schema if field.name not in key_cols]
    )
    changelog_schema = build_struct(
        _key=StructType([state_schema[name] for name in key_cols]), _value=value_schema
    )
    changelog = AppendOnlyLog(spark, f"{progress_dir}/changelog", changelog_schema)

    # Every commit and lookup includes a null sentinel key, whose state tracks the last commit the store has read.
    def save_state(updates_df: DataFrame, label: str) -> None:
        changes_df = updates_df.select(
            struct(*key_cols).alias("_key"), struct(*value_schema.names).alias("_value")
        )
        changelog.append(
            changes_df.union(updates_df.sparkSession.sql("SELECT NULL, NULL")), label
        )

    if initial_state is not None and not Directory(spark, progress_dir).names_in(
        "checkpoint/offsets"
    ):
        save_state(initial_state, "initial")
    lookup_keys_df = (lookups or stream_df).select(
        explode(array(struct(*key_cols), lit(None))).alias("_key")
    )
    entries_df = changelog.stream(numbered=True).unionByName(
        lookup_keys_df, allowMissingColumns=True
    )
    latest_df = latest_by_key(entries_df, ["_key"], COMMIT_NUMBER_COLUMN)
    stored_df = latest_df.where(
        isnotnull(COMMIT_NUMBER_COLUMN) | isnull("_key")
    ).fillna(0, COMMIT_NUMBER_COLUMN)
    combined_df = stream_df.unionByName(
        stored_df.select(struct("*").alias("_stored")), allowMissingColumns=True
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        is_input_row = isnull("_stored")
        agg_exprs = [count_if(is_input_row), F.max(f"_stored.{COMMIT_NUMBER_COLUMN}")]
        if "seq" in stream_df.columns and "seq" in value_schema.names:
            agg_exprs += [F.min("seq"), F.max("_stored._value.seq")]
        with cached(batch_df):
            row_count, last_read_commit, *seq_ends = aggregate_while_caching(
                batch_df, *agg_exprs
            )
            if not row_count:
                return
            state_entries_df = (
                batch_df.where(~is_input_row) if last_read_commit else batch_df.limit(0)
            ).select("_stored.*")
            # An `availableNow` run ignores files created after it starts, so later batches read those commits here.
            # A batch without the sentinel key performed no lookups and does not need them.
            commit_log = AppendOnlyLog(
                batch_df.sparkSession, changelog.path, changelog_schema
            )
            unread_df = (
                None
                if last_read_commit is None
                else commit_log.after(last_read_commit, except_label=label)
            )
            if unread_df is not None:
                state_entries_df = latest_by_key(
                    state_entries_df.unionByName(unread_df),
                    ["_key"],
                    COMMIT_NUMBER_COLUMN,
                )
                seq_ends = []
            state_df = state_entries_df.where(isnotnull("_key")).select(
                "_key.*", "_value.*"
            )
            input_df = batch_df.where(is_input_row).select(stream_df.columns)
            batch_handler(
                StatefulBatch(
                    input_df,
                    row_count,
                    state_df,
                    seq_ends,
                    label,
                    lambda updates_df: save_state(updates_df, label),
                )
            )

    return for_each_batch(combined_df, progress_dir, process_batch).outputMode("update")
