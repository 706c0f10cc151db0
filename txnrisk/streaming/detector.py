"""Streaming transaction jobs. Rows must arrive in `seq` order per account; batch boundaries do not affect results."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, max_by
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.config import DEFAULT_RULES, RULES_WINDOW_KEY, RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.functions.moments import MOMENTS_SCHEMA
from txnrisk.operators.detection import raise_alerts, with_signals
from txnrisk.operators.folds import Fold, Moments
from txnrisk.operators.history import (
    ACCOUNT_STATE_SCHEMA,
    OPEN_WINDOW_SCHEMA,
    account_folds,
    get_final_state,
    with_incremental_history,
    split_overlap,
    velocity_window,
)
from txnrisk.operators.profiles import profile_updates
from txnrisk.operators.validation import rejected_transactions, valid_transactions
from txnrisk.operators.velocity import count_windows
from txnrisk.schemas import LONG, SEQUENCED_TRANSACTION, STRING, TIMESTAMP, build_struct
from txnrisk.session import cached, run_concurrently
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable
from txnrisk.streaming.batches import (
    force_state_commit,
    for_each_batch,
    configure_state_store,
)
from txnrisk.streaming.state import StatefulBatch, with_keyed_state

SPENDING_STATE = build_struct(account_id=STRING, seq=LONG, spending=MOMENTS_SCHEMA)
WINDOW_STATE = build_struct(account_id=STRING, seq=LONG, open_window=OPEN_WINDOW_SCHEMA)
WINDOW_COUNT = build_struct(
    account_id=STRING,
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    txn_count=LONG,
    last_transaction_id=STRING,
)


def build_account_batch_handler(
    job_name: str,
    deployment: Deployment,
    folds: Mapping[str, Fold],
    drop_cols: Sequence[str],
    *writers: Callable[[DataFrame, str], None],
) -> Callable[[StatefulBatch], None]:
    """Build a handler that extends each account's history using `folds`, passes it to `writers` and saves the state.

    At least one writer is required. Each receives the history without `drop_cols`, and the batch label. To avoid
    double counting, rows whose `seq` is already covered by the account's state are quarantined in `<job_name>_overlap`.
    """

    def process_batch(batch: StatefulBatch) -> None:
        new_df, overlap_df = split_overlap(
            batch.rows, batch.state, batch.row_count, batch.seq_ends
        )
        if overlap_df is not None:
            deployment.quarantine(f"{job_name}_overlap", overlap_df, batch.label)
        incremental_df = with_incremental_history(
            new_df.select(SEQUENCED_TRANSACTION.names),
            folds,
            batch.state,
            batch.row_count,
        )
        with cached(incremental_df.drop(*drop_cols)) as history:
            first_write, *other_writes = (
                partial(writer, history, batch.label) for writer in writers
            )
            # Run one write first to populate the cache. Concurrent writes would each compute the uncached windows.
            first_write()
            run_concurrently(
                history.sparkSession,
                *other_writes,
                lambda: batch.save(get_final_state(history, folds)),
            )

    return process_batch


def _append_profile_updates(
    deployment: Deployment, history: DataFrame, label: str
) -> None:
    deployment.profile_changelog.append(profile_updates(history), label)


def build_detector(
    transactions: DataFrame,
    deployment: Deployment,
    settings: RuleSettings = DEFAULT_RULES,
    initial_state: DataFrame | None = None,
) -> DataStreamWriter:
    """Raise alerts as transactions arrive, publish every profile update and quarantine invalid rows.

    `initial_state` bootstraps the state from batch loads (`ACCOUNT_STATE_SCHEMA`), avoiding a full replay.
    Thresholds may change on restart. Changing the window length is rejected because the state holds open windows.
    """
    deployment.require_unchanged(RULES_WINDOW_KEY, settings.window_minutes)

    def write_alerts(history: DataFrame, label: str) -> None:
        deployment.log_alerts(
            raise_alerts(with_signals(history, settings.window_minutes), settings),
            label,
        )

    folds = account_folds(settings.window_minutes)
    write_profiles = partial(_append_profile_updates, deployment)
    run_detection = build_account_batch_handler(
        "detector",
        deployment,
        folds,
        ["currency", "merchant"],
        write_alerts,
        write_profiles,
    )

    def process_batch(batch: StatefulBatch) -> None:
        run_concurrently(
            batch.rows.sparkSession,
            lambda: run_detection(batch),
            lambda: deployment.quarantine(
                "detector", rejected_transactions(batch.rows), batch.label
            ),
        )

    progress_dir = deployment.progress("detector")
    return with_keyed_state(
        transactions,
        ["account_id"],
        ACCOUNT_STATE_SCHEMA,
        progress_dir,
        process_batch,
        initial_state,
    )


def build_profile_changelog_writer(
    transactions: DataFrame, deployment: Deployment
) -> DataStreamWriter:
    """Publish every profile update to the changelog, for deployments without a detector."""
    folds = {"spending": Moments("amount")}
    drop_cols = ["transaction_id", "currency", "merchant"]
    batch_handler = build_account_batch_handler(
        "profiler",
        deployment,
        folds,
        drop_cols,
        partial(_append_profile_updates, deployment),
    )
    return with_keyed_state(
        transactions,
        ["account_id"],
        SPENDING_STATE,
        deployment.progress("profiler"),
        batch_handler,
    )


def window_table(deployment: Deployment) -> KeyedTable:
    """Return the output table of `window_counter`."""
    return KeyedTable(
        deployment.spark,
        deployment.path("window_counts"),
        WINDOW_COUNT,
        ["account_id", "window_start"],
    )


def window_counter(
    transactions: DataFrame,
    deployment: Deployment,
    minutes: int = DEFAULT_RULES.window_minutes,
) -> DataStreamWriter:
    """Maintain transaction counts per account and window. The state holds only one open window per account.

    A watermark is unsuitable here: it is shared by all accounts and advances only between micro-batches, so the
    counts would depend on batch boundaries.
    """
    deployment.require_unchanged("window_counter.window_minutes", minutes)
    window_fold = velocity_window(minutes)

    def upsert_counts(history: DataFrame, label: str) -> None:
        on_time_df = history.withColumn(
            "count", window_fold.count(col("open_window"))
        ).filter(isnotnull("count"))
        last_txn_id = max_by("transaction_id", "seq")
        counts_df = count_windows(
            on_time_df,
            minutes,
            txn_count=F.max("count"),
            last_transaction_id=last_txn_id,
        )
        window_table(deployment).upsert(counts_df, label)

    drop_cols = ["amount", "currency", "merchant", "city", "country"]
    batch_handler = build_account_batch_handler(
        "window_counter",
        deployment,
        {"open_window": window_fold},
        drop_cols,
        upsert_counts,
    )
    return with_keyed_state(
        transactions,
        ["account_id"],
        WINDOW_STATE,
        deployment.progress("window_counter"),
        batch_handler,
    )


def clean_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the output log of `deduplicator`."""
    return AppendOnlyLog(
        deployment.spark, deployment.path("clean_transactions"), SEQUENCED_TRANSACTION
    )


def deduplicator(transactions: DataFrame, deployment: Deployment) -> DataStreamWriter:
    """Deduplicate by transaction ID, keeping the first valid row regardless of how late duplicates arrive.

    `dropDuplicates` would keep an arbitrary row within a micro-batch. Instead, the state tracks the minimum `seq`
    per ID, and only the row with that `seq` is emitted.
    """
    configure_state_store(transactions.sparkSession)
    first_seq_df = (
        valid_transactions(transactions)
        .groupBy("transaction_id")
        .agg(F.min("seq").alias("_first_seq"))
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            force_state_commit(batch_df)
            input_df = batch_df.filter(isnull("_first_seq")).drop("_first_seq")
            deduplicated_df = input_df.join(
                batch_df.select(col("_first_seq").alias("seq")), "seq", "left_semi"
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: clean_log(deployment).append(deduplicated_df, label),
                lambda: deployment.quarantine(
                    "deduplicator", rejected_transactions(input_df), label
                ),
            )

    combined_df = transactions.unionByName(
        first_seq_df.select("_first_seq"), allowMissingColumns=True
    )
    return for_each_batch(
        combined_df, deployment.progress("deduplicator"), process_batch
    ).outputMode("update")
