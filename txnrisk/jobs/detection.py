"""Batch detection: a full-history backfill, or scheduled incremental loads with persisted state."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, concat, lit, raise_error, when

from txnrisk.config import DEFAULT_RULES, RULES_WINDOW_KEY, RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.operators import profiles
from txnrisk.operators.detection import any_rule_fires, raise_alerts, with_signals
from txnrisk.operators.history import (
    ACCOUNT_STATE_SCHEMA,
    SEGMENT_END_COLUMN,
    account_folds,
    get_final_state,
    with_incremental_history,
)
from txnrisk.operators.keyed import latest_by_key
from txnrisk.operators.validation import rejected_transactions
from txnrisk.schemas import PROFILE, SEQUENCED_ALERT, SEQUENCED_TRANSACTION
from txnrisk.session import checkpointed, run_concurrently
from txnrisk.sources.outputs import KeyedTable, SnapshotTable, publish

# Broadcast the account ids of loads with up to this many rows to avoid shuffling the rest of the saved state.
MAX_BROADCAST_KEYS = 250_000


def backfilled_alerts(deployment: Deployment) -> SnapshotTable:
    """Return the table of alerts from the latest backfill."""
    return SnapshotTable(
        deployment.spark, deployment.path("backfill/alerts"), SEQUENCED_ALERT
    )


def backfilled_profiles(deployment: Deployment) -> SnapshotTable:
    """Return the table of final account profiles from the latest backfill."""
    return SnapshotTable(
        deployment.spark, deployment.path("backfill/profiles"), PROFILE
    )


def backfill(
    transactions_df: DataFrame,
    deployment: Deployment,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the alerts, profiles and quarantine with results from the full log, and return the alerts."""

    def run_detection() -> None:
        folds = account_folds(settings.window_minutes)
        history_df = with_incremental_history(
            transactions_df.select(SEQUENCED_TRANSACTION.names), folds, None
        )
        signals_df = with_signals(history_df, settings.window_minutes).drop(
            "currency", "merchant", "previous", "open_window"
        )
        filtered_df = checkpointed(
            signals_df.filter(any_rule_fires(settings) | col(SEGMENT_END_COLUMN))
        )
        profile_updates_df = profiles.profile_updates(
            filtered_df.filter(SEGMENT_END_COLUMN)
        )
        run_concurrently(
            deployment.spark,
            lambda: backfilled_alerts(deployment).replace(
                raise_alerts(filtered_df, settings)
            ),
            lambda: backfilled_profiles(deployment).replace(
                latest_by_key(profile_updates_df, ["account_id"])
            ),
        )

    quarantine_path = deployment.path("backfill/quarantine")
    run_concurrently(
        deployment.spark,
        run_detection,
        lambda: publish(rejected_transactions(transactions_df), quarantine_path),
    )
    return backfilled_alerts(deployment).read()


def _get_batch_accounts(load_df: DataFrame, row_count: int) -> DataFrame:
    accounts_df = load_df.select("account_id").distinct()
    return broadcast(accounts_df) if row_count <= MAX_BROADCAST_KEYS else accounts_df


def account_state(deployment: Deployment) -> KeyedTable:
    """Return the per-account state table maintained by `detect_load`. It can bootstrap the streaming detector."""
    return KeyedTable(
        deployment.spark,
        deployment.path("account_state"),
        ACCOUNT_STATE_SCHEMA,
        ["account_id"],
    )


def detect_load(
    load_df: DataFrame,
    load_id: str,
    deployment: Deployment,
    settings: RuleSettings = DEFAULT_RULES,
) -> None:
    """Run detection on one incremental load and append its alerts to the alert log.

    The state is saved last and acts as the commit marker. Rerunning a committed load is a no-op, and retrying a
    failed one writes only the missing outputs. A new load is rejected before any write if a row's `seq` is not
    greater than those already loaded for its account, since that row would be double-counted. It is also rejected
    if the window length differs from that of earlier loads.
    """
    state_table = account_state(deployment)
    if state_table.has(load_id):
        return
    deployment.require_unchanged(RULES_WINDOW_KEY, settings.window_minutes)
    folds = account_folds(settings.window_minutes)
    row_count = load_df.count()
    saved_state_df = state_table.read(_get_batch_accounts(load_df, row_count))
    history_df = with_incremental_history(
        load_df.select(SEQUENCED_TRANSACTION.names), folds, saved_state_df, row_count
    )
    signals_df = with_signals(history_df, settings.window_minutes).drop(
        "currency", "merchant", "city"
    )
    overlap_error = raise_error(
        concat(lit(f"load {load_id} overlaps an earlier one at seq "), col("seq"))
    )
    is_needed = any_rule_fires(settings) | col(SEGMENT_END_COLUMN)
    filtered_df = checkpointed(
        signals_df.filter(
            when(col("previous.seq") >= col("seq"), overlap_error).otherwise(is_needed)
        )
    )
    run_concurrently(
        deployment.spark,
        lambda: deployment.log_alerts(raise_alerts(filtered_df, settings), load_id),
        lambda: deployment.quarantine("loads", rejected_transactions(load_df), load_id),
    )
    state_table.upsert(get_final_state(filtered_df, folds), load_id)


def profile_summaries(deployment: Deployment) -> KeyedTable:
    """Return the summary table maintained by `merge_profile_load`. Convert its rows with `to_profiles`."""
    return KeyedTable(
        deployment.spark,
        deployment.path("profile_summaries"),
        profiles.PROFILE_SUMMARY_SCHEMA,
        ["account_id"],
    )


def merge_profile_load(
    load_df: DataFrame, load_id: str, deployment: Deployment
) -> None:
    """Idempotently merge a load of transactions into the stored profiles. Loads may arrive in any order."""
    table = profile_summaries(deployment)
    stored_df = table.read(_get_batch_accounts(load_df, load_df.count()))
    table.upsert(
        profiles.merge_summaries(stored_df, profiles.summarise_accounts(load_df)),
        load_id,
    )
