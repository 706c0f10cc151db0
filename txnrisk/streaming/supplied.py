"""Streaming jobs that use externally supplied profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.config import DEFAULT_RULES, RuleSettings
from txnrisk.deployment import Deployment
from txnrisk.operators import supplied
from txnrisk.operators.keyed import latest_by_key
from txnrisk.schemas import (
    ALERT_LOG,
    LONG,
    PROFILE_LOG,
    SEQUENCED_TRANSACTION,
    STRING,
    get_field_types,
    build_struct,
)
from txnrisk.session import run_concurrently
from txnrisk.sources.outputs import AppendOnlyLog, KeyedTable
from txnrisk.streaming.batches import for_each_batch
from txnrisk.streaming.state import StatefulBatch, with_keyed_state

BASELINE_STATE = build_struct(account_id=STRING, profile=supplied.BASELINE_SCHEMA)
TRACED_ALERT = build_struct(**get_field_types(ALERT_LOG), profile_seq=LONG)


def profile_table(deployment: Deployment) -> KeyedTable:
    """Return the output table of `build_profile_table_writer`: each account's latest record, unless it is a delete."""
    return KeyedTable(
        deployment.spark,
        deployment.path("supplied_profiles"),
        PROFILE_LOG,
        ["account_id"],
        "is_deleted",
    )


def build_profile_table_writer(
    changelog: DataFrame, deployment: Deployment
) -> DataStreamWriter:
    """Apply changelog upserts and deletes to the profile table as they arrive."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        profile_table(deployment).upsert(latest_by_key(batch_df, ["account_id"]), label)

    return for_each_batch(
        changelog, deployment.progress("profile_table_keeper"), process_batch
    )


def build_snapshot_scorer(
    transactions: DataFrame,
    profiles: DataFrame,
    deployment: Deployment,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataStreamWriter:
    """Score streaming transactions against a static profile snapshot and append amount and travel alerts.

    The snapshot is loaded into the state store on the first run and is never refreshed. Each micro-batch looks up
    only its own accounts.
    """

    def process_batch(batch: StatefulBatch) -> None:
        alerts_df = supplied.score_with_baselines(
            batch.rows, batch.state, settings, batch.row_count
        )
        deployment.log_alerts(alerts_df, batch.label)

    progress_dir = deployment.progress("snapshot_scorer")
    baselines_df = supplied.snapshot_baselines(profiles)
    return with_keyed_state(
        transactions,
        ["account_id"],
        BASELINE_STATE,
        progress_dir,
        process_batch,
        baselines_df,
    )


def get_traced_alert_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the alert log of `build_history_scorer`, which links each alert to the changelog record it used."""
    return AppendOnlyLog(deployment.spark, deployment.alert_log.path, TRACED_ALERT)


def build_history_scorer(
    transactions: DataFrame,
    changelog: DataFrame,
    deployment: Deployment,
    settings: RuleSettings = DEFAULT_RULES,
    by_record_time: bool = False,
) -> DataStreamWriter:
    """Score a transaction stream against a profile changelog. Both must advance together, by `seq` or by record time.

    Only transactions look up account state, because a changelog record overwrites it entirely.
    """
    combined_df = transactions.select(
        *SEQUENCED_TRANSACTION.names, "record_ts"
    ).unionByName(
        changelog.drop("txn_count", "total_amount", "last_updated", "sum_squared_diff"),
        allowMissingColumns=True,
    )
    is_profile_change = isnotnull("is_deleted")

    def process_batch(batch: StatefulBatch) -> None:
        transactions_df = batch.rows.filter(~is_profile_change)
        changes_df = batch.rows.filter(is_profile_change)
        segments = supplied.segment_merged_logs(
            supplied.with_merge_order(batch.rows, is_profile_change, by_record_time),
            batch.row_count,
        )
        alerts_df = supplied.score_with_history(
            transactions_df,
            changes_df,
            settings,
            batch.state,
            by_record_time,
            segments=segments,
        )
        run_concurrently(
            alerts_df.sparkSession,
            lambda: deployment.log_alerts(alerts_df, batch.label),
            lambda: batch.save(supplied.latest_baselines(changes_df, by_record_time)),
        )

    progress_dir = deployment.progress("history_scorer")
    return with_keyed_state(
        combined_df,
        ["account_id"],
        BASELINE_STATE,
        progress_dir,
        process_batch,
        lookups=combined_df.filter(~is_profile_change),
    )
