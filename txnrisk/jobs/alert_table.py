"""Batch jobs for the alert table: upserts, deduplication and dashboard refresh."""

from pyspark.sql import DataFrame

from txnrisk.operators import alert_stats, alert_upkeep
from txnrisk.sources.outputs import KeyedTable, publish


def merge_alerts(alert_log: DataFrame, table: KeyedTable) -> DataFrame:
    """Upsert alert records into the table by id and return its rows, each with its merge `outcome`.

    The write is atomic, and merging the same records again leaves the alerts unchanged. The outcomes are stored
    as an extra column in the table's files, which other readers ignore.
    """
    merged = alert_upkeep.merge(table.read(), alert_log)
    table_with_outcomes = KeyedTable(table.spark, table.path, merged.schema, table.keys)
    table_with_outcomes.rewrite(merged)
    return table_with_outcomes.read()


def remove_duplicates(alerts: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate reprocessed alerts, publish the result and the removed ids, and return the deduplicated alerts."""
    deduplicated = publish(alert_upkeep.deduplicate(alerts), f"{output_dir}/alerts")
    publish(
        alert_upkeep.map_removed_ids(alerts, deduplicated), f"{output_dir}/removed_ids"
    )
    return deduplicated


def refresh_dashboard(alerts: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the dashboard's per-reason statistics and alert total, and return the per-reason statistics."""
    reason_stats = publish(
        alert_stats.reason_chart(alert_stats.reason_counts(alerts)),
        f"{output_dir}/reasons",
    )
    publish(alert_stats.total_alerts(reason_stats), f"{output_dir}/total")
    return reason_stats
