"""Alert table maintenance: upserts by id, deduplication and reconciliation against recomputed alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct, when

from txnrisk.operators.keyed import latest_by_key
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.schemas import ALERT, SEQUENCED_ALERT

_VALUE_COLUMNS = [name for name in ALERT.names if name != "alert_id"]
_DEDUP_KEYS = ["transaction_id", "reason"]


def latest_versions(alert_log: DataFrame) -> DataFrame:
    """Return the latest record for each alert id, in the alert table's schema."""
    return latest_by_key(alert_log.select(SEQUENCED_ALERT.names), ["alert_id"]).drop(
        "seq"
    )


def merge(stored: DataFrame, alert_log: DataFrame) -> DataFrame:
    """Upsert alerts by id and label each row's `outcome`: inserted, updated, same or untouched."""
    old, new = col("old"), col("new")
    existing = stored.select("alert_id", struct(*_VALUE_COLUMNS).alias("old"))
    incoming = latest_versions(alert_log).select(
        "alert_id", struct(*_VALUE_COLUMNS).alias("new")
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "untouched")
        .when(old == new, "same")
    )
    joined = existing.join(incoming, "alert_id", "full")
    merged = joined.select(
        "alert_id",
        coalesce(new, old).alias("row"),
        outcome.otherwise("updated").alias("outcome"),
    )
    return merged.select("alert_id", "row.*", "outcome")


def deduplicate(alerts: DataFrame) -> DataFrame:
    """Keep the earliest alert per transaction and reason, recording the group size in `copies`.

    Alerts with a null transaction id or reason cannot be matched and are kept unchanged.
    """
    fallback_key = when(isnull("transaction_id") | isnull("reason"), col("alert_id"))
    candidate = struct(
        isnull("detected_at"), "detected_at", "alert_id", "account_id", "risk_score"
    )
    groups = alerts.groupBy(*_DEDUP_KEYS, fallback_key).agg(
        F.min(candidate).alias("kept"), count("*").alias("copies")
    )
    return groups.select(*_DEDUP_KEYS, "kept.*", "copies").select(
        *ALERT.names, "copies"
    )


def map_removed_ids(alerts: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Map each `removed_alert_id` to the `kept_alert_id` retained by deduplication."""
    retained = deduplicated.filter(col("copies") > 1).select(
        *_DEDUP_KEYS, col("alert_id").alias("kept_alert_id")
    )
    duplicates = skew_join(
        alerts, retained, Segments.plan(alerts, _DEDUP_KEYS, ["alert_id"])
    )
    removed = duplicates.filter(col("alert_id") != col("kept_alert_id"))
    return removed.select(col("alert_id").alias("removed_alert_id"), "kept_alert_id")


def reconcile(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare stored and expected alerts per transaction and reason: missing, extra, matched or count_differs."""
    combined = expected.select(
        *_DEDUP_KEYS, col("risk_score").alias("expected_risk")
    ).unionByName(
        stored.dropna(subset=_DEDUP_KEYS).select(
            *_DEDUP_KEYS, col("risk_score").alias("stored_risk")
        ),
        allowMissingColumns=True,
    )
    expected_count = count("expected_risk")
    stored_count = count("stored_risk")
    status = (
        when(stored_count == 0, "missing")
        .when(expected_count == 0, "extra")
        .when(expected_count == stored_count, "matched")
        .otherwise("count_differs")
    )
    return combined.groupBy(*_DEDUP_KEYS).agg(
        expected_count.alias("expected_count"),
        stored_count.alias("stored_count"),
        status.alias("status"),
        F.max("expected_risk").alias("expected_risk"),
        F.max("stored_risk").alias("stored_risk"),
    )
