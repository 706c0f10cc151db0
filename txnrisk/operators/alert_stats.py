"""Statistics and reports over stored alerts. Null reasons form a separate group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    least,
    lit,
    row_number,
    sha2,
    struct,
    unix_date,
)

from txnrisk.config import RULE_NAMES
from txnrisk.functions import display
from txnrisk.functions.times import utc_date

REVIEW_SAMPLE_SIZE = 25


def with_severity(alerts: DataFrame) -> DataFrame:
    """Add the `severity` band of each alert."""
    return alerts.withColumn("severity", display.severity(col("risk_score")))


def with_display_labels(alerts: DataFrame) -> DataFrame:
    """Add the `severity` and `risk_label` columns shown on the dashboard."""
    return with_severity(alerts).withColumn(
        "risk_label", display.format_percent(col("risk_score"))
    )


def build_report(alerts: DataFrame, as_of: datetime) -> DataFrame:
    """Format alerts for the dashboard, with ages relative to `as_of`."""
    age_label = display.age_label(col("detected_at"), as_of).alias("age_label")
    return with_display_labels(alerts).select(
        "alert_id", "account_id", "reason", "severity", "risk_label", age_label
    )


def reason_counts(alerts: DataFrame) -> DataFrame:
    """Count alerts per reason. Reasons with no alerts are omitted."""
    return alerts.groupBy("reason").agg(count("*").alias("alert_count"))


def total_alerts(counts: DataFrame) -> DataFrame:
    """Return a single row with the sum of `alert_count`, or 0 for empty input."""
    return counts.agg(coalesce(F.sum("alert_count"), lit(0)).alias("total_alerts"))


def with_share(counts: DataFrame) -> DataFrame:
    """Add `total_alerts`, the sum of `alert_count`, and each row's `share` of that total."""
    counts_with_total = counts.withColumn("total_alerts", total_alerts(counts).scalar())
    return counts_with_total.withColumn(
        "share", col("alert_count") / col("total_alerts")
    )


def reason_chart(counts: DataFrame) -> DataFrame:
    """Add the dashboard chart's shares and labels to the output of `reason_counts`."""
    share_label = display.format_percent(col("share"))
    total_label = display.total_label(col("total_alerts"))
    return with_share(counts).withColumns(
        {"share_label": share_label, "total_label": total_label}
    )


def reason_summary(alerts: DataFrame) -> DataFrame:
    """Compute the alert count, distinct account count, mean risk and latest detection time per reason."""
    return alerts.groupBy("reason").agg(
        count("*").alias("alert_count"),
        count_distinct("account_id").alias("account_count"),
        avg("risk_score").alias("avg_risk"),
        F.max("detected_at").alias("last_detected_at"),
    )


def counts_per_rule() -> list[Column]:
    """Return aggregate expressions for `velocity_alerts`, `amount_alerts` and `geo_alerts`."""
    return [
        count_if(col("reason") == reason).alias(f"{name}_alerts")
        for reason, name in RULE_NAMES.items()
    ]


def account_ranking(alerts: DataFrame) -> DataFrame:
    """Rank accounts by descending alert count; ties share a rank.

    Ranks are computed from a histogram of the counts. N alerts produce fewer than sqrt(2N) distinct counts (under
    1.5 million for a trillion alerts), which bounds the size of both the unpartitioned window and the broadcast.
    """
    account_counts = (
        alerts.filter(isnotnull("account_id"))
        .groupBy("account_id")
        .agg(
            count("*").alias("alert_count"),
            *counts_per_rule(),
            F.max("detected_at").alias("last_detected_at"),
        )
    )
    cumulative_count = F.sum("count").over(Window.orderBy(desc("alert_count")))
    histogram = account_counts.groupBy("alert_count").count()
    ranks = histogram.select(
        "alert_count", (cumulative_count - col("count") + 1).alias("count_rank")
    )
    return account_counts.join(broadcast(ranks), "alert_count").select(
        *account_counts.columns, "count_rank"
    )


def daily_trend(alerts: DataFrame) -> DataFrame:
    """Compute alert volume per UTC day, reason and severity, with the change from the previous calendar day."""
    daily_stats = (
        with_severity(alerts.filter(isnotnull("detected_at")))
        .groupBy(utc_date("detected_at").alias("alert_date"), "reason", "severity")
        .agg(
            count("*").alias("alert_count"),
            count_distinct("account_id").alias("account_count"),
            avg("risk_score").alias("avg_risk"),
        )
    )
    previous_day = (
        Window.partitionBy("reason", "severity")
        .orderBy(unix_date("alert_date"))
        .rangeBetween(-1, -1)
    )
    previous_count = coalesce(F.sum("alert_count").over(previous_day), lit(0))
    return daily_stats.withColumn("count_change", col("alert_count") - previous_count)


def review_sample(
    alerts: DataFrame, per_stratum: int = REVIEW_SAMPLE_SIZE
) -> DataFrame:
    """Draw a deterministic sample stratified by reason and severity, with sample weights.

    Selects the alerts whose ids have the lowest SHA-256 digests, so the sample is reproducible from the ids alone.
    Spark applies the per-stratum limit before the shuffle, so no single task receives all of a large stratum.
    """
    stratified = with_severity(alerts).withColumn(
        "stratum", struct("reason", "severity")
    )
    hash_rank = row_number().over(
        Window.partitionBy("reason", "severity").orderBy(sha2("alert_id", 256))
    )
    sampled = stratified.withColumn("draw", hash_rank).filter(
        col("draw") <= per_stratum
    )
    stratum_sizes = stratified.groupBy("stratum").agg(count("*").alias("stratum_size"))
    return sampled.join(stratum_sizes, "stratum").select(
        "alert_id",
        "transaction_id",
        "account_id",
        "reason",
        "risk_score",
        "severity",
        "stratum_size",
        (col("stratum_size") / least("stratum_size", lit(per_stratum))).alias(
            "sample_weight"
        ),
    )
