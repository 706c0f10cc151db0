"""Alert investigation: cases, evidence, review queue, fraud losses, merchant alert rates and country corridors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    lower,
    min_by,
    trim,
    when,
)

from txnrisk.config import DEFAULT_RULES, IMPOSSIBLE_GEO, RuleSettings
from txnrisk.functions import rules
from txnrisk.functions.times import MINUTE_MS, SECOND_MS, millis_between
from txnrisk.operators.detection import country_moves, detect
from txnrisk.operators.folds import Greatest, PreviousRow
from txnrisk.operators.history import segment_by_arrival, with_history
from txnrisk.operators.keyed import first_by_key
from txnrisk.operators.running import with_position, with_preceding
from txnrisk.operators.segments import Segments, SortKey, skew_join
from txnrisk.operators.validation import deduplicate_transactions
from txnrisk.operators.verdicts import resolve_verdicts
from txnrisk.session import checkpointed

CASE_GAP_MINUTES = 30


def group_into_cases(
    alerts: DataFrame, gap_minutes: int = CASE_GAP_MINUTES
) -> DataFrame:
    """Sessionise each account's alerts into cases. A gap of at least `gap_minutes` starts a new case."""
    valid_alerts = alerts.dropna(subset=["account_id", "detected_at"])
    segments = Segments.plan(alerts, ["account_id"], ["detected_at", "alert_id"])
    lagged_alerts = with_preceding(
        valid_alerts, segments, {"previous_at": Greatest("detected_at")}
    )
    is_after_gap = (
        millis_between("previous_at", "detected_at") >= gap_minutes * MINUTE_MS
    )
    case_start = Greatest(
        when(isnull("previous_at") | is_after_gap, col("detected_at"))
    )
    return (
        with_preceding(
            lagged_alerts, segments, {"last_opening": case_start}, costly_rows=True
        )
        .groupBy("account_id", case_start.after(col("last_opening")).alias("opened_at"))
        .agg(
            F.max("detected_at").alias("last_alert_at"),
            count("*").alias("alert_count"),
            count_distinct("transaction_id").alias("transaction_count"),
            count_distinct("reason").alias("reason_count"),
            F.max("risk_score").alias("max_risk"),
        )
    )


def with_evidence(alerts: DataFrame, log: DataFrame) -> DataFrame:
    """Enrich each alert with its transaction's first valid record and the account's previous transaction, if any."""
    history = with_history(log, {"previous": PreviousRow("amount", "country", "ts")})
    transactions = history.select(
        "transaction_id",
        col("seq").alias("txn_seq"),
        "amount",
        "merchant",
        "country",
        "ts",
        *(
            col("previous")[name].alias(f"previous_{name}")
            for name in ("amount", "country", "ts")
        ),
    )
    return skew_join(
        alerts.select("transaction_id", "alert_id", "reason", "risk_score"),
        first_by_key(transactions, ["transaction_id"], "txn_seq"),
        Segments.plan(alerts, ["transaction_id"], ["alert_id"]),
        "left",
    ).drop("transaction_id")


def review_queue(alerts: DataFrame, log: DataFrame, labels: DataFrame) -> DataFrame:
    """Rank alerted transactions that have no resolved verdict by `exposure` (max risk score times absolute amount).

    Unknown or invalid transactions have null exposure, sort last and take their account ID from their alerts.
    """
    pending = (
        alerts.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.min("account_id").alias("alerted_account"),
            count("*").alias("alert_count"),
            F.max("risk_score").alias("max_risk"),
        )
        .join(resolve_verdicts(labels), "transaction_id", "left_anti")
    )
    enriched = (
        deduplicate_transactions(log, "account_id", "amount")
        .drop("seq")
        .join(pending, "transaction_id", "right")
    )
    enriched = enriched.withColumn(
        "account_id", coalesce("account_id", "alerted_account")
    ).drop("alerted_account")
    queue = checkpointed(
        enriched.withColumn("exposure", col("max_risk") * F.abs("amount"))
    )
    segments = Segments.plan(
        queue, [], [SortKey("exposure", descending=True), "transaction_id"]
    )
    return with_position(queue, segments, "queue_position").select(
        "queue_position", *queue.columns
    )


def detection_delay(
    log: DataFrame, labels: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Return each defrauded account's first alert since its first confirmed fraud, and the frauds missed until then."""
    transactions = deduplicate_transactions(log, "account_id", "amount", "ts")
    frauds = checkpointed(
        transactions.join(resolve_verdicts(labels.filter("is_fraud")), "transaction_id")
    )
    segments = segment_by_arrival(log)
    seq = col("seq")
    first_frauds = frauds.groupBy("account_id").agg(F.min(seq).alias("onset_seq"))
    first_alerts = (
        skew_join(detect(log, settings), first_frauds, segments)
        .filter(seq >= col("onset_seq"))
        .groupBy("account_id")
        .agg(
            F.min(seq).alias("alert_seq"),
            min_by("detected_at", seq).alias("first_alert_at"),
        )
    )
    is_undetected = isnull("alert_seq") | (seq < col("alert_seq"))
    return (
        skew_join(frauds, first_alerts, segments, "left")
        .groupBy("account_id")
        .agg(
            count("*").alias("fraud_count"),
            min_by("ts", seq).alias("first_fraud_at"),
            F.max("first_alert_at").alias("first_alert_at"),
            count_if(is_undetected).alias("unnoticed_count"),
            F.sum(when(is_undetected, col("amount")).otherwise(0.0)).alias(
                "unnoticed_amount"
            ),
        )
    )


def merchant_alert_rates(log: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute the fraction of transactions with an alert per merchant, grouping by trimmed, lowercased name."""
    alerted = (
        alerts.select("transaction_id").distinct().withColumn("is_alerted", lit(True))
    )
    return (
        deduplicate_transactions(log, "account_id", "amount", "merchant")
        .join(alerted, "transaction_id", "left")
        .groupBy(lower(trim("merchant")).alias("merchant_key"))
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            count("is_alerted").alias("alerted_count"),
            F.sum(when(col("is_alerted"), col("amount")).otherwise(0.0)).alias(
                "alerted_amount"
            ),
        )
        .withColumn("alert_rate", col("alerted_count") / col("txn_count"))
    )


def country_corridors(
    log: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Compute move counts, impossible-travel counts and the exact median time gap per ordered country pair.

    The median is computed by rank, because Spark's exact percentile would load a whole corridor into one task.
    """
    corridor_keys = ["from_country", "to_country"]
    moves = checkpointed(
        country_moves(log).select(
            col("previous.country").alias("from_country"),
            col("country").alias("to_country"),
            "account_id",
            "seq",
            millis_between("previous.ts", "ts").alias("gap_ms"),
            rules.is_triggered(IMPOSSIBLE_GEO, settings).alias("is_impossible"),
        )
    )
    totals = moves.groupBy(*corridor_keys).agg(
        count("*").alias("move_count"),
        count_distinct("account_id").alias("account_count"),
        count_if("is_impossible").alias("impossible_count"),
    )
    segments = Segments.plan(moves, corridor_keys, ["gap_ms", "seq"])
    ranked = skew_join(with_position(moves, segments, "position"), totals, segments)
    median_rows = ranked.filter((2 * col("position") - col("move_count")).between(0, 2))
    return median_rows.groupBy(*totals.columns).agg(
        (avg("gap_ms") / SECOND_MS).alias("median_gap_seconds")
    )
