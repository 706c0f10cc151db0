"""Apply the velocity, amount and geo rules to a transaction log, in one pass or individually with supporting data."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, isnotnull, lit, struct, when

from txnrisk.config import (
    AMOUNT_ANOMALY,
    DEFAULT_RULES,
    IMPOSSIBLE_GEO,
    REASONS,
    RULE_NAMES,
    RuleSettings,
)
from txnrisk.functions import moments, rules
from txnrisk.functions.times import whole_minutes_between
from txnrisk.operators.folds import Moments, PreviousRow
from txnrisk.operators.history import account_folds, velocity_window, with_history
from txnrisk.schemas import SEQUENCED_ALERT


def z_score_against(baseline_col: str) -> Column:
    """Return the z-score of `amount` against the moments in `baseline_col`."""
    baseline = col(baseline_col)
    return rules.z_score(col("amount"), baseline["mean"], moments.stddev(baseline))


def travel_since_previous() -> Column:
    """Return the travel signal relative to the transaction in the `previous` column."""
    return rules.travel_minutes(col("previous.country"), col("previous.ts"))


def with_signals(history: DataFrame, window_minutes: int) -> DataFrame:
    """Derive the rules' input signals from the `account_folds` aggregates."""
    return history.withColumns(
        {
            "window_count": velocity_window(window_minutes).count(col("open_window")),
            "z_score": z_score_against("spending"),
            "travel_minutes": travel_since_previous(),
        }
    )


def compute_signals(log: DataFrame, window_minutes: int) -> DataFrame:
    """Return valid transactions with their account history and all three signals."""
    return with_signals(
        with_history(log, account_folds(window_minutes)), window_minutes
    )


def any_rule_fires(settings: RuleSettings, reasons: Sequence[str] = REASONS) -> Column:
    """Return a predicate that is true when a row's signals trigger any of the given rules."""
    return reduce(or_, (rules.is_triggered(reason, settings) for reason in reasons))


def raise_alerts(
    scored: DataFrame,
    settings: RuleSettings,
    reasons: Sequence[str] = REASONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Generate one alert per row and triggered rule, appending the columns named in `keep`."""
    conditions = {reason: rules.is_triggered(reason, settings) for reason in reasons}
    rule_results = (
        struct(
            lit(reason).alias("reason"),
            when(condition, rules.risk_score(reason)).alias("risk_score"),
        )
        for reason, condition in conditions.items()
    )
    return (
        scored.filter(reduce(or_, conditions.values()))
        .select("*", inline(array(*rule_results)))
        .filter(isnotnull("risk_score"))
        .withColumns({"alert_id": rules.alert_id(), "detected_at": col("ts")})
        .select(*SEQUENCED_ALERT.names, *keep)
    )


def detect(log: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Return all alerts for a transaction log. A transaction can raise one per rule; scores are never combined."""
    return raise_alerts(compute_signals(log, settings.window_minutes), settings)


def with_rule_flags(scored: DataFrame, settings: RuleSettings) -> DataFrame:
    """Add the `velocity_alert`, `amount_alert` and `geo_alert` flags based on each row's signals."""
    return scored.withColumns(
        {
            f"{name}_alert": rules.is_triggered(reason, settings)
            for reason, name in RULE_NAMES.items()
        }
    )


def flag_transactions(
    log: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Return valid transactions with one flag per rule."""
    return with_rule_flags(compute_signals(log, settings.window_minutes), settings)


def with_z_score(log: DataFrame) -> DataFrame:
    """Return valid transactions with prior `spending` moments and a `z_score`, both null for an account's first row."""
    return with_history(log, {"spending": Moments("amount")}).withColumn(
        "z_score", z_score_against("spending")
    )


def amount_zscores(log: DataFrame) -> DataFrame:
    """Compute each amount's z-score against its account's prior amounts, omitting each account's first row."""
    spending = col("spending")
    scored = with_z_score(log).filter(spending.isNotNull())
    return scored.select(
        "seq",
        "transaction_id",
        "account_id",
        "amount",
        spending["count"].alias("prior_count"),
        spending["mean"].alias("prior_avg"),
        moments.stddev(spending).alias("prior_stddev"),
        "z_score",
    )


def amount_alerts(log: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Alerts on unusually large or small amounts. There is no warm-up, and a constant history never fires."""
    return raise_alerts(
        with_z_score(log), settings, [AMOUNT_ANOMALY], keep=["amount", "z_score"]
    )


def geo_transitions(log: DataFrame) -> DataFrame:
    """Return transactions with the account's previous location and elapsed minutes, omitting each account's first."""
    previous = col("previous")
    history = with_history(log, {"previous": PreviousRow("ts", "city", "country")})
    return history.filter(previous.isNotNull()).select(
        "seq",
        "account_id",
        "city",
        "country",
        previous["city"].alias("last_city"),
        previous["country"].alias("last_country"),
        previous["ts"].alias("last_ts"),
        whole_minutes_between(previous["ts"], "ts").alias("gap_minutes"),
        (previous["country"] != col("country")).alias("country_changed"),
    )


def country_moves(log: DataFrame) -> DataFrame:
    """Return transactions whose country differs from the account's `previous` one, with their `travel_minutes`."""
    history = with_history(log, {"previous": PreviousRow("ts", "country")})
    return history.withColumn("travel_minutes", travel_since_previous()).filter(
        isnotnull("travel_minutes")
    )


def geo_alerts(log: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Detect impossible travel. The time gap is signed, so a late-arriving record from another country also alerts."""
    country_changes = country_moves(log).withColumn(
        "last_country", col("previous.country")
    )
    return raise_alerts(
        country_changes, settings, [IMPOSSIBLE_GEO], keep=["last_country", "country"]
    )
