"""The three fraud rules, as expressions over signal columns.

Every source of account history (a window over the log, streaming state or external profiles) is reduced to the
same signals, so the rules are defined only once:

- `window_count`: running transaction count within the velocity window, null if the window had already closed;
- `z_score`: standardized deviation of the amount from the account's mean, null if there is no history;
- `travel_minutes`: whole minutes since the account was last seen, null unless the country has changed.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, least, lit, md5, nanvl, when

from txnrisk.config import AMOUNT_ANOMALY, IMPOSSIBLE_GEO, VELOCITY, RuleSettings
from txnrisk.functions.times import whole_minutes_between

# The z-score at which an amount alert reaches the maximum risk score, regardless of the threshold.
MAX_RISK_Z_SCORE = 10.0


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinities, null for null input."""
    return F.abs(number) < math.inf


def z_score(amount: Column, mean: Column, stddev: Column) -> Column:
    """Compute the signed z-score: 0 if the standard deviation is zero, null if there is no baseline."""
    return when(stddev > 0, nanvl((amount - mean) / stddev, lit(0.0))).when(
        stddev <= 0, 0.0
    )


def travel_minutes(last_country: Column, last_ts: Column) -> Column:
    """Return signed whole minutes since `last_ts` if the row's country differs from `last_country`, otherwise null."""
    return when(last_country != col("country"), whole_minutes_between(last_ts, "ts"))


def is_triggered(
    reason: str, settings: RuleSettings, window_count_col: str = "window_count"
) -> Column:
    """Check whether the row triggers a rule. The result is never null."""
    if reason == VELOCITY:
        condition = col(window_count_col) >= settings.velocity_threshold
    elif reason == AMOUNT_ANOMALY:
        condition = F.abs("z_score") > settings.z_threshold
    elif reason == IMPOSSIBLE_GEO:
        condition = col("travel_minutes") < settings.max_travel_minutes
    else:
        raise ValueError(f"unknown reason: {reason}")
    return coalesce(condition, lit(False))


def risk_score(reason: str) -> Column:
    """Score a triggered rule from 0 to 1. The amount rule scales with the z-score; the others always score 1."""
    return (
        least(lit(1.0), F.abs("z_score") / MAX_RISK_Z_SCORE)
        if reason == AMOUNT_ANOMALY
        else lit(1.0)
    )


def alert_id() -> Column:
    """Derive a deterministic id from the record and rule, so reprocessing replaces an alert instead of duplicating it."""
    return md5(concat_ws(":", "reason", "seq", "account_id", "transaction_id"))
