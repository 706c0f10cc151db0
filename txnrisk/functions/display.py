"""Severity bands and label formatting for the dashboard."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, format_number, lit, when

from txnrisk.functions.times import whole_seconds_between

# Minimum risk scores for the critical and warning severity bands.
CRITICAL_RISK = 0.9
WARNING_RISK = 0.7


def severity(risk_score: Column) -> Column:
    """Map a risk score to its severity band."""
    bands = when(risk_score >= CRITICAL_RISK, "risk-critical").when(
        risk_score >= WARNING_RISK, "risk-warning"
    )
    return bands.otherwise("risk-caution")


def _with_suffix(number: Column, suffix: str) -> Column:
    return concat(number.cast("long").cast("string"), lit(suffix))


def format_percent(fraction: Column) -> Column:
    """Format a fraction as an integer percentage, rounded half up: 0.625 becomes `63%`."""
    return _with_suffix(F.round(fraction * 100), "%")


def total_label(count: Column) -> Column:
    """Format an alert count, such as `12,345 total alerts`."""
    return concat(format_number(count, 0), lit(" total alerts"))


def age_label(timestamp: Column, as_of: datetime) -> Column:
    """Format age in the largest whole unit up to hours, such as `10m ago`. Times after `as_of` give negative seconds."""
    seconds = whole_seconds_between(timestamp, lit(as_of))
    return (
        when(seconds < 60, _with_suffix(seconds, "s ago"))
        .when(seconds < 3600, _with_suffix(seconds / 60, "m ago"))
        .otherwise(_with_suffix(seconds / 3600, "h ago"))
    )
