"""Inject labeled synthetic anomalies into real transactions to backtest the detection rules."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    get,
    least,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from txnrisk.config import (
    DEFAULT_INJECTION,
    DEFAULT_RULES,
    InjectionSettings,
    RuleSettings,
)
from txnrisk.operators.columns import aggregate_to_rows
from txnrisk.operators.detection import with_rule_flags, with_signals
from txnrisk.operators.history import account_folds, segment_by_arrival
from txnrisk.operators.running import with_preceding
from txnrisk.operators.validation import valid_transactions
from txnrisk.schemas import SEQUENCED_TRANSACTION

# Range of injected amounts (upper bound exclusive) and injected locations as (city, country).
INJECTED_AMOUNTS = (3000.0, 5000.0)
DISTANT_LOCATIONS = (
    ("Tokyo", "JP"),
    ("Paris", "FR"),
    ("Sydney", "AU"),
    ("Dubai", "AE"),
    ("London", "GB"),
)

_DOUBLE_BITS = 53


def _deterministic_uniform(seed: int, salt: str) -> Column:
    """Hash the transaction id to a uniform value in [0, 1) that is stable across resends, reruns and task retries."""
    hash_value = xxhash64(lit(seed).cast("long"), lit(salt), "transaction_id")
    return shiftrightunsigned(hash_value, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)


def inject_anomalies(
    log: DataFrame, settings: InjectionSettings = DEFAULT_INJECTION
) -> DataFrame:
    """Return valid transactions with large amounts and distant locations injected into independently sampled rows."""
    low, high = INJECTED_AMOUNTS
    amount = least(
        low + (high - low) * _deterministic_uniform(settings.seed, "amount"),
        lit(math.nextafter(high, low)),
    )
    locations = array(*(lit(list(location)) for location in DISTANT_LOCATIONS))
    location = get(
        locations,
        (_deterministic_uniform(settings.seed, "place") * len(DISTANT_LOCATIONS)).cast(
            "int"
        ),
    )
    labeled = valid_transactions(log).select(
        *SEQUENCED_TRANSACTION.names,
        (
            _deterministic_uniform(settings.seed, "alter amount") < settings.amount_rate
        ).alias("amount_injected"),
        (
            _deterministic_uniform(settings.seed, "alter place") < settings.geo_rate
        ).alias("geo_injected"),
    )
    return labeled.withColumns(
        {
            "amount": when(col("amount_injected"), amount).otherwise(col("amount")),
            "city": when(col("geo_injected"), location[0]).otherwise(col("city")),
            "country": when(col("geo_injected"), location[1]).otherwise(col("country")),
        }
    )


def backtest(
    log: DataFrame,
    injection: InjectionSettings = DEFAULT_INJECTION,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Inject anomalies and return transactions with injection and alert flags. Injected values affect later history."""
    minutes = settings.window_minutes
    history = with_preceding(
        inject_anomalies(log, injection),
        segment_by_arrival(log),
        account_folds(minutes),
    )
    return with_rule_flags(with_signals(history, minutes), settings).select(
        "seq",
        "account_id",
        "ts",
        "amount",
        "country",
        "amount_injected",
        "geo_injected",
        "velocity_alert",
        "amount_alert",
        "geo_alert",
    )


def detection_counts(backtest_results: DataFrame) -> DataFrame:
    """Count injected rows per anomaly type, and how many the corresponding rule detected and missed."""

    def build_aggregates(anomaly_type: str) -> dict[str, Column]:
        is_injected = col(f"{anomaly_type}_injected")
        is_flagged = col(f"{anomaly_type}_alert")
        return {
            "anomaly": lit(anomaly_type),
            "planted": count_if(is_injected),
            "caught": count_if(is_injected & is_flagged),
            "missed": count_if(is_injected & ~is_flagged),
        }

    return aggregate_to_rows(
        backtest_results, [build_aggregates("amount"), build_aggregates("geo")]
    )
