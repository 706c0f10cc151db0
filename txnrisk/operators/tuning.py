"""Rule evaluation: parameter sweeps, rule overlap, accuracy against review verdicts, and event-time replay."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import fields, replace
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    size,
    struct,
    try_divide,
    when,
)

from txnrisk.config import (
    AMOUNT_ANOMALY,
    DEFAULT_RULES,
    IMPOSSIBLE_GEO,
    MAX_WINDOW_MINUTES,
    REASONS,
    RULE_NAMES,
    VELOCITY,
    RuleSettings,
)
from txnrisk.functions import rules
from txnrisk.functions.times import SECOND_MS, period_start_ms
from txnrisk.operators import detection
from txnrisk.operators.columns import aggregate_to_rows, with_computed
from txnrisk.operators.folds import Fold, Greatest, Latest, Moments, PreviousRow
from txnrisk.operators.history import (
    account_folds,
    segment_by_arrival,
    velocity_window,
    with_history,
)
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments
from txnrisk.operators.validation import deduplicate_transactions, valid_transactions
from txnrisk.operators.verdicts import join_verdicts
from txnrisk.schemas import LONG, STRING, build_struct
from txnrisk.session import checkpointed, get_unique_work_dir
from txnrisk.sources.outputs import AppendOnlyLog

ALERT_LOAD_SCHEMA = build_struct(
    setting_id=LONG, reason=STRING, alert_count=LONG, account_count=LONG
)

Z_THRESHOLDS = tuple(i / 2 for i in range(4, 21))

# Maximum number of candidate settings and distinct window lengths evaluated in one pass of a sweep.
SETTINGS_PER_PASS = 512
WINDOWS_PER_PASS = 16

# The `RuleSettings` field that holds each rule's threshold.
_THRESHOLD_FIELDS = {
    VELOCITY: "velocity_threshold",
    AMOUNT_ANOMALY: "z_threshold",
    IMPOSSIBLE_GEO: "max_travel_minutes",
}

PROFILE_REFRESH_SECONDS = 30


def _profile_folds() -> dict[str, Fold]:
    return {"spending": Moments("amount"), "previous": PreviousRow("ts", "country")}


def _profile_signals() -> dict[str, Column]:
    return {
        "z_score": detection.z_score_against("spending"),
        "travel_minutes": detection.travel_since_previous(),
    }


def _window_folds_and_signals(
    candidates: Iterable[RuleSettings],
) -> tuple[dict[str, Fold], dict[str, Column]]:
    """Build a fold and its count expression for each distinct window length among the candidates."""
    windows = {
        _count_column(settings): settings.window_minutes for settings in candidates
    }
    folds = {name: velocity_window(minutes) for name, minutes in windows.items()}
    return folds, {name: fold.count(col(name)) for name, fold in folds.items()}


def _compute_candidate_signals(
    log: DataFrame, candidates: Iterable[RuleSettings]
) -> DataFrame:
    """Compute the signals for all candidates in a single shuffle. Only the window count depends on the settings."""
    folds, counts = _window_folds_and_signals(candidates)
    return with_computed(
        with_history(log, _profile_folds() | folds), _profile_signals() | counts
    )


def _count_column(settings: RuleSettings) -> str:
    return f"window_count_{settings.window_minutes}"


def _fires(reason: str, settings: RuleSettings) -> Column:
    return rules.is_triggered(reason, settings, _count_column(settings))


def iter_candidate_settings(
    settings_df: DataFrame,
) -> Iterator[tuple[int, RuleSettings]]:
    """Yield `(setting_id, settings)` pairs ordered by window length, skipping rows with an invalid window length."""
    valid_settings = settings_df.filter(
        col("window_minutes").between(1, MAX_WINDOW_MINUTES)
    ).orderBy("window_minutes")
    for row in valid_settings.toLocalIterator():
        yield row.setting_id, RuleSettings(
            *(row[field.name] for field in fields(RuleSettings))
        )


def _batch_candidates(
    candidates: Iterable[tuple[int, RuleSettings]],
) -> Iterator[dict[int, RuleSettings]]:
    batch, windows = {}, set()
    for setting_id, settings in candidates:
        if (
            len(batch) == SETTINGS_PER_PASS
            or len(windows | {settings.window_minutes}) > WINDOWS_PER_PASS
        ):
            yield batch
            batch, windows = {}, set()
        batch[setting_id] = settings
        windows.add(settings.window_minutes)
    if batch:
        yield batch


def settings_sweep(
    log: DataFrame, candidates: Iterable[tuple[int, RuleSettings]]
) -> DataFrame:
    """Count the alerts and alerted accounts that each candidate would have produced, per rule.

    Candidates are batched, so any number is supported. When there are multiple batches, they share one checkpoint of
    the amount and travel signals, and each batch writes out its result.
    """
    batches = _batch_candidates(candidates)
    first_batches = list(islice(batches, 2))
    if len(first_batches) == 1:
        return _alert_loads(
            _compute_candidate_signals(log, first_batches[0].values()), first_batches[0]
        )
    results = AppendOnlyLog(
        log.sparkSession,
        get_unique_work_dir(log.sparkSession, "sweep"),
        ALERT_LOAD_SCHEMA,
    )
    if first_batches:
        scored = checkpointed(
            _compute_candidate_signals(log, []).select(
                "account_id", "seq", "ts", *_profile_signals()
            )
        )
        segments = segment_by_arrival(log)
        for batch in chain(first_batches, batches):
            folds, counts = _window_folds_and_signals(batch.values())
            results.append(
                _alert_loads(
                    with_computed(with_preceding(scored, segments, folds), counts),
                    batch,
                )
            )
    return results.read()


def _sort_settings_per_signal(
    candidates: Mapping[int, RuleSettings],
) -> list[tuple[str, list[int]]]:
    """Return `(reason, setting_ids)` per signal, sorted so that a setting fires only if all earlier ones do."""
    signal_groups: dict[tuple[str, int], list[int]] = {}
    for reason, field_name in _THRESHOLD_FIELDS.items():
        thresholds = {
            setting_id: getattr(settings, field_name)
            for setting_id, settings in candidates.items()
        }
        sorted_ids = sorted(
            thresholds,
            key=lambda setting_id: (
                math.isnan(thresholds[setting_id]),
                thresholds[setting_id],
            ),
        )
        for setting_id in (
            reversed(sorted_ids) if reason == IMPOSSIBLE_GEO else sorted_ids
        ):
            window = candidates[setting_id].window_minutes if reason == VELOCITY else 0
            signal_groups.setdefault((reason, window), []).append(setting_id)
    return [(reason, setting_ids) for (reason, _), setting_ids in signal_groups.items()]


def _count_firing_settings(
    reason: str, sorted_settings: Sequence[RuleSettings]
) -> Column:
    """Count the settings under which the rule fires for a row. Settings must be ordered most sensitive first."""
    field_name = _THRESHOLD_FIELDS[reason]
    most_sensitive = sorted_settings[0]
    thresholds = lit([getattr(settings, field_name) for settings in sorted_settings])
    triggered = F.filter(
        thresholds,
        lambda threshold: _fires(
            reason, replace(most_sensitive, **{field_name: threshold})
        ),
    )
    return when(_fires(reason, most_sensitive), size(triggered)).otherwise(0)


def _alert_loads(
    signals: DataFrame, candidates: Mapping[int, RuleSettings]
) -> DataFrame:
    """Count alerts and alerted accounts per candidate and rule.

    Each transaction is reduced to the number of settings it triggers (`height`) in each signal group (`ladder`), so
    the shuffle size does not grow with the number of settings. `rung` is a setting's 1-based position in its group.
    """
    signal_groups = _sort_settings_per_signal(candidates)
    trigger_counts = array(
        *(
            _count_firing_settings(
                reason, [candidates[setting_id] for setting_id in setting_ids]
            )
            for reason, setting_ids in signal_groups
        )
    )
    max_trigger_count = F.max("height").over(Window.partitionBy("ladder", "account_id"))
    histogram = (
        signals.select(
            "account_id", posexplode(trigger_counts).alias("ladder", "height")
        )
        .filter(col("height") > 0)
        .groupBy("ladder", "account_id", "height")
        .count()
        .withColumn("is_highest", col("height") == max_trigger_count)
        .groupBy("ladder", "height")
        .agg(
            F.sum("count").alias("alert_count"),
            count_if("is_highest").alias("account_count"),
        )
    )
    setting_positions = [
        {
            "setting_id": setting_id,
            "reason": reason,
            "ladder": group_index,
            "rung": position,
        }
        for group_index, (reason, setting_ids) in enumerate(signal_groups)
        for position, setting_id in enumerate(setting_ids, 1)
    ]
    is_triggered = col("height") >= col("rung")
    return (
        signals.sparkSession.createDataFrame(pa.Table.from_pylist(setting_positions))
        .join(histogram, "ladder", "left")
        .groupBy("setting_id", "reason")
        .agg(
            *(
                F.sum(when(is_triggered, col(name)).otherwise(0)).alias(name)
                for name in ALERT_LOAD_SCHEMA.names[2:]
            )
        )
    )


def change_impact(
    log: DataFrame, current: RuleSettings, candidate: RuleSettings
) -> DataFrame:
    """Return the alerts that would be `gained` or `lost` by switching from the current settings to the candidate."""
    outcomes = {
        reason: (_fires(reason, current), _fires(reason, candidate))
        for reason in REASONS
    }
    return _changed_alerts(
        _compute_candidate_signals(log, [current, candidate]), outcomes
    )


def stale_profile_impact(
    log: DataFrame,
    refresh_seconds: int = PROFILE_REFRESH_SECONDS,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Return the alerts `gained` or `lost` when profiles refresh only every `refresh_seconds` of record time.

    This models the staleness caused by caching profiles or reading them back from their topic. All of an account's
    payments in a refresh period are scored against the profile seen by its first payment in that period.
    """
    segments = segment_by_arrival(log)
    period = period_start_ms("record_ts", refresh_seconds * SECOND_MS)
    conditions = {
        reason: rules.is_triggered(reason, settings)
        for reason in (AMOUNT_ANOMALY, IMPOSSIBLE_GEO)
    }
    is_new_period = isnull("last_period") | (period > col("last_period"))
    history = with_preceding(
        valid_transactions(log),
        segments,
        {**_profile_folds(), "last_period": Greatest(period)},
    )
    fresh = history.withColumns(_profile_signals()).select(
        *("seq", "transaction_id", "account_id", "amount", "country", "ts"),
        *(
            condition.alias(f"fresh_{reason}")
            for reason, condition in conditions.items()
        ),
        when(is_new_period, struct("seq", "spending", "previous")).alias("refreshed"),
    )
    cached_profile = coalesce("refreshed", "last_refreshed")
    stale = with_preceding(
        fresh, segments, {"last_refreshed": Latest("refreshed")}, costly_rows=True
    )
    stale = stale.withColumns(
        {name: cached_profile[name] for name in ("spending", "previous")}
    )
    outcomes = {
        reason: (col(f"fresh_{reason}"), condition)
        for reason, condition in conditions.items()
    }
    return _changed_alerts(with_computed(stale, _profile_signals()), outcomes)


def _changed_alerts(
    scored: DataFrame, outcomes: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Return one row per transaction and reason where the before and after `outcomes` differ."""

    def build_change_struct(reason: str, before: Column, after: Column) -> Column:
        impact = when(after & ~before, "gained").when(before & ~after, "lost")
        return struct(lit(reason).alias("reason"), impact.alias("impact"))

    changes = inline(
        array(
            *(build_change_struct(reason, *pair) for reason, pair in outcomes.items())
        )
    )
    return scored.select(
        "seq", changes, "transaction_id", "account_id", "amount"
    ).filter(isnotnull("impact"))


def rule_overlap(log: DataFrame, settings: RuleSettings = DEFAULT_RULES) -> DataFrame:
    """Count transactions and accounts and sum amounts per combination of triggered rules, including none."""
    return (
        detection.flag_transactions(log, settings)
        .groupBy(*(f"{name}_alert" for name in RULE_NAMES.values()))
        .agg(
            count("*").alias("txn_count"),
            count_distinct("account_id").alias("account_count"),
            F.sum("amount").alias("total_amount"),
        )
    )


def rule_quality(
    log: DataFrame, labels: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Compute the confusion matrix, precision and recall on labelled transactions, per rule and for `ANY` rule."""
    flags = {reason: col(f"{name}_alert") for reason, name in RULE_NAMES.items()}
    flagged = detection.flag_transactions(log, settings)
    labelled = join_verdicts(
        flagged.select("transaction_id", "seq", *flags.values()), labels
    )
    is_fraud = col("is_fraud")
    metric_rows = [
        {
            "reason": lit(reason),
            "true_positives": count_if(is_flagged & is_fraud),
            "false_positives": count_if(is_flagged & ~is_fraud),
            "false_negatives": count_if(~is_flagged & is_fraud),
            "true_negatives": count_if(~is_flagged & ~is_fraud),
            **_precision_recall(is_flagged),
        }
        for reason, is_flagged in {**flags, "ANY": greatest(*flags.values())}.items()
    ]
    return aggregate_to_rows(labelled, metric_rows)


def threshold_curve(
    log: DataFrame, labels: DataFrame, thresholds: Sequence[float] = Z_THRESHOLDS
) -> DataFrame:
    """Compute the amount rule's precision and recall on labelled transactions at each of the `thresholds`."""
    labelled = join_verdicts(
        detection.with_z_score(log).select("transaction_id", "seq", "z_score"), labels
    )

    def build_metrics(threshold: float) -> dict[str, Column]:
        is_flagged = F.abs("z_score") > threshold
        return {
            "z_threshold": lit(float(threshold)),
            "flagged": count_if(is_flagged),
            "true_positives": count_if(is_flagged & col("is_fraud")),
            **_precision_recall(is_flagged),
        }

    return aggregate_to_rows(
        labelled, [build_metrics(threshold) for threshold in thresholds]
    )


def _precision_recall(is_flagged: Column) -> dict[str, Column]:
    true_positives = count_if(is_flagged & col("is_fraud"))
    return {
        "precision_rate": try_divide(true_positives, count_if(is_flagged)),
        "recall_rate": try_divide(true_positives, count_if("is_fraud")),
    }


def event_time_replay(
    log: DataFrame, settings: RuleSettings = DEFAULT_RULES
) -> DataFrame:
    """Compare alerts from the log in arrival order with those from a deduplicated replay in event-time order."""
    time_order = ["ts", "seq"]
    segments = Segments.plan(log, ["account_id"], time_order)
    deduplicated = deduplicate_transactions(
        log, "account_id", "amount", "country", "ts"
    )
    history = with_preceding(
        deduplicated,
        segments,
        account_folds(settings.window_minutes, time_order),
        costly_rows=True,
    )
    replay_alerts = detection.raise_alerts(
        detection.with_signals(history, settings.window_minutes), settings
    )
    arrival_alerts = detection.detect(log, settings)

    join_keys = ["seq", "reason", "transaction_id", "account_id"]
    status = when(isnull("replay_risk"), "arrival_only").when(
        isnull("arrival_risk"), "replay_only"
    )
    return (
        arrival_alerts.select(*join_keys, col("risk_score").alias("arrival_risk"))
        .join(
            replay_alerts.select(*join_keys, col("risk_score").alias("replay_risk")),
            join_keys,
            "full",
        )
        .select(
            *join_keys,
            status.otherwise("both").alias("status"),
            "arrival_risk",
            "replay_risk",
        )
    )
