"""DuckDB SQL equivalents of the rule evaluation queries."""

from txnrisk.plans.detection_sql import (
    ALERTS_CTE,
    ALERTS_TEMPLATE,
    SIGNALS_CTE,
    SIGNALS_TEMPLATE,
    VALID_CTE,
    VERDICTS_CTE,
)

_RULE_FLAG_CTES = f"""{SIGNALS_CTE},
flags AS (
    SELECT *, coalesce(window_count >= 5, false) AS velocity_alert, coalesce(abs(z_score) > 3, false) AS amount_alert,
        coalesce(country <> last_country AND gap_minutes < 60, false) AS geo_alert
    FROM signals
)"""

_LABELLED_FLAG_CTES = f"""{_RULE_FLAG_CTES}, {VERDICTS_CTE},
judged AS (SELECT * FROM flags SEMI JOIN firsts USING (seq) JOIN verdicts USING (transaction_id))"""

_SIGNALS_PER_SETTING = SIGNALS_TEMPLATE.format(
    name="signals",
    source="valid, usable",
    keys="setting_id, account_id",
    order="seq",
    minutes="window_minutes",
)
_ALERTS_PER_SETTING = ALERTS_TEMPLATE.format(
    name="alerts",
    signals="signals",
    count="velocity_threshold",
    z="z_threshold",
    travel="max_travel_minutes",
)

SETTINGS_SWEEP = f"""
WITH {VALID_CTE},
usable AS (SELECT * FROM rule_settings WHERE window_minutes BETWEEN 1 AND 1000000),
{_SIGNALS_PER_SETTING},
{_ALERTS_PER_SETTING}
SELECT setting_id, reason, count(seq) AS alert_count, count(DISTINCT account_id) AS account_count
FROM (SELECT setting_id, unnest(['VELOCITY', 'AMOUNT_ANOMALY', 'IMPOSSIBLE_GEO']) AS reason FROM usable)
LEFT JOIN alerts USING (setting_id, reason)
GROUP BY ALL"""

CHANGE_IMPACT = f"""
WITH {ALERTS_CTE},
{SIGNALS_TEMPLATE.format(name="new_signals", source="valid", keys="account_id", order="seq", minutes=7)},
{ALERTS_TEMPLATE.format(name="new_alerts", signals="new_signals", count=6, z=3.5, travel=90)}
SELECT seq, reason, 'gained' AS impact, transaction_id, account_id, amount
FROM new_alerts ANTI JOIN alerts USING (seq, reason)
UNION ALL
SELECT seq, reason, 'lost', transaction_id, account_id, amount FROM alerts ANTI JOIN new_alerts USING (seq, reason)"""

RULE_OVERLAP = f"""
WITH {_RULE_FLAG_CTES}
SELECT velocity_alert, amount_alert, geo_alert, count(*) AS txn_count, count(DISTINCT account_id) AS account_count,
    sum(amount) AS total_amount
FROM flags GROUP BY ALL"""

_CONFUSION_MATRICES = " UNION ALL ".join(
    f"""
    SELECT '{reason}' AS reason,
        count(*) FILTER ({alert_condition} AND is_fraud) AS true_positives,
        count(*) FILTER ({alert_condition} AND NOT is_fraud) AS false_positives,
        count(*) FILTER (NOT {alert_condition} AND is_fraud) AS false_negatives,
        count(*) FILTER (NOT {alert_condition} AND NOT is_fraud) AS true_negatives
    FROM judged"""
    for reason, alert_condition in (
        ("VELOCITY", "velocity_alert"),
        ("AMOUNT_ANOMALY", "amount_alert"),
        ("IMPOSSIBLE_GEO", "geo_alert"),
        ("ANY", "(velocity_alert OR amount_alert OR geo_alert)"),
    )
)

RULE_QUALITY = f"""
WITH {_LABELLED_FLAG_CTES}
SELECT *, true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM ({_CONFUSION_MATRICES})"""

THRESHOLD_CURVE = f"""
WITH {_LABELLED_FLAG_CTES}
SELECT z_threshold, count(seq) AS flagged, count(*) FILTER (is_fraud) AS true_positives,
    true_positives / nullif(flagged, 0) AS precision_rate,
    true_positives / (SELECT nullif(count(*), 0) FROM judged WHERE is_fraud) AS recall_rate
FROM (SELECT range / 2 AS z_threshold FROM range(4, 21)) LEFT JOIN judged ON abs(z_score) > z_threshold
GROUP BY z_threshold"""

EVENT_TIME_REPLAY = f"""
WITH {ALERTS_CTE},
{SIGNALS_TEMPLATE.format(name="ideal_signals", source="firsts", keys="account_id", order="ts, seq", minutes=2)},
{ALERTS_TEMPLATE.format(name="ideal", signals="ideal_signals", count=5, z=3, travel=60)}
SELECT seq, reason, transaction_id, account_id,
    CASE WHEN ideal.risk_score IS NULL THEN 'arrival_only' WHEN alerts.risk_score IS NULL THEN 'replay_only'
         ELSE 'both' END AS status,
    alerts.risk_score AS arrival_risk, ideal.risk_score AS replay_risk
FROM alerts FULL JOIN ideal USING (seq, reason, transaction_id, account_id)"""

GRACE_REPORT = f"""
WITH {SIGNALS_CTE}
SELECT grace_seconds, count(seq) AS dropped_rows, count(DISTINCT account_id) AS dropped_accounts,
    dropped_rows / (SELECT nullif(count(*), 0) FROM valid) AS dropped_share
FROM (SELECT unnest([0, 10, 60, 600, 3600, 86400])::BIGINT AS grace_seconds)
LEFT JOIN signals ON clock_ms - window_ms - 120000 >= grace_seconds * 1000
GROUP BY grace_seconds"""

COUNTRY_CORRIDORS = f"""
WITH {SIGNALS_CTE}
SELECT last_country AS from_country, country AS to_country, count(*) AS move_count,
    count(DISTINCT account_id) AS account_count, count(*) FILTER (gap_minutes < 60) AS impossible_count,
    median((epoch_ms(ts) - epoch_ms(last_ts)) / 1000) AS median_gap_seconds
FROM signals WHERE country <> last_country GROUP BY ALL"""

STALE_PROFILE_IMPACT = f"""
WITH {ALERTS_CTE},
periods AS (
    SELECT *, max(floor(epoch_ms(record_ts) / 30000)) OVER (PARTITION BY account_id ORDER BY seq) AS period FROM signals
),
openers AS (SELECT * FROM periods QUALIFY row_number() OVER (PARTITION BY account_id, period ORDER BY seq) = 1),
stale_signals AS (
    SELECT own.seq, own.transaction_id, own.account_id, own.amount, own.country, own.window_count, opener.last_country,
        CASE WHEN opener.prior_stddev > 0 THEN (own.amount - opener.prior_avg) / opener.prior_stddev END AS z_score,
        trunc(floor((epoch_ms(own.ts) - epoch_ms(opener.last_ts)) / 1000) / 60) AS gap_minutes
    FROM periods own JOIN openers opener ON own.account_id = opener.account_id AND own.period = opener.period
),
{ALERTS_TEMPLATE.format(name="stale_alerts", signals="stale_signals", count=5, z=3, travel=60)}
SELECT seq, reason, 'gained' AS impact, transaction_id, account_id, amount
FROM stale_alerts ANTI JOIN alerts USING (seq, reason)
UNION ALL
SELECT seq, reason, 'lost', transaction_id, account_id, amount FROM alerts ANTI JOIN stale_alerts USING (seq, reason)"""

DETECTION_DELAY = f"""
WITH {ALERTS_CTE}, {VERDICTS_CTE},
frauds AS (SELECT * FROM firsts JOIN verdicts USING (transaction_id) WHERE is_fraud),
first_alerts AS (
    SELECT account_id, min(seq) AS alert_seq, first(ts ORDER BY seq) AS first_alert_at
    FROM alerts
    WHERE seq >= (SELECT min(seq) FROM frauds WHERE frauds.account_id = alerts.account_id)
    GROUP BY account_id
)
SELECT account_id, count(*) AS fraud_count, first(ts ORDER BY seq) AS first_fraud_at, first_alert_at,
    count(*) FILTER (alert_seq IS NULL OR seq < alert_seq) AS unnoticed_count,
    coalesce(sum(amount) FILTER (alert_seq IS NULL OR seq < alert_seq), 0) AS unnoticed_amount
FROM frauds LEFT JOIN first_alerts USING (account_id)
GROUP BY account_id, first_alert_at"""
