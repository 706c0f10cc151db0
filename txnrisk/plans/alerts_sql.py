"""DuckDB reference SQL for the stored alert queries."""

from txnrisk.plans.detection_sql import ALERTS_CTE, SIGNALS_CTE, VALID_CTE, VERDICTS_CTE

SEVERITY = """CASE WHEN risk_score >= 0.9::DOUBLE THEN 'risk-critical'
    WHEN risk_score >= 0.7::DOUBLE THEN 'risk-warning' ELSE 'risk-caution' END AS severity"""

_RISK_LABEL = "round(risk_score * 100)::BIGINT || '%' AS risk_label"

COUNTS_PER_RULE = """count(*) FILTER (reason = 'VELOCITY') AS velocity_alerts,
    count(*) FILTER (reason = 'AMOUNT_ANOMALY') AS amount_alerts,
    count(*) FILTER (reason = 'IMPOSSIBLE_GEO') AS geo_alerts"""

LATEST_VERSIONS_CTE = """
latest_versions AS (
    SELECT * EXCLUDE (seq, record_ts) FROM alert_log
    QUALIFY row_number() OVER (PARTITION BY alert_id ORDER BY seq DESC) = 1
)"""

ALERTS_OF_ACCOUNT = "SELECT * FROM stored_alerts WHERE account_id = 'acct_000000001'"

ALERTS_OF_REASON_AND_RISK = "SELECT * FROM stored_alerts WHERE reason = 'AMOUNT_ANOMALY' AND risk_score * 100 >= 57"

ALERTS_PAGE = """
SELECT listed.*, totals.*
FROM (SELECT count(*) AS total_elements, (count(*) + 19) // 20 AS total_pages FROM stored_alerts) totals
LEFT JOIN (
    SELECT row_number() OVER (ORDER BY detected_at DESC NULLS LAST, alert_id) AS list_position, *
    FROM stored_alerts QUALIFY list_position BETWEEN 41 AND 60
) listed ON list_position <= total_elements"""

ACCOUNT_DRILLDOWN = """
SELECT lookup_id,
    row_number() OVER (PARTITION BY lookup_id ORDER BY
        CASE WHEN sort_order = 'asc' THEN sort_rank ELSE -sort_rank END NULLS LAST, alert_id) AS list_position,
    alert_id, transaction_id, account_id, reason, risk_score, detected_at, account_total
FROM (
    SELECT *, count(*) OVER (PARTITION BY lookup_id) AS account_total,
        CASE WHEN sort_column = 'risk_score' THEN rank() OVER (ORDER BY risk_score)
             WHEN sort_column = 'reason' THEN if(reason IS NULL, NULL, rank() OVER (ORDER BY reason))
             ELSE epoch_ms(detected_at) END AS sort_rank
    FROM alert_lookups JOIN stored_alerts USING (account_id) WHERE account_id <> ''
)
WHERE (coalesce(reason_filter, '') IN ('', 'ALL') OR reason = reason_filter)
  AND (min_risk_pct IS NULL OR risk_score * 100 >= min_risk_pct)"""

LATEST_ALERTS = f"""
SELECT row_number() OVER (ORDER BY seq DESC) AS list_position, seq, alert_id, account_id, reason, detected_at,
    {SEVERITY}, {_RISK_LABEL}
FROM alert_log QUALIFY list_position <= 50"""

REASON_CHART = """
SELECT *, alert_count / total_alerts AS share, round(share * 100)::BIGINT || '%' AS share_label,
    format('{:,} total alerts', total_alerts) AS total_label
FROM (
    SELECT reason, count(*) AS alert_count, (sum(count(*)) OVER ())::BIGINT AS total_alerts
    FROM stored_alerts GROUP BY reason
)"""

ALERT_REPORT = f"""
SELECT alert_id, account_id, reason, {SEVERITY}, {_RISK_LABEL},
    CASE WHEN age < 60 THEN age || 's ago' WHEN age < 3600 THEN age // 60 || 'm ago' ELSE age // 3600 || 'h ago' END
        AS age_label
FROM (
    SELECT *, floor((epoch_ms(TIMESTAMP '2026-03-30 18:00:00') - epoch_ms(detected_at)) / 1000)::BIGINT AS age
    FROM stored_alerts
)"""

ACCOUNT_RANKING = f"""
SELECT account_id, count(*) AS alert_count, {COUNTS_PER_RULE}, max(detected_at) AS last_detected_at,
    rank() OVER (ORDER BY count(*) DESC) AS count_rank
FROM stored_alerts WHERE account_id IS NOT NULL GROUP BY account_id"""

DAILY_TREND = f"""
WITH days AS (
    SELECT epoch_ms(epoch_ms(detected_at))::DATE AS alert_date, reason, {SEVERITY}, count(*) AS alert_count,
        count(DISTINCT account_id) AS account_count, avg(risk_score) AS avg_risk
    FROM stored_alerts WHERE detected_at IS NOT NULL GROUP BY ALL
)
SELECT today.*, today.alert_count - coalesce(eve.alert_count, 0) AS count_change
FROM days today LEFT JOIN days eve ON eve.alert_date = today.alert_date - 1
    AND eve.reason IS NOT DISTINCT FROM today.reason AND eve.severity = today.severity"""

REVIEW_SAMPLE = f"""
SELECT * EXCLUDE (detected_at), count(*) OVER (PARTITION BY reason, severity) AS stratum_size,
    stratum_size / least(stratum_size, 25) AS sample_weight
FROM (SELECT *, {SEVERITY} FROM stored_alerts)
QUALIFY row_number() OVER (PARTITION BY reason, severity ORDER BY sha256(alert_id)) <= 25"""

ALERT_CASES = """
WITH spaced AS (
    SELECT *, epoch_ms(detected_at) - lag(epoch_ms(detected_at)) OVER (PARTITION BY account_id ORDER BY detected_at)
        AS gap_ms
    FROM stored_alerts WHERE account_id IS NOT NULL AND detected_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (gap_ms >= 1800000) OVER (PARTITION BY account_id ORDER BY detected_at) AS case_number
    FROM spaced
)
SELECT account_id, min(detected_at) AS opened_at, max(detected_at) AS last_alert_at, count(*) AS alert_count,
    count(DISTINCT transaction_id) AS transaction_count, count(DISTINCT reason) AS reason_count,
    max(risk_score) AS max_risk
FROM numbered GROUP BY account_id, case_number"""

ALERT_EVIDENCE = f"""
WITH {SIGNALS_CTE}
SELECT alert_id, reason, risk_score, seq AS txn_seq, amount, merchant, country, ts, last_amount AS previous_amount,
    last_country AS previous_country, last_ts AS previous_ts
FROM stored_alerts LEFT JOIN (SELECT * FROM signals SEMI JOIN firsts USING (seq)) USING (transaction_id)"""

REVIEW_QUEUE = f"""
WITH {VALID_CTE}, {VERDICTS_CTE},
alerted AS (
    SELECT transaction_id, min(account_id) AS alerted_account, count(*) AS alert_count, max(risk_score) AS max_risk
    FROM stored_alerts WHERE transaction_id IS NOT NULL GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY max_risk * abs(amount) DESC NULLS LAST, transaction_id) AS queue_position,
    transaction_id, coalesce(account_id, alerted_account) AS account_id, amount, alert_count, max_risk,
    max_risk * abs(amount) AS exposure
FROM alerted LEFT JOIN firsts USING (transaction_id) ANTI JOIN verdicts USING (transaction_id)"""

MERCHANT_ALERT_RATES = f"""
WITH {VALID_CTE}
SELECT lower(trim(merchant, ' ')) AS merchant_key, count(*) AS txn_count, count(DISTINCT account_id) AS account_count,
    count(*) FILTER (is_alerted) AS alerted_count, coalesce(sum(amount) FILTER (is_alerted), 0) AS alerted_amount,
    alerted_count / txn_count AS alert_rate
FROM (SELECT *, transaction_id IN (SELECT transaction_id FROM stored_alerts) AS is_alerted FROM firsts)
GROUP BY merchant_key"""

MERGED_ALERTS = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT fresh.*,
    CASE WHEN kept.alert_id IS NULL THEN 'inserted' WHEN fresh IS DISTINCT FROM kept THEN 'updated' ELSE 'same' END
        AS outcome
FROM latest_versions fresh LEFT JOIN stored_alerts kept ON fresh.alert_id = kept.alert_id
UNION ALL
SELECT *, 'untouched' FROM stored_alerts ANTI JOIN alert_log USING (alert_id)"""

DEDUPLICATED_ALERTS = """
SELECT *, count(*) OVER (PARTITION BY transaction_id, reason) AS copies
FROM stored_alerts WHERE transaction_id IS NOT NULL AND reason IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY transaction_id, reason ORDER BY detected_at NULLS LAST, alert_id) = 1
UNION ALL
SELECT *, 1 FROM stored_alerts WHERE transaction_id IS NULL OR reason IS NULL"""

ALERT_RECONCILIATION = f"""
WITH {ALERTS_CTE}
SELECT transaction_id, reason, coalesce(fresh.n, 0) AS expected_count, coalesce(kept.n, 0) AS stored_count,
    CASE WHEN stored_count = 0 THEN 'missing' WHEN expected_count = 0 THEN 'extra'
         WHEN stored_count = expected_count THEN 'matched' ELSE 'count_differs' END AS status,
    fresh.risk AS expected_risk, kept.risk AS stored_risk
FROM (SELECT transaction_id, reason, count(*) AS n, max(risk_score) AS risk FROM alerts GROUP BY ALL) fresh
FULL JOIN (
    SELECT transaction_id, reason, count(*) AS n, max(risk_score) AS risk FROM stored_alerts
    WHERE transaction_id IS NOT NULL AND reason IS NOT NULL GROUP BY ALL
) kept USING (transaction_id, reason)"""
