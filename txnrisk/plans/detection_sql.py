"""DuckDB SQL equivalents of the batch detection plans, plus fragments shared with the other SQL modules."""

VALID_CTE = """
valid AS (
    SELECT * FROM txn_log
    WHERE transaction_id IS NOT NULL AND account_id IS NOT NULL AND isfinite(amount) AND currency IS NOT NULL
      AND merchant IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND ts IS NOT NULL
),
firsts AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq) = 1)"""

VERDICTS_CTE = """
verdicts AS (
    SELECT transaction_id, bool_or(is_fraud) AS is_fraud FROM txn_labels WHERE is_fraud IS NOT NULL GROUP BY ALL
)"""

SIGNALS_TEMPLATE = """
{name} AS (
    SELECT *,
        CASE WHEN prior_stddev > 0 THEN (amount - prior_avg) / prior_stddev WHEN prior_count > 0 THEN 0 END AS z_score,
        trunc(floor((epoch_ms(ts) - epoch_ms(last_ts)) / 1000) / 60)::BIGINT AS gap_minutes,
        coalesce(clock_ms >= window_ms + {minutes} * 60000, false) AS is_late,
        CASE WHEN NOT is_late THEN number_in_window END AS window_count
    FROM (
        SELECT *,
            count(*) OVER earlier AS prior_count,
            avg(amount) OVER earlier AS prior_avg,
            CASE WHEN min(amount) OVER earlier = max(amount) OVER earlier THEN 0
                 ELSE stddev_pop(amount) OVER earlier END AS prior_stddev,
            max(epoch_ms(ts)) OVER earlier AS clock_ms,
            lag(amount) OVER account AS last_amount,
            lag(city) OVER account AS last_city,
            lag(country) OVER account AS last_country,
            lag(ts) OVER account AS last_ts,
            row_number() OVER (PARTITION BY {keys}, window_ms ORDER BY {order}) AS number_in_window
        FROM (
            SELECT *, floor(epoch_ms(ts) / ({minutes} * 60000))::BIGINT * {minutes} * 60000 AS window_ms FROM {source}
        )
        WINDOW account AS (PARTITION BY {keys} ORDER BY {order}),
               earlier AS (PARTITION BY {keys} ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    )
)"""

ALERTS_TEMPLATE = """
{name} AS (
    SELECT *, 'VELOCITY' AS reason, 1::DOUBLE AS risk_score FROM {signals} WHERE window_count >= {count}
    UNION ALL
    SELECT *, 'AMOUNT_ANOMALY', least(1, abs(z_score) / 10) FROM {signals} WHERE abs(z_score) > {z}
    UNION ALL
    SELECT *, 'IMPOSSIBLE_GEO', 1 FROM {signals} WHERE country <> last_country AND gap_minutes < {travel}
)"""

SIGNALS_CTE = f"""{VALID_CTE},
{SIGNALS_TEMPLATE.format(name="signals", source="valid", keys="account_id", order="seq", minutes=2)}"""

ALERTS_CTE = f"""{SIGNALS_CTE},
{ALERTS_TEMPLATE.format(name="alerts", signals="signals", count=5, z=3, travel=60)}"""

FINDING_COLUMNS = (
    "seq, reason, transaction_id, account_id, risk_score, ts AS detected_at"
)

WINDOW_START = "make_timestamptz(window_ms * 1000) AS window_start"
WINDOW_END = "make_timestamptz((window_ms + 120000) * 1000) AS window_end"

FRAUD_ALERTS = f"""
WITH {ALERTS_CTE}
SELECT seq, md5(concat_ws(':', reason, seq, account_id, transaction_id)) AS alert_id, transaction_id, account_id,
    reason, risk_score, ts AS detected_at
FROM alerts"""

FRAUD_FINDINGS = f"WITH {ALERTS_CTE} SELECT {FINDING_COLUMNS} FROM alerts"

VELOCITY_WINDOWS = f"""
WITH {SIGNALS_CTE}
SELECT account_id, {WINDOW_START}, {WINDOW_END},
    count(*) FILTER (NOT is_late) AS txn_count,
    count(*) FILTER (is_late) AS late_count,
    arg_max(transaction_id, seq) FILTER (NOT is_late) AS last_transaction_id
FROM signals GROUP BY account_id, window_ms"""

VELOCITY_RUNNING_COUNTS = f"""
WITH {SIGNALS_CTE}
SELECT seq, transaction_id, account_id, {WINDOW_START}, is_late, window_count AS running_count FROM signals"""

VELOCITY_ALERTS = f"""
WITH {ALERTS_CTE} SELECT {FINDING_COLUMNS}, {WINDOW_START}, window_count AS txn_count FROM alerts WHERE reason = 'VELOCITY'"""

PARTITION_CLOCK_ALERTS = f"""
WITH {VALID_CTE},
on_time AS (
    SELECT *, floor(epoch_ms(record_ts) / 120000)::BIGINT * 120000 AS window_ms FROM valid
    QUALIFY max(epoch_ms(record_ts)) OVER (PARTITION BY log_partition ORDER BY seq) < window_ms + 120000
)
SELECT seq, transaction_id, account_id, log_partition, {WINDOW_START},
    row_number() OVER (PARTITION BY log_partition, account_id, window_ms ORDER BY seq) AS txn_count
FROM on_time QUALIFY txn_count >= 5"""

SLIDING_VELOCITY_ALERTS = f"""
WITH {SIGNALS_CTE}
SELECT seq, transaction_id, account_id, ts,
    count(*) OVER (PARTITION BY account_id ORDER BY epoch_ms(ts) RANGE BETWEEN 119999 PRECEDING AND 1 PRECEDING)
        + row_number() OVER (PARTITION BY account_id, ts ORDER BY seq) AS recent_count,
    coalesce(window_count < 5, true) AS missed_by_fixed_window
FROM signals QUALIFY recent_count >= 5"""

AMOUNT_ZSCORES = f"""
WITH {SIGNALS_CTE}
SELECT seq, transaction_id, account_id, amount, prior_count, prior_avg, prior_stddev, z_score
FROM signals WHERE prior_count > 0"""

AMOUNT_ALERTS = f"WITH {ALERTS_CTE} SELECT {FINDING_COLUMNS}, amount, z_score FROM alerts WHERE reason = 'AMOUNT_ANOMALY'"

ROLLING_AMOUNT_ZSCORES = f"""
WITH {VALID_CTE}
SELECT *, CASE WHEN baseline_stddev > 0 THEN (amount - baseline_avg) / baseline_stddev ELSE 0 END AS z_score
FROM (
    SELECT seq, account_id, amount,
        count(*) OVER span AS baseline_count,
        avg(amount) OVER span AS baseline_avg,
        CASE WHEN min(amount) OVER span = max(amount) OVER span THEN 0
             ELSE stddev_pop(amount) OVER span END AS baseline_stddev
    FROM valid
    WINDOW span AS (PARTITION BY account_id ORDER BY epoch_ms(ts) RANGE BETWEEN 604800000 PRECEDING AND 1 PRECEDING)
)"""

GEO_TRANSITIONS = f"""
WITH {SIGNALS_CTE}
SELECT seq, account_id, city, country, last_city, last_country, last_ts, gap_minutes,
    country <> last_country AS country_changed
FROM signals WHERE prior_count > 0"""

GEO_ALERTS = f"WITH {ALERTS_CTE} SELECT {FINDING_COLUMNS}, last_country, country FROM alerts WHERE reason = 'IMPOSSIBLE_GEO'"
