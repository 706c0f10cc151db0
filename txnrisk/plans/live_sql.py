"""DuckDB SQL queries for the final output of streaming jobs that have no batch equivalent."""

from txnrisk.plans.alerts_sql import (
    COUNTS_PER_RULE,
    LATEST_VERSIONS_CTE,
    MERGED_ALERTS,
    SEVERITY,
)
from txnrisk.plans.detection_sql import ALERTS_CTE, VALID_CTE, VELOCITY_WINDOWS
from txnrisk.plans.profiles_sql import PROFILES

ACCOUNT_STATUS = f"""
WITH {ALERTS_CTE}, {PROFILES}
SELECT account_id, txn_count AS profile_updates, txn_count, avg_amount, stddev, profiles.last_country,
    {COUNTS_PER_RULE}
FROM profiles LEFT JOIN alerts USING (account_id) GROUP BY ALL"""

NON_EMPTY_VELOCITY_WINDOWS = (
    f"SELECT * EXCLUDE (late_count) FROM ({VELOCITY_WINDOWS}) WHERE txn_count > 0"
)

DEDUPLICATED_TRANSACTIONS = (
    f"WITH {VALID_CTE} SELECT * EXCLUDE (log_partition, record_ts) FROM firsts"
)

CONSUMED_ALERTS = f"SELECT * EXCLUDE (outcome) FROM ({MERGED_ALERTS})"

LIVE_COUNTS = f"""
WITH {LATEST_VERSIONS_CTE}
SELECT reason, {SEVERITY}, count(*) AS alert_count, count(*) / sum(count(*)) OVER () AS share
FROM latest_versions GROUP BY reason, severity"""

NOTIFICATIONS = """
WITH RECURSIVE
numbered AS MATERIALIZED (
    SELECT *, epoch_ms(detected_at) AS at_ms, row_number() OVER (PARTITION BY account_id, reason ORDER BY seq) AS n
    FROM alert_log
),
passed(account_id, reason, n, at_ms, suppressed_before) AS (
    SELECT account_id, reason, n, at_ms, 0::BIGINT FROM numbered WHERE n = 1
    UNION ALL
    SELECT account_id, reason, min(later.n), arg_min(later.at_ms, later.n), min(later.n - passed.n - 1)
    FROM passed JOIN numbered later USING (account_id, reason)
    WHERE later.n > passed.n AND later.at_ms >= passed.at_ms + 1800000
    GROUP BY account_id, reason
)
SELECT seq, alert_id, account_id, reason, detected_at, suppressed_before
FROM passed JOIN numbered USING (account_id, reason, n)"""

ENRICHED_ALERTS = f"""
WITH {VALID_CTE}
SELECT a.seq AS alert_seq, t.seq AS txn_seq, alert_id, a.transaction_id, reason, amount, merchant, country
FROM alert_log a LEFT JOIN valid t
    ON a.transaction_id = t.transaction_id AND epoch_ms(a.record_ts) - epoch_ms(t.record_ts) BETWEEN 0 AND 3600000"""

HOURLY_TRAFFIC = f"""
WITH {VALID_CTE}
SELECT make_timestamptz(floor(epoch_ms(record_ts) / 3600000)::BIGINT * 3600000000) AS window_start, log_partition,
    count(*) AS record_count, count(*) FILTER (seq NOT IN (SELECT seq FROM valid)) AS invalid_count,
    max(epoch_ms(record_ts) - epoch_ms(ts)) AS max_lag_ms
FROM txn_log
GROUP BY window_start, log_partition"""
