"""DuckDB SQL equivalents of the profile plans."""

from txnrisk.plans.detection_sql import FINDING_COLUMNS, VALID_CTE

_STDDEV_EXPR = "CASE WHEN min(amount) = max(amount) THEN 0 ELSE stddev_pop(amount) END"

PROFILES = f"""
profiles AS (
    SELECT account_id, count(*) AS txn_count, sum(amount) AS total_amount, avg(amount) AS avg_amount,
        {_STDDEV_EXPR} AS stddev, arg_max(ts, seq) AS last_updated, arg_max(city, seq) AS last_city,
        arg_max(country, seq) AS last_country, arg_max(ts, seq) AS last_transaction_ts,
        stddev * stddev * txn_count AS sum_squared_diff, max(seq) AS last_seq
    FROM valid GROUP BY account_id
)"""

_CURRENT_PROFILES_CTE = """
current_profiles AS (
    SELECT * FROM profile_log
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seq DESC) = 1 AND NOT is_deleted
)"""

_PROFILE_ALERTS_CTE = """
alerts AS (
    SELECT *, 'AMOUNT_ANOMALY' AS reason, least(1, abs((amount - avg_amount) / stddev) / 10) AS risk_score FROM paired
    WHERE isfinite(avg_amount) AND isfinite(stddev) AND stddev > 0 AND abs((amount - avg_amount) / stddev) > 3
    UNION ALL
    SELECT *, 'IMPOSSIBLE_GEO', 1 FROM paired
    WHERE last_city IS NOT NULL AND country <> last_country AND epoch_ms(ts) - epoch_ms(last_transaction_ts) < 3600000
)"""

ACCOUNT_PROFILES = (
    f"WITH {VALID_CTE}, {PROFILES} SELECT * EXCLUDE (last_seq) FROM profiles"
)

MERGED_PROFILES = f"""
WITH {VALID_CTE}, {PROFILES}
SELECT account_id, txn_count, total_amount, avg_amount, stddev, last_seq, last_city, last_country, last_transaction_ts
FROM profiles"""

PROFILE_HISTORY = f"""
WITH {VALID_CTE}
SELECT *, stddev * stddev * txn_count AS sum_squared_diff
FROM (
    SELECT seq, account_id, count(*) OVER so_far AS txn_count, sum(amount) OVER so_far AS total_amount,
        avg(amount) OVER so_far AS avg_amount,
        CASE WHEN min(amount) OVER so_far = max(amount) OVER so_far THEN 0
             ELSE stddev_pop(amount) OVER so_far END AS stddev,
        ts AS last_updated, city AS last_city, country AS last_country, ts AS last_transaction_ts
    FROM valid WINDOW so_far AS (PARTITION BY account_id ORDER BY seq)
)"""

_CLIPPING_PASS_CTES = ",".join(f"""
kept_{iteration} AS MATERIALIZED (
    SELECT * FROM kept_{iteration - 1} WINDOW account AS (PARTITION BY account_id)
    QUALIFY min(amount) OVER account = max(amount) OVER account
        OR abs(amount - avg(amount) OVER account) <= 3.000001 * stddev_pop(amount) OVER account
)""" for iteration in range(1, 11))
_ROW_COUNTS_BY_PASS = " UNION ".join(
    f"SELECT account_id, count(*) AS size FROM kept_{n} GROUP BY ALL" for n in range(11)
)

CLIPPED_BASELINES = f"""
WITH {VALID_CTE},
kept_0 AS MATERIALIZED (SELECT account_id, amount FROM valid),
{_CLIPPING_PASS_CTES},
sizes AS (
    SELECT account_id, max(size) AS txn_count, min(size) AS kept_count, (count(*) - 1)::INTEGER AS clip_rounds
    FROM ({_ROW_COUNTS_BY_PASS}) GROUP BY ALL
)
SELECT sizes.*, avg(amount) AS clipped_avg, {_STDDEV_EXPR} AS clipped_stddev
FROM sizes JOIN kept_10 USING (account_id) GROUP BY ALL"""

CURRENT_PROFILES = f"WITH {_CURRENT_PROFILES_CTE} SELECT * EXCLUDE (is_deleted, record_ts) FROM current_profiles"

SNAPSHOT_ALERTS = f"""
WITH {VALID_CTE}, {_CURRENT_PROFILES_CTE},
paired AS (
    SELECT t.*, p.* EXCLUDE (seq, account_id, record_ts) FROM valid t JOIN current_profiles p USING (account_id)
),
{_PROFILE_ALERTS_CTE}
SELECT {FINDING_COLUMNS} FROM alerts"""

HISTORY_ALERTS = f"""
WITH {VALID_CTE},
paired AS (
    SELECT t.*, p.seq AS profile_seq, p.* EXCLUDE (seq, account_id, record_ts)
    FROM valid t ASOF JOIN profile_log p ON t.account_id = p.account_id AND t.seq > p.seq
    WHERE NOT p.is_deleted
),
{_PROFILE_ALERTS_CTE}
SELECT {FINDING_COLUMNS}, profile_seq FROM alerts"""

PROFILE_LOG_AUDIT = """
SELECT account_id,
    count(*) FILTER (NOT is_deleted) AS updates,
    count(*) FILTER (is_deleted) AS deletes,
    count(*) FILTER (NOT is_deleted AND (last_city IS NULL OR last_country IS NULL OR last_transaction_ts IS NULL))
        AS without_place,
    count(*) FILTER (NOT is_deleted AND NOT was_deleted AND txn_count < last_count) AS count_drops,
    count(*) FILTER (NOT is_deleted AND is_consistent IS NOT TRUE) AS inconsistent
FROM (
    SELECT *, lag(is_deleted) OVER account AS was_deleted, lag(txn_count) OVER account AS last_count,
        txn_count >= 1 AND isfinite(total_amount) AND isfinite(avg_amount) AND isfinite(stddev)
            AND isfinite(sum_squared_diff)
            AND abs(total_amount - avg_amount * txn_count) <= 1e-6 * greatest(1, abs(total_amount))
            AND abs(sum_squared_diff - stddev * stddev * txn_count) <= 1e-6 * greatest(1, abs(sum_squared_diff))
            AS is_consistent
    FROM profile_log WINDOW account AS (PARTITION BY account_id ORDER BY seq)
)
GROUP BY account_id"""

PROFILE_DRIFT = f"""
WITH {VALID_CTE}, {PROFILES}, {_CURRENT_PROFILES_CTE}
SELECT account_id,
    CASE WHEN p.seq IS NULL THEN 'no_profile' WHEN o.txn_count IS NULL THEN 'no_transactions' ELSE 'both' END AS status,
    coalesce(o.txn_count, 0) AS txn_count,
    o.avg_amount AS observed_avg,
    CASE WHEN isfinite(p.avg_amount) THEN p.avg_amount END AS profile_avg,
    CASE WHEN isfinite(p.stddev) THEN p.stddev END AS profile_stddev,
    CASE WHEN profile_stddev > 0 THEN (observed_avg - profile_avg) / profile_stddev END AS drift
FROM profiles o FULL JOIN current_profiles p USING (account_id)"""
