"""DuckDB SQL equivalents of the ingest plans that can be expressed in SQL."""

from txnrisk.plans.detection_sql import VALID_CTE

VALIDATION_VERDICTS = """
SELECT seq, bad_fields = '' AS is_valid, bad_fields
FROM (
    SELECT seq, concat_ws(',',
        CASE WHEN transaction_id IS NULL THEN 'transaction_id' END,
        CASE WHEN account_id IS NULL THEN 'account_id' END,
        CASE WHEN isfinite(amount) IS NOT TRUE THEN 'amount' END,
        CASE WHEN currency IS NULL THEN 'currency' END,
        CASE WHEN merchant IS NULL THEN 'merchant' END,
        CASE WHEN city IS NULL THEN 'city' END,
        CASE WHEN country IS NULL THEN 'country' END,
        CASE WHEN ts IS NULL THEN 'ts' END) AS bad_fields
    FROM txn_log
)"""

VALID_TRANSACTIONS = (
    f"WITH {VALID_CTE} SELECT * EXCLUDE (log_partition, record_ts) FROM valid"
)

RESENT_TRANSACTIONS = f"""
WITH {VALID_CTE}
SELECT transaction_id, count(*) AS copies, min(seq) AS first_seq,
    epoch_ms(max(record_ts)) - epoch_ms(min(record_ts)) AS span_ms, first(amount ORDER BY seq) AS first_amount,
    count(DISTINCT amount) > 1 AS amount_differs, count(DISTINCT account_id) > 1 AS account_differs
FROM valid
GROUP BY transaction_id
HAVING copies > 1"""
