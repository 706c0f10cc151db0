"""DuckDB SQL equivalents of the fraud network plans."""

from txnrisk.plans.detection_sql import VALID_CTE, VERDICTS_CTE

FRAUD_RINGS = f"""
WITH RECURSIVE {VALID_CTE}, {VERDICTS_CTE},
visits AS (
    SELECT DISTINCT account_id, merchant, floor(epoch_ms(ts) / 3600000) AS hour
    FROM valid JOIN verdicts USING (transaction_id) WHERE is_fraud
),
links AS MATERIALIZED (
    SELECT DISTINCT a.account_id, b.account_id AS partner
    FROM visits a JOIN visits b USING (merchant, hour) WHERE a.account_id <> b.account_id
),
reached(account_id, origin) AS (
    SELECT account_id, account_id FROM links GROUP BY account_id HAVING account_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN links USING (account_id) WHERE origin < partner
)
SELECT account_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reached GROUP BY account_id"""

_PROPAGATION_STEP_CTES = ",".join(f"""
merchants_{step} AS MATERIALIZED (
    SELECT merchant, count(*) AS neighbour_count, avg(risk) AS risk
    FROM edges JOIN accounts_{step - 1} USING (account_id) GROUP BY ALL
),
accounts_{step} AS MATERIALIZED (
    SELECT account_id, count(*) AS neighbour_count, any_value(own.risk) / 2 + avg(shop.risk) / 2 AS risk
    FROM edges JOIN merchants_{step} shop USING (merchant) JOIN accounts_0 own USING (account_id) GROUP BY account_id
)""" for step in range(1, 11))

PROPAGATED_RISK = f"""
WITH {VALID_CTE}, {VERDICTS_CTE},
edges AS MATERIALIZED (SELECT DISTINCT account_id, merchant FROM valid),
accounts_0 AS MATERIALIZED (
    SELECT account_id, count(*) FILTER (is_fraud) / count(*) AS risk
    FROM valid LEFT JOIN verdicts USING (transaction_id) GROUP BY account_id
),
{_PROPAGATION_STEP_CTES}
SELECT 'account' AS node_type, account_id AS node_id, neighbour_count, risk FROM accounts_10
UNION ALL
SELECT 'merchant', * FROM merchants_10"""

COMMON_POINTS_OF_PURCHASE = f"""
WITH {VALID_CTE},
onsets AS (
    SELECT account_id, min(ts) AS onset_at FROM valid
    WHERE transaction_id IN (SELECT transaction_id FROM txn_labels WHERE is_fraud)
    GROUP BY account_id
),
merchants AS (
    SELECT merchant, count(DISTINCT account_id) AS account_count,
        count(DISTINCT account_id) FILTER (ts < onset_at) AS victim_count
    FROM valid LEFT JOIN onsets USING (account_id)
    GROUP BY merchant
)
SELECT merchant, account_count, victim_count, account_count * rate AS expected_victims,
    (victim_count - expected_victims) / nullif(sqrt(expected_victims * (1 - rate)), 0) AS excess
FROM (SELECT *, sum(victim_count) OVER () / sum(account_count) OVER () AS rate FROM merchants)"""
