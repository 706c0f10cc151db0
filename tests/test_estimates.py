"""Tests that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import UTC

from tests import sequential
from tests.support import (
    assert_same_rows,
    to_epoch_millis,
    collect_rows,
    read_table_rows,
)
from txnrisk.operators import sketches
from txnrisk.plans import estimates
from txnrisk.sources.tables import read_table


def assert_near_rank(values, estimate, quantile, rank_error, tolerance=0.0):
    """Assert that `estimate` occurs in `values` and its rank is within the allowed error of the target quantile."""
    sorted_values = sorted(values)
    abs_tol = abs(estimate) * tolerance
    min_rank = bisect_left(sorted_values, estimate - abs_tol) + 1
    max_rank = bisect_right(sorted_values, estimate + abs_tol)
    allowed_error = rank_error * len(sorted_values) + 1
    assert min_rank <= max_rank
    assert (
        min_rank - allowed_error
        <= quantile * len(sorted_values)
        <= max_rank + allowed_error
    )


def test_amount_quantiles(spark, data_dir):
    amounts = defaultdict(list)
    for row in sequential.get_valid_transactions(read_table_rows(data_dir, "txn_log")):
        amounts[row["country"]].append(row["amount"])
        amounts[None].append(row["amount"])
    result = collect_rows(estimates.amount_quantiles_approx(spark, data_dir))
    assert_same_rows(
        result,
        [
            {"country": country, "txn_count": len(values)}
            for country, values in amounts.items()
        ],
    )
    for row in result:
        for percentile in (50, 90, 99):
            assert_near_rank(
                amounts[row["country"]], row[f"p{percentile}"], percentile / 100, 0.001
            )


def test_alert_latency(spark, data_dir):
    txns_by_id = sequential.first_transactions_by_id(
        read_table_rows(data_dir, "txn_log")
    )
    latencies = defaultdict(list)
    for row in {
        row["alert_id"]: row for row in reversed(read_table_rows(data_dir, "alert_log"))
    }.values():
        if txn := txns_by_id.get(row["transaction_id"]):
            latencies[row["reason"]].append(
                to_epoch_millis(row["record_ts"]) - to_epoch_millis(txn["ts"])
            )
    result = collect_rows(estimates.alert_latency_approx(spark, data_dir))
    expected = [
        {"reason": reason, "alert_count": len(values), "max_ms": max(values)}
        for reason, values in latencies.items()
    ]
    assert_same_rows(result, expected)
    for row in result:
        for percentile in (50, 95, 99):
            assert_near_rank(
                latencies[row["reason"]],
                row[f"p{percentile}_ms"],
                percentile / 100,
                0.001,
            )


def test_z_thresholds_for_alert_budgets(spark, data_dir):
    amounts, abs_z_scores = defaultdict(list), []
    for row in sequential.get_valid_transactions(read_table_rows(data_dir, "txn_log")):
        if prior_amounts := amounts[row["account_id"]]:
            abs_z_scores.append(abs(sequential.z_score(row["amount"], prior_amounts)))
        prior_amounts.append(row["amount"])
    result = collect_rows(estimates.z_threshold_for_budget(spark, data_dir))
    assert_same_rows(
        result,
        [
            {"budget_per_mille": b, "scored_count": len(abs_z_scores)}
            for b in (1, 5, 10, 20, 50)
        ],
    )
    for row in result:
        assert_near_rank(
            abs_z_scores,
            row["z_threshold"],
            1 - row["budget_per_mille"] / 1000,
            0.0002,
            tolerance=1e-6,
        )


def test_active_accounts(spark, data_dir):
    accounts = defaultdict(list)
    for row in sequential.get_valid_transactions(read_table_rows(data_dir, "txn_log")):
        accounts[row["ts"].astimezone(UTC).date()].append(row["account_id"])
    result = collect_rows(estimates.active_accounts_approx(spark, data_dir))
    assert_same_rows(
        result,
        [{"txn_date": day, "txn_count": len(ids)} for day, ids in accounts.items()],
    )
    for row in result:
        for column, days in [
            ("accounts_day", 1),
            ("accounts_week", 7),
            ("accounts_to_date", 10**6),
        ]:
            exact = len(
                {
                    a
                    for day, ids in accounts.items()
                    if 0 <= (row["txn_date"] - day).days < days
                    for a in ids
                }
            )
            assert abs(row[column] - exact) <= max(2, 0.05 * exact)


def test_high_cardinality_estimate_ignores_row_order_and_duplicates(spark):
    string_exprs = (
        f"'x' AS {name}"
        for name in ("transaction_id", "currency", "merchant", "city", "country")
    )
    day_expr = "CASE WHEN id < 500 THEN 0 WHEN id < 3000 THEN 1 WHEN id < 5500 THEN 2 ELSE 3 + id % 2 END"
    transactions_df = spark.range(200_000).selectExpr(
        *string_exprs,
        "string(id) AS account_id",
        "1D AS amount",
        f"timestamp_seconds(86400 * ({day_expr})) AS ts",
    )
    baseline_df = sketches.active_accounts(transactions_df).drop("txn_count")
    assert_same_rows(
        sketches.active_accounts(
            transactions_df.union(transactions_df.sample(0.5, seed=1)).repartition(3)
        ),
        baseline_df,
    )
    assert (
        abs(max(row["accounts_to_date"] for row in collect_rows(baseline_df)) - 200_000)
        < 0.03 * 200_000
    )


def test_hot_accounts(spark, data_dir):
    txns = read_table_rows(data_dir, "txn_log")
    counts = Counter(
        (row["log_partition"], row["account_id"])
        for row in txns
        if row["account_id"] is not None
    )
    partition_totals = Counter(partition for partition, _ in counts.elements())
    result = collect_rows(
        sketches.hot_accounts(read_table(spark, data_dir, "txn_log").repartition(4))
    )
    reported = {(row["log_partition"], row["account_id"]): row for row in result}
    assert {
        key for key, count in counts.items() if count >= 0.02 * partition_totals[key[0]]
    } <= set(reported)
    for key, row in reported.items():
        assert row["partition_rows"] == partition_totals[key[0]]
        assert counts[key] >= 0.01 * row["partition_rows"]
        assert abs(row["estimated_rows"] - counts[key]) <= 0.005 * row["partition_rows"]


def test_hot_account_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    account_expr = "CASE WHEN id % 50 = 0 THEN 'hot' WHEN id % 101 = 1 THEN 'warm' ELSE string(id) END AS account_id"
    [row] = collect_rows(
        sketches.hot_accounts(
            spark.range(400_000).selectExpr("0 AS log_partition", account_expr)
        )
    )
    assert row["account_id"] == "hot"
    assert abs(row["estimated_rows"] - 8000) <= 0.005 * 400_000
