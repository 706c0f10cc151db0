"""Tests that validate trained models against holdout labels or exact reference solutions."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, expr, when

from tests import sequential
from tests.support import assert_same_rows, create_df, collect_rows, read_table_rows
from txnrisk.jobs import evaluation
from txnrisk.models import anomaly, calibration, drift
from txnrisk.models.features import FEATURES, build_feature_table, compute_raw_features
from txnrisk.models.peer_groups import CLUSTERING_FEATURES, assign_peer_groups
from txnrisk.models.rule_mining import MIN_FRAUDS, MIN_PRECISION
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators.profiles import account_profiles
from txnrisk.plans import learning
from txnrisk.plans.learning import TRAINING_CUTOFF
from txnrisk.schemas import PROFILE
from txnrisk.session import checkpointed
from txnrisk.sources.tables import read_table


def get_scores(df, score_column="score"):
    rows = collect_rows(df)
    scores = {row["transaction_id"]: row[score_column] for row in rows}
    assert len(scores) == len(rows)
    return scores


@pytest.fixture(scope="module")
def log(spark, medium_dir):
    return read_table(spark, medium_dir, "txn_log")


@pytest.fixture(scope="module")
def labels(spark, medium_dir):
    return read_table(spark, medium_dir, "txn_labels")


@pytest.fixture(scope="module")
def outcomes(medium_dir):
    return sequential.get_fraud_labels(read_table_rows(medium_dir, "txn_labels"))


@pytest.fixture(scope="module")
def described(log):
    return checkpointed(build_feature_table(log))


@pytest.fixture(scope="module")
def model(described, labels):
    return Scorecard.train(described, labels, TRAINING_CUTOFF, "first")


def test_holdout_auc_meets_threshold_and_matches_report(
    spark, log, labels, outcomes, deployment
):
    scores = get_scores(
        evaluation.train_and_score(log, labels, deployment, TRAINING_CUTOFF, "first")
    )
    auc = sequential.area_under_roc(scores, outcomes)
    assert auc >= 0.9
    [report] = collect_rows(spark.read.parquet(deployment.path("score_quality/first")))
    assert report["area_under_roc"] == pytest.approx(auc, abs=0.001)


def test_streaming_scores_match_batch_scores(spark, data_dir):
    batch_scores = get_scores(learning.fraud_model_scores(spark, data_dir))
    txns_by_id = sequential.first_transactions_by_id(
        read_table_rows(data_dir, "txn_log")
    )
    assert set(batch_scores) == {
        txn_id for txn_id, row in txns_by_id.items() if row["ts"] >= TRAINING_CUTOFF
    }
    assert all(0 <= score <= 1 for score in batch_scores.values())
    assert get_scores(
        learning.fraud_model_scores_stream(spark, data_dir)
    ) == pytest.approx(batch_scores, abs=1e-6)


def test_training_ignores_data_at_or_after_cutoff(log, labels, model):
    amount = when(col("ts") >= TRAINING_CUTOFF, 1e6).otherwise(col("amount"))
    is_fraud = col("is_fraud") != (col("labelled_at") >= TRAINING_CUTOFF)
    perturbed_inputs = build_feature_table(
        log.withColumn("amount", amount)
    ), labels.withColumn("is_fraud", is_fraud)
    retrained_model = Scorecard.train(*perturbed_inputs, TRAINING_CUTOFF, "other")
    assert retrained_model.weights == pytest.approx(model.weights)


def test_scores_do_not_depend_on_future_rows(log, described, model):
    [median_seq] = log.approxQuantile("seq", [0.5], 0.01)
    prefix_scores = get_scores(
        model.score(build_feature_table(log.filter(col("seq") < median_seq)))
    )
    full_scores = get_scores(model.score(described))
    assert prefix_scores == pytest.approx(
        {txn_id: full_scores[txn_id] for txn_id in prefix_scores}
    )


@pytest.mark.parametrize("kept", ["is_fraud", "NOT is_fraud", "false"])
def test_scores_are_constant_without_both_label_classes(described, labels, kept):
    constant_model = Scorecard.train(
        described, labels.filter(kept), TRAINING_CUTOFF, "constant"
    )
    assert len(set(get_scores(constant_model.score(described)).values())) == 1


def test_saved_model_version_round_trips_and_is_immutable(spark, model, tmp_path):
    model.save(spark, str(tmp_path))
    assert Scorecard.load(spark, str(tmp_path), "first") == model
    with pytest.raises(FileExistsError):
        model.save(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        Scorecard.load(spark, str(tmp_path), "second")


def test_explanations_list_top_feature_contributions_for_high_scores(
    spark, medium_dir, described, model
):
    scores = get_scores(model.score(described.filter(col("ts") >= TRAINING_CUTOFF)))
    contributions = defaultdict(list)
    for row in collect_rows(
        learning.fraud_score_explanations(spark, medium_dir).orderBy("signal_rank")
    ):
        expected = model.weights[row["signal"]] * (
            row["signal_value"] - row["typical_value"]
        )
        assert row["contribution"] == pytest.approx(expected)
        contributions[row["transaction_id"]].append(row["contribution"])
    assert set(contributions) == {
        txn_id for txn_id, score in scores.items() if score >= 0.5
    }
    assert all(
        len(vals) <= 3 and vals == sorted(vals, reverse=True) and vals[-1] > 0
        for vals in contributions.values()
    )


def test_feature_drift_matches_population_stability_index(spark, data_dir):
    rows = collect_rows(build_feature_table(read_table(spark, data_dir, "txn_log")))
    is_current = np.array([row["ts"] >= TRAINING_CUTOFF for row in rows])
    expected = []
    for feature in FEATURES:
        values = np.array([row[feature] for row in rows])
        bins = np.unique(np.floor(values / drift.BIN_WIDTH), return_inverse=True)[1]
        counts = (
            np.bincount(bins, weights=mask) + drift.SMOOTHING
            for mask in (~is_current, is_current)
        )
        baseline_dist, current_dist = (count / count.sum() for count in counts)
        means = {
            "earlier_mean": float(values[~is_current].mean()),
            "later_mean": float(values[is_current].mean()),
        }
        psi = float(
            np.sum(
                (current_dist - baseline_dist) * np.log(current_dist / baseline_dist)
            )
        )
        expected.append({"feature": feature, "stability_index": psi} | means)
    assert_same_rows(learning.model_feature_drift(spark, data_dir), expected)


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir, outcomes):
    scores = get_scores(
        learning.anomaly_scores_unlabelled(spark, medium_dir), "anomaly_score"
    )
    assert sequential.area_under_roc(scores, outcomes) >= 0.85


def test_only_top_anomaly_scores_are_flagged(spark, data_dir):
    rows = collect_rows(learning.anomaly_scores_unlabelled(spark, data_dir))
    txns_by_id = sequential.first_transactions_by_id(
        read_table_rows(data_dir, "txn_log")
    )
    assert sorted(row["seq"] for row in rows) == sorted(
        row["seq"] for row in txns_by_id.values()
    )
    assert all(math.isfinite(row["anomaly_score"]) for row in rows)
    flags = [
        row["is_flagged"]
        for row in sorted(rows, key=lambda row: (-row["anomaly_score"], row["seq"]))
    ]
    assert flags == [100 * rank < 3 * len(rows) for rank in range(len(rows))]


def test_anomaly_score_ties_are_broken_by_lowest_seq(spark):
    exprs = (
        f"string(id) AS {name}"
        for name in ("transaction_id", "account_id", "currency", "merchant", "city")
    )
    tied_df = spark.range(101).selectExpr(
        *exprs, "id AS seq", "'US' AS country", "1D AS amount", "timestamp(0) AS ts"
    )
    flagged = collect_rows(anomaly.anomaly_scores(tied_df).filter("is_flagged"))
    assert sorted(row["seq"] for row in flagged) == [0, 1, 2, 3]


def test_discovered_rules_detect_holdout_fraud_missed_by_existing_rules(
    spark, medium_dir, log, outcomes
):
    alerted_seqs = {
        row["seq"] for row in sequential.alerts(read_table_rows(medium_dir, "txn_log"))
    }
    rules = collect_rows(
        learning.rule_discovery(spark, medium_dir).orderBy("rule_rank")
    )
    matches = array(*(expr(rule["rule"]) for rule in rules)).alias("matches")
    holdout_df = (
        compute_raw_features(log)
        .filter(col("ts") >= TRAINING_CUTOFF)
        .select("seq", "transaction_id", matches)
    )
    labels_by_rule = defaultdict(list)
    for row in collect_rows(holdout_df):
        if (
            row["seq"] not in alerted_seqs
            and row["transaction_id"] in outcomes
            and True in row["matches"]
        ):
            labels_by_rule[row["matches"].index(True) + 1].append(
                outcomes[row["transaction_id"]]
            )
    for rule in rules:
        rule_labels = labels_by_rule[rule["rule_rank"]]
        assert (rule["holdout_flagged"], rule["holdout_frauds"]) == (
            len(rule_labels),
            sum(rule_labels),
        )
    assert sum(rule["holdout_recall"] for rule in rules) >= 0.4
    assert sum(map(sum, labels_by_rule.values())) >= 0.6 * sum(
        map(len, labels_by_rule.values())
    )


def test_rule_discovery_continues_until_no_rule_meets_thresholds(spark, large_dir):
    rules = collect_rows(learning.rule_discovery(spark, large_dir))
    assert len(rules) > 6
    assert all(
        rule["training_frauds"] >= MIN_FRAUDS
        and rule["training_precision"] >= MIN_PRECISION
        for rule in rules
    )


def test_calibration_matches_exact_isotonic_regression(spark, data_dir, monkeypatch):
    monkeypatch.setattr(calibration, "SEGMENTS_PER_MERGE", 4)
    fraud_labels = sequential.get_fraud_labels(read_table_rows(data_dir, "txn_labels"))
    labels_by_reason = defaultdict(lambda: defaultdict(list))
    for row in read_table_rows(data_dir, "stored_alerts"):
        if row["reason"] is not None and row["transaction_id"] in fraud_labels:
            labels_by_reason[row["reason"]][row["risk_score"]].append(
                fraud_labels[row["transaction_id"]]
            )

    expected = []
    for reason, labels_by_risk in labels_by_reason.items():
        risks = sorted(labels_by_risk)
        cum_alerts, cum_frauds = (
            np.cumsum([0, *(agg(labels_by_risk[risk]) for risk in risks)])
            for agg in (len, sum)
        )
        for i, risk in enumerate(risks):
            rates = (
                (cum_frauds[i + 1 :] - cum_frauds[j])
                / (cum_alerts[i + 1 :] - cum_alerts[j])
                for j in range(i + 1)
            )
            fitted_rate = max(map(min, rates))
            counts = {
                "alert_count": len(labels_by_risk[risk]),
                "fraud_count": sum(labels_by_risk[risk]),
            }
            expected.append(
                {
                    "reason": reason,
                    "risk_score": risk,
                    "fraud_probability": float(fitted_rate),
                }
                | counts
            )
    assert_same_rows(learning.risk_score_calibration(spark, data_dir), expected)


def test_segmentation_produces_compact_clusters_and_writes_centroids(
    spark, data_dir, tmp_path
):
    transactions_df = read_table(spark, data_dir, "txn_log")
    accounts = collect_rows(evaluation.segment_accounts(transactions_df, str(tmp_path)))
    assert_same_rows(
        accounts,
        account_profiles(transactions_df).select("account_id", *CLUSTERING_FEATURES),
    )

    log_features = np.log1p(
        np.abs([[row[feature] for feature in CLUSTERING_FEATURES] for row in accounts])
    )
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    segments = np.array([row["segment"] for row in accounts])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= (points**2).sum() / 2

    segment_rows = collect_rows(
        spark.read.parquet(f"{tmp_path}/segments").orderBy("segment")
    )
    assert [row["account_count"] for row in segment_rows] == np.bincount(
        segments
    ).tolist()
    assert np.allclose([row["centre"] for row in segment_rows], centroids)


@pytest.mark.parametrize(
    ("counts", "segments"),
    [([3], 1), ([3] * 50, 1), ([1, 2, 3] * 9, 3), ([1] * 500 + [2, 3, 4, 10**9], 5)],
)
def test_peer_group_count_is_capped_by_distinct_feature_vectors(
    spark, counts, segments
):
    spending = {"avg_amount": 0.1, "stddev": 0.0}
    rows = [
        {"account_id": str(i), "txn_count": count} | spending
        for i, count in enumerate(counts)
    ]
    assert {
        row["segment"]
        for row in collect_rows(assign_peer_groups(create_df(spark, rows, PROFILE)))
    } == set(range(segments))
