"""Plans for modelling, account segmentation and fraud network analysis, using transaction history and review labels."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from txnrisk.deployment import Deployment
from txnrisk.jobs import evaluation
from txnrisk.models import anomaly, calibration, drift, rule_mining
from txnrisk.models.features import build_feature_table
from txnrisk.models.scorecard import Scorecard
from txnrisk.operators import network
from txnrisk.session import checkpointed, run_concurrently, get_unique_work_dir
from txnrisk.sources.replay import Replay
from txnrisk.sources.tables import read_table
from txnrisk.streaming import serving

# Models train on data available before this timestamp and score transactions at or after it.
TRAINING_CUTOFF = datetime(2026, 3, 21, tzinfo=UTC)


def _read_log_and_labels(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "txn_log"), read_table(
        spark, data_dir, "txn_labels"
    )


def _model_version(cutoff: datetime) -> str:
    return f"scorecard-{cutoff:%Y-%m-%d}"


def fraud_model_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train a model on labels known before the cutoff and predict a fraud probability for each later transaction."""
    txn_log, labels = _read_log_and_labels(spark, data_dir)
    return evaluation.train_and_score(
        txn_log,
        labels,
        Deployment.scratch(spark, "model"),
        cutoff,
        _model_version(cutoff),
    )


def fraud_model_scores_stream(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model, serve it on the transaction stream and return the written scores."""
    txn_log, labels = _read_log_and_labels(spark, data_dir)
    deployment = Deployment.scratch(spark, "serving")
    model, replay = run_concurrently(
        spark,
        lambda: evaluation.train_model(
            build_feature_table(txn_log),
            labels,
            deployment,
            cutoff,
            _model_version(cutoff),
        ),
        lambda: Replay(txn_log),
    )
    with replay:
        replay.feed(
            *serving.build_model_scoring_writers(
                *replay.streams, deployment, model.version, cutoff
            )
        )
    return serving.get_score_log(deployment).read()


def fraud_score_explanations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Return the three features that most increased each fraud score of at least 0.5."""
    txn_log, labels = _read_log_and_labels(spark, data_dir)
    features = checkpointed(build_feature_table(txn_log))
    model = Scorecard.train(features, labels, cutoff, _model_version(cutoff))
    return model.explain(features.filter(col("ts") >= lit(cutoff)))


def model_feature_drift(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Measure the drift of each fraud model feature relative to the training period."""
    return drift.feature_drift(
        build_feature_table(read_table(spark, data_dir, "txn_log")), cutoff
    )


def anomaly_scores_unlabelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a joint anomaly score per transaction from amount, velocity and location, and flag the top 3%."""
    return anomaly.anomaly_scores(read_table(spark, data_dir, "txn_log"))


def rule_discovery(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Mine short candidate rules for confirmed fraud the three existing rules miss, and test them on later data."""
    return rule_mining.discover_rules(*_read_log_and_labels(spark, data_dir), cutoff)


def risk_score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate each rule's risk score to a fraud probability."""
    alerts = read_table(spark, data_dir, "stored_alerts")
    labels = read_table(spark, data_dir, "txn_labels")
    return calibration.calibrate(alerts, labels)


def account_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts into five peer groups by spending behaviour."""
    return evaluation.segment_accounts(
        read_table(spark, data_dir, "txn_log"),
        get_unique_work_dir(spark, "peer-groups"),
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of accounts linked by confirmed fraud at the same merchant in the same hour."""
    return network.fraud_rings(*_read_log_and_labels(spark, data_dir))


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each merchant's observed and expected counts of later-defrauded accounts to find card data breaches."""
    return network.common_points_of_purchase(*_read_log_and_labels(spark, data_dir))


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from confirmed fraud through the account-merchant graph."""
    return network.propagate_risk(*_read_log_and_labels(spark, data_dir))
