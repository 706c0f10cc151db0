"""Batch jobs for rule backtesting and model training."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from txnrisk.config import (
    DEFAULT_INJECTION,
    DEFAULT_RULES,
    InjectionSettings,
    RuleSettings,
)
from txnrisk.deployment import Deployment
from txnrisk.models.features import build_feature_table
from txnrisk.models.peer_groups import describe_groups, assign_peer_groups
from txnrisk.models.scorecard import Scorecard, evaluate_scores
from txnrisk.operators.injection import backtest, detection_counts
from txnrisk.operators.profiles import account_profiles
from txnrisk.session import checkpointed
from txnrisk.sources.outputs import publish


def run_backtest(
    transactions_df: DataFrame,
    output_path: str,
    injection: InjectionSettings = DEFAULT_INJECTION,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Inject anomalies, run the rules, publish the result rows and detection counts, and return the rows."""
    results_df = publish(
        backtest(transactions_df, injection, settings), f"{output_path}/rows"
    )
    publish(detection_counts(results_df), f"{output_path}/catch_counts")
    return results_df


def train_model(
    features_df: DataFrame,
    labels_df: DataFrame,
    deployment: Deployment,
    cutoff: datetime,
    version: str,
) -> Scorecard:
    """Train a fraud model on the data available before `cutoff` and save it under `version`."""
    model = Scorecard.train(features_df, labels_df, cutoff, version)
    model.save(deployment.spark, deployment.models)
    return model


def train_and_score(
    transactions_df: DataFrame,
    labels_df: DataFrame,
    deployment: Deployment,
    cutoff: datetime,
    version: str,
) -> DataFrame:
    """Train and save a model, publish its scores and evaluation metrics from `cutoff` on, and return the scores."""
    features_df = checkpointed(
        build_feature_table(transactions_df).drop("seq", "account_id")
    )
    model = train_model(features_df, labels_df, deployment, cutoff, version)
    holdout_df = features_df.filter(col("ts") >= lit(cutoff))
    scores_df = publish(model.score(holdout_df), deployment.path(f"scores/{version}"))
    publish(
        evaluate_scores(scores_df, labels_df),
        deployment.path(f"score_quality/{version}"),
    )
    return scores_df


def segment_accounts(transactions_df: DataFrame, output_path: str) -> DataFrame:
    """Cluster accounts into peer groups, publish each group's centroid and size, and return the assignments."""
    clustered_df = assign_peer_groups(account_profiles(transactions_df))
    publish(describe_groups(clustered_df), f"{output_path}/segments")
    return publish(clustered_df.drop("point"), f"{output_path}/accounts")
