"""Score the transaction stream with a saved fraud model."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from txnrisk.deployment import Deployment
from txnrisk.models.features import (
    BEHAVIOUR_STATE_SCHEMA,
    to_features,
    behaviour_folds,
    with_raw_features,
)
from txnrisk.models.scorecard import Scorecard
from txnrisk.schemas import FRAUD_SCORE
from txnrisk.sources.outputs import AppendOnlyLog
from txnrisk.streaming.detector import (
    build_account_batch_handler,
    clean_log,
    deduplicator,
)
from txnrisk.streaming.state import with_keyed_state


def get_score_log(deployment: Deployment) -> AppendOnlyLog:
    """Return the score log written by `build_model_scoring_writers`."""
    return AppendOnlyLog(deployment.spark, deployment.path("score_log"), FRAUD_SCORE)


def build_model_scoring_writers(
    transactions: DataFrame,
    deployment: Deployment,
    model_version: str,
    score_from: datetime | None = None,
) -> list[DataStreamWriter]:
    """Build a deduplicator and a scorer that keeps each account's history in state and does not read fraud labels.

    Transactions with a `ts` before `score_from` update the history but are not scored.
    """
    model = Scorecard.load(deployment.spark, deployment.models, model_version)
    should_score = lit(True) if score_from is None else col("ts") >= lit(score_from)

    def write_scores(history: DataFrame, label: str) -> None:
        get_score_log(deployment).append(
            model.score(to_features(with_raw_features(history.filter(should_score)))),
            label,
        )

    batch_handler = build_account_batch_handler(
        "model_scorer",
        deployment,
        behaviour_folds(),
        ["currency", "city"],
        write_scores,
    )
    deduplicated_df = clean_log(deployment).stream()
    scorer = with_keyed_state(
        deduplicated_df,
        ["account_id"],
        BEHAVIOUR_STATE_SCHEMA,
        deployment.progress("model_scorer"),
        batch_handler,
    )
    return [deduplicator(transactions, deployment), scorer]
