"""Calibration of each rule's risk score to a fraud probability, using isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each segment of a reason's
scores is therefore pooled independently, and neighbouring segments, reduced to a few blocks each, are then merged.
"""

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, floor, isnotnull, lit

from txnrisk.operators.folds import Greatest
from txnrisk.operators.running import with_preceding
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.verdicts import resolve_verdicts
from txnrisk.session import checkpointed

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENTS_PER_MERGE = 128


def calibrate(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a `fraud_probability` per reason and risk score of the labelled alerts, non-decreasing in the score."""
    transaction_segments = Segments.plan(alerts, ["transaction_id"], ["alert_id"])
    points = checkpointed(
        skew_join(
            alerts.where(isnotnull("reason")),
            resolve_verdicts(labels),
            transaction_segments,
        )
        .groupBy("reason", "risk_score")
        .agg(count("*").alias("alert_count"), count_if("is_fraud").alias("fraud_count"))
    )
    # Sorting by `is_point` places each block immediately before its first point.
    points = points.withColumn("is_point", lit(True))
    segments = Segments.plan(points, ["reason"], ["risk_score", "is_point"])

    blocks = _pool_blocks(points.withColumn("part", segments.number()))
    max_part_id = len(segments.cuts) + bool(segments.cuts)
    while max_part_id:
        blocks = _pool_blocks(
            blocks.withColumn("part", floor(col("part") / SEGMENTS_PER_MERGE))
        )
        max_part_id //= SEGMENTS_PER_MERGE

    fraud_rate = (col("fraud_count") / col("alert_count")).alias("block_rate")
    block_starts = blocks.select(
        "reason", "risk_score", lit(False).alias("is_point"), fraud_rate
    )
    combined = points.unionByName(block_starts, allowMissingColumns=True)
    fitted = with_preceding(
        combined, segments, {"fraud_probability": Greatest("block_rate")}
    )
    return fitted.where("is_point").drop("is_point", "block_rate")


def _pool_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("reason", "part").applyInPandas(
        _pool_adjacent_violators, blocks.schema
    )


def _pool_adjacent_violators(blocks: pd.DataFrame) -> pd.DataFrame:
    """Merge adjacent blocks until fraud rates strictly increase. Each block keeps its lowest-scoring row."""
    blocks = blocks.sort_values("risk_score")
    pooled: list[tuple[int, int, int]] = []
    for start_index, (alert_count, fraud_count) in enumerate(
        blocks[["alert_count", "fraud_count"]].to_numpy().tolist()
    ):
        while pooled and pooled[-1][2] * alert_count >= fraud_count * pooled[-1][1]:
            start_index, prev_alert_count, prev_fraud_count = pooled.pop()
            alert_count = alert_count + prev_alert_count
            fraud_count = fraud_count + prev_fraud_count
        pooled.append((start_index, alert_count, fraud_count))
    start_indices, alert_counts, fraud_counts = map(list, zip(*pooled, strict=True))
    return blocks.iloc[start_indices].assign(
        alert_count=alert_counts, fraud_count=fraud_counts
    )
