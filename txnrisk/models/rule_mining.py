"""Mining of short, interpretable rules for confirmed frauds that the three existing rules miss.

Each labelled transaction is encoded as a bitmask of the simple conditions it satisfies. Aggregating by bitmask gives
a table whose size is bounded by the conditions rather than the data volume. Rules are then selected one at a time,
each on the transactions that no earlier rule covers (sequential covering).
"""

from datetime import datetime
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from txnrisk.config import DEFAULT_RULES, RuleSettings
from txnrisk.models.features import compute_raw_features
from txnrisk.operators.detection import detect
from txnrisk.operators.verdicts import resolve_verdicts
from txnrisk.session import checkpointed

# Rule conditions, as SQL predicates over the raw features. A rule uses at most one condition from each family.
CONDITION_FAMILIES = (
    ("amount < 5", "amount < 10", "amount >= 500", "amount >= 2000"),
    (
        "times_usual_amount <= 0.2",
        "times_usual_amount <= 0.4",
        "times_usual_amount >= 2",
        "times_usual_amount >= 4",
    ),
    (
        "seconds_since_previous < 30",
        "seconds_since_previous < 120",
        "seconds_since_previous < 1800",
    ),
    ("window_count >= 2", "window_count >= 3"),
    (
        "utc_hour < 6",
        "utc_hour BETWEEN 6 AND 12",
        "utc_hour BETWEEN 12 AND 18",
        "utc_hour > 18",
    ),
    ("prior_count < 3", "prior_count < 100"),
    ("is_abroad",),
    ("travel_minutes IS NOT NULL",),
    ("is_same_merchant",),
)
CONDITIONS = tuple(condition for family in CONDITION_FAMILIES for condition in family)

MAX_CONDITIONS = 3

# Selection stops when no rule covers at least this many additional frauds with at least this precision.
MIN_FRAUDS = 3
MIN_PRECISION = 0.5

# Rules are ranked by F-beta score. This is beta, the weight of recall relative to precision.
RECALL_WEIGHT = 0.3


def discover_rules(
    transactions: DataFrame,
    labels: DataFrame,
    holdout_from: datetime,
    settings: RuleSettings = DEFAULT_RULES,
) -> DataFrame:
    """Learn rules from transactions before `holdout_from` and return them with training and holdout metrics.

    Only labelled transactions that trigger no existing rule are used, and each is attributed to the first rule that
    covers it. `rule` is a SQL predicate over the columns returned by `compute_raw_features`.
    """
    condition_mask = expr(
        " + ".join(
            f"if({condition}, {1 << bit}L, 0L)"
            for bit, condition in enumerate(CONDITIONS)
        )
    )
    patterns = checkpointed(
        compute_raw_features(transactions)
        .select(
            "transaction_id",
            "seq",
            condition_mask.alias("met"),
            (col("ts") >= lit(holdout_from)).alias("is_holdout"),
        )
        .join(resolve_verdicts(labels), "transaction_id")
        .join(detect(transactions, settings).select("seq"), "seq", "left_anti")
        .groupBy("met", "is_holdout")
        .agg(count("*").alias("covered"), count_if("is_fraud").alias("frauds"))
    )
    return _evaluate_rules(
        patterns, _select_covering_rules(patterns.filter(~col("is_holdout")))
    )


def _candidate_rule_masks() -> Column:
    """Enumerate all rules with up to `MAX_CONDITIONS` conditions as an array of bitmasks."""
    masks = (
        sum(1 << CONDITIONS.index(condition) for condition in conditions)
        for length in range(1, MAX_CONDITIONS + 1)
        for families in combinations(CONDITION_FAMILIES, length)
        for conditions in product(*families)
    )
    return from_json(lit(str(list(masks))), "array<long>")


def _matches_rule(mask: Column | int) -> Column:
    return col("met").bitwiseAND(mask) == mask


def _select_covering_rules(patterns: DataFrame) -> list[int]:
    """Select rules by sequential covering and return their bitmasks, best first. Ties go to the shortest rule."""
    matching_masks = explode(F.filter(_candidate_rule_masks(), _matches_rule)).alias(
        "mask"
    )
    frauds = col("frauds")
    covered = col("covered")
    remaining_frauds = patterns.agg(F.sum("frauds")).first()[0]
    selected_masks: list[int] = []
    while remaining_frauds:
        best_rule = (
            patterns.select(matching_masks, "covered", "frauds")
            .groupBy("mask")
            .agg(F.sum("covered").alias("covered"), F.sum("frauds").alias("frauds"))
            .filter((frauds >= MIN_FRAUDS) & (frauds >= MIN_PRECISION * covered))
            .orderBy(
                desc(frauds / (covered + RECALL_WEIGHT**2 * remaining_frauds)),
                bit_count("mask"),
                "mask",
            )
            .first()
        )
        if best_rule is None:
            break
        selected_masks.append(best_rule.mask)
        patterns = patterns.filter(~_matches_rule(best_rule.mask))
        remaining_frauds = remaining_frauds - best_rule.frauds
    return selected_masks


def _evaluate_rules(patterns: DataFrame, masks: list[int]) -> DataFrame:
    def build_rule_match(rank: int, mask: int) -> Column:
        rule_sql = " AND ".join(
            condition for bit, condition in enumerate(CONDITIONS) if mask >> bit & 1
        )
        return when(
            _matches_rule(mask),
            struct(lit(rank).alias("rule_rank"), lit(rule_sql).alias("rule")),
        )

    def build_metrics(prefix: str, in_split: Column) -> list[Column]:
        covered, frauds = (
            F.sum(when(in_split, col(name)).otherwise(0))
            for name in ("covered", "frauds")
        )
        total_frauds = patterns.filter(in_split).agg(F.sum("frauds")).scalar()
        return [
            covered.alias(f"{prefix}_flagged"),
            frauds.alias(f"{prefix}_frauds"),
            try_divide(frauds, covered).alias(f"{prefix}_precision"),
            try_divide(frauds, total_frauds).alias(f"{prefix}_recall"),
        ]

    no_rule = lit(None).cast("struct<rule_rank int, rule string>")
    first_rule = coalesce(
        *(build_rule_match(rank, mask) for rank, mask in enumerate(masks, 1)), no_rule
    )
    return (
        patterns.withColumn("first_rule", first_rule)
        .filter(isnotnull("first_rule"))
        .groupBy("first_rule.rule_rank", "first_rule.rule")
        .agg(
            *build_metrics("training", ~col("is_holdout")),
            *build_metrics("holdout", col("is_holdout")),
        )
    )
