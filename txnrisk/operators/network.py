"""Account-merchant graph analysis: fraud rings, common points of purchase and risk propagation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    least,
    lit,
    sqrt,
    stack,
    try_divide,
    when,
)

from txnrisk.functions.times import HOUR_MS, period_start_ms
from txnrisk.operators.segments import Segments, skew_join
from txnrisk.operators.verdicts import with_confirmed_fraud
from txnrisk.session import cached, checkpointed, get_shuffle_partitions

PROPAGATION_STEPS = 10
STEPS_PER_CHECKPOINT = 3

# Weight of an account's own fraud rate; the remainder goes to the mean risk of its merchants.
BASE_WEIGHT = 0.5


def fraud_rings(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Find groups of accounts transitively connected by confirmed frauds at the same merchant in the same clock hour.

    Within a merchant and hour, accounts are linked to the minimum account ID rather than pairwise. This gives the
    same connected components with a linear number of edges.
    """
    frauds = with_confirmed_fraud(log, labels).filter("is_fraud")
    group_keys = ["merchant", "hour"]
    hour = period_start_ms("ts", HOUR_MS).alias("hour")
    visits = checkpointed(frauds.select("merchant", hour, "account_id").distinct())
    min_accounts = visits.groupBy(*group_keys).agg(F.min("account_id").alias("low"))
    edges = skew_join(
        visits, min_accounts, Segments.plan(visits, group_keys, ["account_id"])
    )
    root_edges = connected_components(
        edges.select(col("account_id").alias("high"), "low")
    )

    rings = root_edges.groupBy("low").agg((count("*") + 1).alias("ring_size"))
    non_root_members = skew_join(
        root_edges, rings, Segments.plan(root_edges, ["low"], ["high"])
    )
    members = non_root_members.unionByName(rings.withColumn("high", col("low")))
    return members.select(
        col("high").alias("account_id"), col("low").alias("ring_id"), "ring_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite `high` -> `low` edges until every non-root node points to its root, the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). Neither step adds edges, and even a long chain converges in a polylogarithmic number of steps.
    """
    edges = checkpointed(edges.filter(col("high") != col("low")).distinct())
    while True:
        adjacency = edges.select(
            stack(lit(2), "high", "low", "low", "high").alias("node", "neighbour")
        )
        lower_count = count_if(col("neighbour") < col("node"))
        nodes = adjacency.groupBy("node").agg(
            count("*").alias("degree"), lower_count.alias("lower")
        )
        is_unconverged = (col("lower") > 0) & (col("degree") > 1)
        degree_sum, unconverged_count = nodes.agg(
            F.sum("degree"), count_if(is_unconverged)
        ).first()
        if not unconverged_count:
            return edges

        # Large star: connect each node's higher neighbours to the minimum of the node and its neighbours.
        min_nodes = adjacency.groupBy("node").agg(
            least("node", F.min("neighbour")).alias("lowest")
        )
        by_low = Segments.plan(edges, ["low"], ["high"], degree_sum // 2)
        rewired = skew_join(edges, min_nodes.withColumnRenamed("node", "low"), by_low)
        rewired = rewired.select("high", col("lowest").alias("low")).distinct()

        # Small star: connect each node and its lower neighbours to the minimum of those neighbours.
        with cached(rewired):
            min_nodes = rewired.groupBy("high").agg(F.min("low").alias("lowest"))
            joined = skew_join(
                rewired,
                min_nodes,
                Segments.plan(rewired, ["high"], ["low"], degree_sum // 2),
            )
            new_high = when(col("low") == col("lowest"), col("high")).otherwise(
                col("low")
            )
            edges = checkpointed(
                joined.select(
                    new_high.alias("high"), col("lowest").alias("low")
                ).distinct()
            )


def common_points_of_purchase(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Count victims per merchant: accounts that transacted there before their first confirmed fraud.

    A compromised merchant has more victims than expected for its size. `excess` is the z-score of the victim count
    against the rate across all merchants, so that a few victims at a very small merchant do not stand out.
    """
    visits = checkpointed(
        with_confirmed_fraud(log, labels)
        .groupBy("account_id", "merchant")
        .agg(
            F.min("ts").alias("first_visit_at"),
            F.min(when(col("is_fraud"), col("ts"))).alias("fraud_at"),
        )
    )
    first_frauds = (
        visits.filter(isnotnull("fraud_at"))
        .groupBy("account_id")
        .agg(F.min("fraud_at").alias("onset_at"))
    )
    is_victim = col("first_visit_at") < col("onset_at")
    merchants = checkpointed(
        skew_join(
            visits,
            first_frauds,
            Segments.plan(visits, ["account_id"], ["merchant"]),
            "left",
        )
        .groupBy("merchant")
        .agg(
            count("*").alias("account_count"), count_if(is_victim).alias("victim_count")
        )
    )
    victim_rate = (
        merchants.agg(F.sum("victim_count") / F.sum("account_count")).first()[0] or 0.0
    )
    expected = col("account_count") * victim_rate
    z_score = try_divide(
        col("victim_count") - expected, sqrt(expected * (1 - victim_rate))
    )
    return merchants.withColumns({"expected_victims": expected, "excess": z_score})


def propagate_risk(
    log: DataFrame, labels: DataFrame, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Score every account and merchant by propagating account fraud rates for `steps` iterations.

    Each iteration sets a merchant's risk to the mean risk of its accounts, then an account's risk to a weighted
    average of its own fraud rate and the mean risk of its merchants. Edges are partitioned once per direction, with
    high-degree nodes such as retail chains split into segments, so only node values and partial sums are reshuffled.
    """
    if steps < 1:
        raise ValueError("risk must spread for at least one step")
    grouped = with_confirmed_fraud(log, labels).groupBy("account_id", "merchant")
    pairs = checkpointed(
        grouped.agg(count("*").alias("payments"), count("is_fraud").alias("frauds"))
    )
    pair_count = pairs.count()
    by_account = Segments.plan(pairs, ["account_id"], ["merchant"], pair_count)
    by_merchant = Segments.plan(pairs, ["merchant"], ["account_id"], pair_count)
    fraud_rates = pairs.groupBy("account_id").agg(
        (F.sum("frauds") / F.sum("payments")).alias("base")
    )
    edges = pairs.select("account_id", "merchant")

    neighbour_count = count("*").alias("neighbour_count")
    weighted_risk = BASE_WEIGHT * F.max("base") + (1 - BASE_WEIGHT) * avg("risk")
    with (
        cached(_partition_edges(edges, by_account)) as account_edges,
        cached(
            _partition_edges(skew_join(edges, fraud_rates, by_account), by_merchant)
        ) as merchant_edges,
    ):
        accounts = fraud_rates.withColumnRenamed("base", "risk")
        for step in range(1, steps + 1):
            merchant_groups = _join_sender_risk(
                accounts, account_edges, by_account
            ).groupBy("merchant")
            merchants = merchant_groups.agg(neighbour_count, avg("risk").alias("risk"))
            if (steps - step) % STEPS_PER_CHECKPOINT == 0:
                merchants = checkpointed(merchants)
            account_groups = _join_sender_risk(
                merchants, merchant_edges, by_merchant
            ).groupBy("account_id")
            accounts = account_groups.agg(neighbour_count, weighted_risk.alias("risk"))
        accounts = checkpointed(accounts)

    def to_nodes(df: DataFrame, node_type: str, id_column: str) -> DataFrame:
        node_columns = lit(node_type).alias("node_type"), col(id_column).alias(
            "node_id"
        )
        return df.select(*node_columns, "neighbour_count", "risk")

    return to_nodes(accounts, "account", "account_id").unionByName(
        to_nodes(merchants, "merchant", "merchant")
    )


def _partition_edges(edges: DataFrame, segments: Segments) -> DataFrame:
    """Repartition and sort the edges for a sort-merge join with their source nodes."""
    keys = segments.spread_by()
    return (
        segments.assign(edges)
        .repartition(get_shuffle_partitions(edges.sparkSession), *keys)
        .sortWithinPartitions(*keys)
    )


def _join_sender_risk(
    nodes: DataFrame, edges: DataFrame, segments: Segments
) -> DataFrame:
    return edges.join(
        segments.replicate(nodes.select(*segments.keys, "risk")), segments.spread_by()
    )
