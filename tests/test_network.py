"""Tests for connected components on graph topologies that are hard for iterative algorithms."""

import random
from itertools import pairwise

from tests.support import create_df, collect_rows
from txnrisk.operators import network
from txnrisk.schemas import LONG, build_struct

EDGE_SCHEMA = build_struct(high=LONG, low=LONG)


def compute_components(spark, edges):
    edges_df = create_df(
        spark, [{"high": max(edge), "low": min(edge)} for edge in edges], EDGE_SCHEMA
    )
    return sorted(
        (row["high"], row["low"])
        for row in collect_rows(network.connected_components(edges_df))
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    checkpoints = []
    original_checkpointed = network.checkpointed
    monkeypatch.setattr(
        network,
        "checkpointed",
        lambda df: checkpoints.append(df) or original_checkpointed(df),
    )
    nodes = random.Random(1).sample(range(2000), 2000)
    assert compute_components(spark, pairwise(nodes)) == [
        (node, 0) for node in range(1, 2000)
    ]
    assert len(checkpoints) <= 15


def test_handles_hubs_self_loops_and_duplicate_edges(spark, fine_grained):
    rng = random.Random(2)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(150)] * 2
    edges += [(200, rng.randrange(400)) for _ in range(80)] + [(999, 999)]
    components = {node: node for edge in edges for node in edge}
    while unmerged_edges := [
        edge for edge in edges if components[edge[0]] != components[edge[1]]
    ]:
        for src, dst in unmerged_edges:
            components[src] = components[dst] = min(components[src], components[dst])
    assert compute_components(spark, edges) == sorted(
        (node, root) for node, root in components.items() if node != root
    )
